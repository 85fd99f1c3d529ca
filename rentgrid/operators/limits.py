"""Bounded previews of a stage's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows: in the given total order (planned as a top-n, each
    task keeping only its own first ``n``), or in no defined order without one."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
