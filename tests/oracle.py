"""Comparison of a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

HOUSING_TABLES = ["listings", "rent_lookup", "income_lookup", "income_opendata", "incidents",
                  "rent_messages"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in HOUSING_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        if math.isinf(v):
            return ("2inf", v > 0)
        return ("3num", round(v, 6))
    if isinstance(v, bool):
        return ("4bool", v)
    if isinstance(v, int):
        return ("3num", float(v))
    if hasattr(v, "tolist"):
        return ("5list", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("5list", tuple(_norm(x) for x in v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        if v == v.normalize():
            return ("6time", v.date().isoformat())
        return ("6time", v.isoformat())
    if isinstance(v, datetime.date):
        return ("6time", v.isoformat())
    return ("7str", str(v))


def _rows(records: list[dict], columns: list[str]) -> list:
    return sorted(tuple(_norm(r[c]) for c in columns) for r in records)


def _arrow_of_sql(base: str, sql: str):
    con = duckdb.connect()
    for t in HOUSING_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def assert_same_rows(spark_df, base: str, sql: str) -> None:
    """Order-insensitive equality of the Spark result and the SQL result; doubles
    compared after rounding to six decimals, NaN equal to NaN, NULL kept apart."""
    got = spark_df.toArrow()
    want = _arrow_of_sql(base, sql)
    assert got.column_names == want.column_names, (got.column_names, want.column_names)
    g = _rows(got.to_pylist(), got.column_names)
    w = _rows(want.to_pylist(), want.column_names)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    for a, b in zip(g, w):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
