"""Income document operators: yearly series, averages and per-id figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.operators.lookups import resolve


def explode_income(docs: DataFrame) -> DataFrame:
    """One row per element of ``info``, fields read by name; population widened
    to double. An empty or NULL array gives no row."""
    return (docs.select(F.col("_id").alias("doc_id"), F.col("neigh_name").alias("name"),
                        F.explode("info").alias("e"))
            .select("doc_id", "name",
                    F.col("e.year").alias("year"),
                    F.col("e.pop").cast("double").alias("population"),
                    F.col("e.RFD").alias("rfd")))


def average_income(series: DataFrame) -> DataFrame:
    """Unweighted means of population and income index per name (NULL a group)."""
    return series.groupBy("name").agg(F.avg("population").alias("population"),
                                      F.avg("rfd").alias("rfd"))


def resolve_income(averages: DataFrame, income_names: DataFrame) -> DataFrame:
    """Averages per name, re-keyed by neighborhood id through the income lookup."""
    return (resolve(averages, "name", income_names, drop_name=True)
            .select("neighborhood_id", "population", "rfd"))


def income_by_id_year(series: DataFrame, income_names: DataFrame) -> DataFrame:
    """Mean population and income index per (neighborhood id, year)."""
    return (resolve(series, "name", income_names)
            .groupBy("neighborhood_id", "year")
            .agg(F.avg("population").alias("population"), F.avg("rfd").alias("rfd")))
