"""Jobs over the income documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.operators import income
from rentgrid.plans.inputs import INCOME_SERIES_SQL, Inputs


def explode_income_series(spark: SparkSession, base: str) -> DataFrame:
    """One row per yearly entry of every income document."""
    return Inputs(spark, base).income_series


EXPLODE_INCOME_SERIES_SQL = f"WITH {INCOME_SERIES_SQL} SELECT * FROM series"


def avg_income_per_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean population and income index per income-file name."""
    return Inputs(spark, base).income_by_name


AVG_INCOME_PER_NEIGHBORHOOD_SQL = f"WITH {INCOME_SERIES_SQL} SELECT * FROM income_by_name"


def resolve_income_ids(spark: SparkSession, base: str) -> DataFrame:
    """The per-name income averages re-keyed by shared neighborhood id."""
    return Inputs(spark, base).income_by_id


RESOLVE_INCOME_IDS_SQL = f"WITH {INCOME_SERIES_SQL} SELECT * FROM income_by_id"


def income_by_neighborhood_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean population and income index per neighborhood id and year."""
    i = Inputs(spark, base)
    return income.income_by_id_year(i.income_series, i.income_names)


INCOME_BY_NEIGHBORHOOD_YEAR_SQL = f"""
WITH {INCOME_SERIES_SQL}
SELECT l._id AS neighborhood_id, s.year, avg(s.population) AS population, avg(s.rfd) AS rfd
FROM series s JOIN income_lookup l ON s.name IS NOT DISTINCT FROM l.neighborhood
GROUP BY 1, 2"""
