"""Jobs over the police incident records and the neighborhood profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.operators import incidents, market
from rentgrid.plans.inputs import INCIDENT_AVERAGES_SQL, PROFILE_SQL, THEFT_SQL, Inputs


def theft_incident_rows(spark: SparkSession, base: str) -> DataFrame:
    """Code-610 rows of both file layouts as (name, year, n)."""
    return Inputs(spark, base).theft


THEFT_INCIDENT_ROWS_SQL = f"WITH {THEFT_SQL} SELECT * FROM theft"


def incidents_per_name_year(spark: SparkSession, base: str) -> DataFrame:
    """Code-610 incident totals per name and year."""
    return Inputs(spark, base).incidents_per_name_year


INCIDENTS_PER_NAME_YEAR_SQL = f"WITH {INCIDENT_AVERAGES_SQL} SELECT * FROM per_name_year"


def avg_yearly_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Mean yearly code-610 total per name over the years that have any."""
    return Inputs(spark, base).incidents_by_name


AVG_YEARLY_INCIDENTS_SQL = f"WITH {INCIDENT_AVERAGES_SQL} SELECT * FROM incidents_by_name"


def incident_total_guard(spark: SparkSession, base: str) -> DataFrame:
    """The total of the yearly averages over all names; fails on a zero or missing total."""
    return incidents.guarded_total(Inputs(spark, base).incidents_by_name)


INCIDENT_TOTAL_GUARD_SQL = f"""
WITH {INCIDENT_AVERAGES_SQL}
SELECT sum(incidents) AS total_incidents FROM incidents_by_name"""


def resolve_incident_ids(spark: SparkSession, base: str) -> DataFrame:
    """Yearly incident averages re-keyed by id through the income lookup."""
    return Inputs(spark, base).incidents_by_id


RESOLVE_INCIDENT_IDS_SQL = f"WITH {INCIDENT_AVERAGES_SQL} SELECT * FROM incidents_by_id"


def yearly_incidents_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Code-610 totals per neighborhood id and year."""
    i = Inputs(spark, base)
    return incidents.yearly_by_id(i.incidents_per_name_year, i.income_names)


YEARLY_INCIDENTS_BY_NEIGHBORHOOD_SQL = f"""
WITH {INCIDENT_AVERAGES_SQL}
SELECT l._id AS neighborhood_id, p.year, CAST(sum(p.n) AS BIGINT) AS incidents
FROM per_name_year p JOIN income_lookup l ON p.name IS NOT DISTINCT FROM l.neighborhood
GROUP BY 1, 2"""


def incident_trend_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Code-610 totals per neighborhood id and year with the change from its previous year that has data."""
    return incidents.yearly_changes(yearly_incidents_by_neighborhood(spark, base))


INCIDENT_TREND_BY_NEIGHBORHOOD_SQL = f"""
WITH yearly AS ({YEARLY_INCIDENTS_BY_NEIGHBORHOOD_SQL})
SELECT neighborhood_id, year, incidents, lag(year) OVER w AS previous_year, lag(incidents) OVER w AS previous_incidents,
       incidents - lag(incidents) OVER w AS change
FROM yearly WHERE year IS NOT NULL AND incidents IS NOT NULL
WINDOW w AS (PARTITION BY neighborhood_id ORDER BY year)"""


def incident_code_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, totals and distinct names per raw code and year, look-alike codes included."""
    return incidents.code_summary(Inputs(spark, base).tables.incidents)


INCIDENT_CODE_SUMMARY_SQL = """
WITH r AS (
  SELECT CASE WHEN Codi_Incident IS NOT NULL THEN Codi_Incident ELSE CodiIncident END AS code,
         CASE WHEN Codi_Incident IS NOT NULL THEN NK_Any ELSE NKAny END AS year,
         CASE WHEN Codi_Incident IS NOT NULL THEN Numero_incidents_GUB
              ELSE coalesce(NumeroDIncidentsGUB, NombreDIncidentsGUB) END AS n,
         CASE WHEN Codi_Incident IS NOT NULL THEN Nom_barri ELSE NomBarri END AS name
  FROM incidents)
SELECT code, year, count(*) AS rows, CAST(sum(n) AS BIGINT) AS incidents, count(DISTINCT name) AS names
FROM r GROUP BY code, year"""


def neighborhood_profile(spark: SparkSession, base: str) -> DataFrame:
    """Average income and population with the average yearly incident total per id."""
    return Inputs(spark, base).profile


NEIGHBORHOOD_PROFILE_SQL = f"WITH {PROFILE_SQL} SELECT * FROM profile"


def incident_rate_per_1000_residents(spark: SparkSession, base: str) -> DataFrame:
    """Neighborhoods ranked by yearly code-610 incidents per 1,000 residents."""
    return market.incident_rates(Inputs(spark, base).profile)


INCIDENT_RATE_PER_1000_RESIDENTS_SQL = f"""
WITH {PROFILE_SQL},
r AS (SELECT neighborhood_id, incidents, population,
             CASE WHEN population IS NULL OR incidents IS NULL OR population = 0 THEN NULL
                  ELSE 1000 * incidents / population END AS rate FROM profile)
SELECT *, CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, neighborhood_id) AS INTEGER) AS rank FROM r"""


def incident_file_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per incident file: rows, exact repeats, rows filling both layouts, rows
    without a name and rows filed under another year than the file's."""
    return incidents.file_quality(Inputs(spark, base).tables.incidents)


INCIDENT_FILE_QUALITY_SQL = """
WITH d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM incidents) GROUP BY 1),
r AS (SELECT *, CASE WHEN Nom_barri IS NOT NULL THEN NK_Any WHEN NomBarri IS NOT NULL THEN NKAny END AS y,
             TRY_CAST(nullif(regexp_extract(source_file, '(\\d{4})', 1), '') AS INTEGER) AS fy
      FROM incidents)
SELECT r.source_file, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE Nom_barri IS NOT NULL AND NomBarri IS NOT NULL) AS both_layouts,
       count(*) FILTER (WHERE Nom_barri IS NULL AND NomBarri IS NULL) AS no_name,
       count(*) FILTER (WHERE y <> fy) AS other_year
FROM r JOIN d ON r.source_file = d.source_file GROUP BY r.source_file"""
