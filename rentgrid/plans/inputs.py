"""The consolidation's intermediate tables, built lazily from one input folder.

Each property is a DataFrame plan over the declared-schema inputs; a job
takes what it needs and Catalyst plans the whole job at once. The SQL
fragments below state the same tables in DuckDB's dialect and serve as the
statement the tests compare the Spark plans with.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentgrid.operators import incidents as inc
from rentgrid.operators import income, listings, lookups, profile
from rentgrid.schemas import FLAT_LISTING_COLUMNS
from rentgrid.session import shared_work_dir
from rentgrid.sources.tables import Tables


class Inputs:
    """Lazily built stages of the consolidation over the tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.tables = Tables(spark, base)

    # -- listings -------------------------------------------------------
    @cached_property
    def raw_listings(self) -> DataFrame:
        return self.tables.listings

    @cached_property
    def flat_listings(self) -> DataFrame:
        return listings.flatten_listings(self.raw_listings)

    @cached_property
    def latest_listings(self) -> DataFrame:
        flat = listings.flatten_listings(listings.placed(self.raw_listings), keep_snapshot=True)
        return listings.latest_per_code(flat).drop("snapshot")

    @cached_property
    def rent_names(self) -> DataFrame:
        return lookups.rent_names(self.tables.rent_lookup)

    @cached_property
    def income_names(self) -> DataFrame:
        return lookups.income_names(self.tables.income_lookup)

    @cached_property
    def resolved_listings(self) -> DataFrame:
        return lookups.resolve(self.latest_listings, "neighborhood", self.rent_names)

    # -- income ----------------------------------------------------------
    @cached_property
    def income_series(self) -> DataFrame:
        return income.explode_income(self.tables.income_opendata)

    @cached_property
    def income_by_name(self) -> DataFrame:
        return income.average_income(self.income_series)

    @cached_property
    def income_by_id(self) -> DataFrame:
        return income.resolve_income(self.income_by_name, self.income_names)

    # -- incidents -------------------------------------------------------
    @cached_property
    def theft(self) -> DataFrame:
        return inc.theft_rows(self.tables.incidents)

    @cached_property
    def incidents_per_name_year(self) -> DataFrame:
        return inc.totals_per_name_year(self.theft)

    @cached_property
    def incidents_by_name(self) -> DataFrame:
        """Checkpointed: one row per incident-file spelling, read by the guard, the
        size checks and the profile, so the incidents table is scanned once."""
        shared_work_dir(self.spark)
        return inc.average_yearly(self.incidents_per_name_year).checkpoint(eager=True)

    @cached_property
    def incidents_by_id(self) -> DataFrame:
        return inc.resolve_incidents(self.incidents_by_name, self.income_names)

    # -- profile and formatted zone -------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return profile.neighborhood_profile(self.income_by_id, self.incidents_by_id)

    @cached_property
    def formatted(self) -> DataFrame:
        return profile.enrich_listings(self.resolved_listings, self.profile)


# ---------------------------------------------------------------------------
# DuckDB SQL for the same stages, as WITH-clause fragments.
# Input tables are views named after the tables.

def _flat_select(extra: str = "") -> str:
    cols = []
    for c in FLAT_LISTING_COLUMNS:
        if "_" in c and c.split("_")[0] in ("detailedType", "suggestedTexts"):
            parent, child = c.split("_", 1)
            cols.append(f"{parent}.{child} AS {c}")
        else:
            cols.append(c)
    cols.append("CAST(try_strptime(left(snapshot, 10), '%Y_%m_%d') AS DATE) AS snapshot_date")
    return ", ".join(cols) + extra


_TIE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in FLAT_LISTING_COLUMNS if c != "propertyCode")
_FLAT_COLS = ", ".join(FLAT_LISTING_COLUMNS)

FLAT_LISTINGS_SQL = f"flat AS (SELECT {_flat_select()} FROM listings)"



def _latest_sql(ties: str) -> str:
    return f"""
latest_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY propertyCode
      ORDER BY snapshot_date DESC NULLS LAST, snapshot DESC NULLS LAST, {ties}) AS rn
  FROM (SELECT {_flat_select(', snapshot')}, row_number() OVER () AS place FROM listings)),
latest AS (SELECT {_FLAT_COLS}, snapshot_date FROM latest_ranked WHERE rn = 1)"""


# Among rows of a code's latest snapshot the first in the files counts; rows that
# arrive as a stream have no such order, so there all their columns decide.
LATEST_LISTINGS_SQL = _latest_sql("place")
STREAMED_LISTINGS_SQL = _latest_sql(_TIE_ORDER)

RESOLVED_LISTINGS_SQL = f"""{LATEST_LISTINGS_SQL},
resolved AS (
  SELECT l.*, r._id AS neighborhood_id
  FROM latest l JOIN rent_lookup r ON l.neighborhood IS NOT DISTINCT FROM r.ne)"""

INCOME_SERIES_SQL = """
series AS (
  SELECT doc_id, name, e.year AS year, CAST(e.pop AS DOUBLE) AS population, e.RFD AS rfd
  FROM (SELECT _id AS doc_id, neigh_name AS name, unnest(info) AS e FROM income_opendata)),
income_by_name AS (
  SELECT name, avg(population) AS population, avg(rfd) AS rfd FROM series GROUP BY name),
income_by_id AS (
  SELECT l._id AS neighborhood_id, a.population, a.rfd
  FROM income_by_name a JOIN income_lookup l ON a.name IS NOT DISTINCT FROM l.neighborhood)"""

THEFT_SQL = """
theft AS (
  SELECT CASE WHEN Nom_barri IS NOT NULL THEN Nom_barri ELSE NomBarri END AS name,
         CASE WHEN Nom_barri IS NOT NULL THEN NK_Any ELSE NKAny END AS year,
         CASE WHEN Nom_barri IS NOT NULL THEN Numero_incidents_GUB
              ELSE coalesce(NumeroDIncidentsGUB, NombreDIncidentsGUB) END AS n
  FROM incidents
  WHERE (Codi_Incident = '610' OR CodiIncident = '610')
    AND (Nom_barri IS NOT NULL OR NomBarri IS NOT NULL))"""

INCIDENT_AVERAGES_SQL = f"""{THEFT_SQL},
per_name_year AS (SELECT name, year, CAST(sum(n) AS BIGINT) AS n FROM theft GROUP BY name, year),
incidents_by_name AS (SELECT name, CAST(avg(n) AS DOUBLE) AS incidents FROM per_name_year GROUP BY name),
incidents_by_id AS (
  SELECT l._id AS neighborhood_id, a.incidents
  FROM incidents_by_name a JOIN income_lookup l ON a.name IS NOT DISTINCT FROM l.neighborhood)"""

PROFILE_SQL = f"""{INCOME_SERIES_SQL},{INCIDENT_AVERAGES_SQL},
profile AS (
  SELECT i.neighborhood_id, i.population, i.rfd, c.incidents
  FROM income_by_id i JOIN incidents_by_id c ON i.neighborhood_id = c.neighborhood_id)"""

_F_COLS = ", ".join(f"r.{c}" for c in FLAT_LISTING_COLUMNS)

FORMATTED_SQL = f"""{RESOLVED_LISTINGS_SQL},{PROFILE_SQL},
formatted AS (
  SELECT {_F_COLS}, p.population, p.rfd, p.incidents, r.neighborhood_id
  FROM resolved r JOIN profile p ON r.neighborhood_id = p.neighborhood_id)"""
