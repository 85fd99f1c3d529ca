"""Neighborhood profiles and the listing enrichment that builds the formatted zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.operators.joins import carry_size_check, join_small
from rentgrid.schemas import FORMATTED_COLUMNS


def neighborhood_profile(income_by_id: DataFrame, incidents_by_id: DataFrame) -> DataFrame:
    """(neighborhood_id, population, rfd, incidents): every pair of an income row
    and an incident row with the same id. Both sides hold one row per
    neighborhood spelling, so this join is between two small tables."""
    inc = carry_size_check(incidents_by_id.select(F.col("neighborhood_id").alias("__id"), "incidents"),
                           incidents_by_id)
    joined = join_small(income_by_id, inc, "neighborhood_id", "__id", "inner", null_safe=False)
    return joined.select("neighborhood_id", "population", "rfd", "incidents")


def enrich_listings(resolved_listings: DataFrame, profile: DataFrame) -> DataFrame:
    """Each resolved listing with its neighborhood's profile; listings whose id
    has no profile are dropped. Output has the formatted-zone columns."""
    prof = carry_size_check(profile.select(F.col("neighborhood_id").alias("__pid"), "population", "rfd",
                                           "incidents"), profile)
    joined = join_small(resolved_listings, prof, "neighborhood_id", "__pid", "inner", null_safe=False)
    return joined.select(*FORMATTED_COLUMNS)
