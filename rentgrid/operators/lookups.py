"""Neighborhood name resolution through the two lookup collections.

The rent lookup maps the listing spelling (``ne``) to the shared id; the
income lookup maps the income and incident spelling (``neighborhood``) to the
same ids. Matching is exact (case, spaces and accent encoding matter) and a
NULL name matches a NULL lookup name. Lookups are not deduplicated, so a name
under two ids resolves to both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.text import folded_name
from rentgrid.operators.joins import carry_size_check, join_small

RENT = "rent"
INCOME = "income"


def rent_names(rent_lookup: DataFrame) -> DataFrame:
    """(name, neighborhood_id) pairs of the rent lookup."""
    return rent_lookup.select(F.col("ne").alias("name"), F.col("_id").alias("neighborhood_id"))


def income_names(income_lookup: DataFrame) -> DataFrame:
    """(name, neighborhood_id) pairs of the income lookup."""
    return income_lookup.select(F.col("neighborhood").alias("name"),
                                F.col("_id").alias("neighborhood_id"))


def crosswalk(rent_lookup: DataFrame, income_lookup: DataFrame) -> DataFrame:
    """(source, name, neighborhood_id) for every row of both lookups."""
    return (rent_names(rent_lookup).select(F.lit(RENT).alias("source"), "name", "neighborhood_id")
            .unionByName(income_names(income_lookup)
                         .select(F.lit(INCOME).alias("source"), "name", "neighborhood_id")))


def resolve(df: DataFrame, name_col: str, names: DataFrame, drop_name: bool = False) -> DataFrame:
    """Each row of ``df`` once per lookup pair whose name equals ``df[name_col]``
    (NULL equal to NULL), with ``neighborhood_id`` added; unmatched rows drop."""
    pairs = carry_size_check(names.select(F.col("name").alias("__lookup_name"), "neighborhood_id"), names)
    out = join_small(df, pairs, name_col, "__lookup_name", "inner").drop("__lookup_name")
    return out.drop(name_col) if drop_name else out


def unresolved(df: DataFrame, name_col: str, names: DataFrame) -> DataFrame:
    """Rows of ``df`` whose name no lookup pair matches."""
    pairs = carry_size_check(names.select(F.col("name").alias("__lookup_name")).distinct(), names)
    return join_small(df, pairs, name_col, "__lookup_name", "left_anti")


def ambiguous_names(rent_lookup: DataFrame, income_lookup: DataFrame) -> DataFrame:
    """Folded names (NFC, trimmed, lower-case) that lead to two or more ids
    within one lookup, with the ids and the original spellings, sorted."""
    both = crosswalk(rent_lookup, income_lookup).where(F.col("name").isNotNull())
    return (both.withColumn("normalized_name", folded_name(F.col("name")))
            .groupBy("source", "normalized_name")
            .agg(F.sort_array(F.collect_set("neighborhood_id")).alias("ids"),
                 F.sort_array(F.collect_set("name")).alias("spellings"))
            .where(F.size("ids") >= 2))


def recovered(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """The ids behind spellings that no ``lookup`` name equals, found by their folded form.

    ``names`` has one row per spelling (name, rows), so that a frequent one is joined once.
    Names that a lookup holds exactly, and NULL, are left out. ``candidates`` are the ids of
    all lookup names that differ only in case, outer spaces or accent encoding, and
    ``neighborhood_id`` is the only one, if it is. ``status`` says which case it is.
    """
    missed = unresolved(names.where(F.col("name").isNotNull()), "name", lookup)
    alike = (lookup.where(F.col("name").isNotNull()).groupBy(folded_name(F.col("name")).alias("__alike"))
             .agg(F.sort_array(F.collect_set("neighborhood_id")).alias("candidates")))
    found = join_small(missed.withColumn("__folded", folded_name(F.col("name"))), alike, "__folded", "__alike", "left")
    candidates = F.coalesce("candidates", F.array().cast("array<string>"))
    status = F.when(F.size("candidates") == 1, "recovered").when(F.size("candidates") > 1, "ambiguous").otherwise("unknown")
    return (found.withColumn("candidates", candidates)
            .select("name", "rows", "candidates", F.when(F.size("candidates") == 1, F.get("candidates", 0)).alias("neighborhood_id"),
                    status.alias("status")))
