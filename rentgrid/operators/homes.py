"""Homes that were listed again under another code.

Two codes offer the same home when they share a thumbnail, or an agency's reference together
with the size. Links also lead through other codes, so a home is a connected component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.columns import snapshot_date
from rentgrid.operators.components import connected_components
from rentgrid.operators.joins import join_small


def _named(text: str) -> Column:
    """True for text with a character that isn't white space."""
    return F.col(text).rlike(r"(?U)\S")


def _links(listings: DataFrame) -> DataFrame:
    """(code, first): each code with the smallest one that shares a mark with it. A mark of
    many codes gives one link for each, never all pairs."""
    by_picture = F.when(_named("thumbnail"), F.struct(F.col("thumbnail").alias("text"), F.lit(None).cast("double").alias("size")))
    by_reference = F.when(_named("externalReference") & (F.col("size") != 0),
                          F.struct(F.col("externalReference").alias("text"), F.col("size")))
    marks = (listings.select("propertyCode", F.explode(F.array(by_picture, by_reference)).alias("mark"))
             .where(F.col("mark").isNotNull()).distinct())
    shared = (marks.groupBy(F.col("mark").alias("__mark")).agg(F.min("propertyCode").alias("first"), F.count(F.lit(1)).alias("codes"))
              .where(F.col("codes") > 1).drop("codes"))
    return join_small(marks, shared, "mark", "__mark", null_safe=True).select(F.col("propertyCode").alias("code"), "first").distinct()


def relisted_homes(listings: DataFrame) -> DataFrame:
    """(propertyCode, home_code, codes, first_seen, last_seen) for every code in raw ``listings``.

    ``home_code`` is the smallest code of the home. NULL, blank text and size 0 link nothing.
    """
    dates = listings.groupBy("propertyCode").agg(F.min(snapshot_date("snapshot")).alias("first"), F.max(snapshot_date("snapshot")).alias("last"))
    members = connected_components(_links(listings), "code", "first")
    codes = (dates.join(members.withColumnRenamed("node", "propertyCode"), "propertyCode", "left"))
    homes = codes.where(F.col("component_id").isNotNull()).groupBy(F.col("component_id").alias("__home")).agg(
        F.count(F.lit(1)).alias("codes"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return join_small(codes, homes, "component_id", "__home", "left", null_safe=False).select(
        "propertyCode", F.coalesce("component_id", "propertyCode").alias("home_code"), F.coalesce("codes", F.lit(1)).cast("long").alias("codes"),
        F.coalesce("first_seen", "first").alias("first_seen"), F.coalesce("last_seen", "last").alias("last_seen"))
