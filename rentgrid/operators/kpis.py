"""Market indicators over the formatted zone.

Five of them are the reported KPIs; the others are the forms their labels
describe (by district, summed numerator). Every one is a grouped aggregation
with a partial, map-side step, so a dominant group is pre-reduced before the
shuffle. Division follows floating point (x/0 is Infinity, 0/0 is NaN), and
those values carry into the means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.columns import float_divide, safe_divide

REPORTED = ("kpi1", "kpi2", "kpi3", "kpi4", "kpi5")


def _divide(on_zero: str):
    """``ieee``: x/0 is Infinity and 0/0 NaN, carried into means; ``skip``: such
    rows give NULL and drop out of the means."""
    if on_zero == "ieee":
        return float_divide
    if on_zero == "skip":
        return safe_divide
    raise ValueError(f"on_zero must be 'ieee' or 'skip', not {on_zero!r}")


def _rooms_and_baths():
    return F.col("rooms") + F.col("bathrooms")


def incidents_per_listing_reported(formatted: DataFrame) -> DataFrame:
    """KPI 1: the incidents of the district's smallest neighborhood id, divided
    by the district's listing count (one neighborhood's figure, not a sum).

    Listing rows are first reduced per (district, id) with hash aggregation;
    picking the smallest id then runs over that small table."""
    per_id = formatted.groupBy("district", "neighborhood_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("incidents").alias("incidents"))
    return per_id.groupBy("district").agg(
        (F.min_by("incidents", "neighborhood_id") / F.sum("n")).alias("incidents_per_listing"))


def incidents_per_listing_summed(formatted: DataFrame) -> DataFrame:
    """Incidents of all the district's neighborhoods, each counted once, per listing."""
    per_id = formatted.groupBy("district", "neighborhood_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("incidents").alias("incidents"))
    return per_id.groupBy("district").agg(
        (F.sum("incidents") / F.sum("n")).alias("incidents_per_listing"))


def avg_rooms_and_bathrooms(formatted: DataFrame, by: str = "propertyType") -> DataFrame:
    """KPI 2: mean of rooms + bathrooms over rows where both are present."""
    return formatted.groupBy(by).agg(F.avg(_rooms_and_baths()).alias("avg_rooms_and_bathrooms"))


def avg_sqm_price(formatted: DataFrame, by: str = "neighborhood_id", on_zero: str = "ieee") -> DataFrame:
    """KPI 3: mean of per-listing price / size (not a ratio of sums; priceByArea ignored)."""
    return formatted.groupBy(by).agg(
        F.avg(_divide(on_zero)(F.col("price"), F.col("size"))).alias("avg_sqm_price"))


def incidents_by_neighborhood(formatted: DataFrame) -> DataFrame:
    """KPI 4: each neighborhood id's yearly incident average (constant per id)."""
    return formatted.groupBy("neighborhood_id").agg(F.min("incidents").alias("incidents"))


def avg_room_size(formatted: DataFrame, by: str = "propertyType", on_zero: str = "ieee") -> DataFrame:
    """KPI 5: mean of size / (rooms + bathrooms); reported per property type."""
    usable = F.col("size").isNotNull() & _rooms_and_baths().isNotNull()
    return formatted.groupBy(by).agg(
        F.avg(F.when(usable, _divide(on_zero)(F.col("size"), _rooms_and_baths()))).alias("avg_room_size"))


def group_sums(formatted: DataFrame) -> DataFrame:
    """The formatted zone reduced to one row per (district, propertyType,
    neighborhood_id) with the sums and counts every reported KPI needs.

    Only fixed-width aggregation buffers are used, so the pass over the zone is
    a hash aggregation with a map-side partial step; the result has one row
    per combination of the three keys, a table bounded by the lookups."""
    rb = _rooms_and_baths()
    usable = F.col("size").isNotNull() & rb.isNotNull()
    sqm = float_divide(F.col("price"), F.col("size"))
    room = F.when(usable, float_divide(F.col("size"), rb))
    return formatted.groupBy("district", "propertyType", "neighborhood_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(rb.cast("double")).alias("rb_sum"), F.count(rb).alias("rb_n"),
        F.sum(sqm).alias("sqm_sum"), F.count(sqm).alias("sqm_n"),
        F.sum(room).alias("room_sum"), F.count(room).alias("room_n"),
        F.min("incidents").alias("incidents"))


def _mean(total: str, count: str):
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))


def reports_from_sums(sums: DataFrame) -> DataFrame:
    """The five reported KPIs as (kpi, group_key, value) from :func:`group_sums`."""
    parts = [
        ("kpi1", "district", F.min_by("incidents", "neighborhood_id") / F.sum("n")),
        ("kpi2", "propertyType", _mean("rb_sum", "rb_n")),
        ("kpi3", "neighborhood_id", _mean("sqm_sum", "sqm_n")),
        ("kpi4", "neighborhood_id", F.min("incidents")),
        ("kpi5", "propertyType", _mean("room_sum", "room_n")),
    ]
    out = None
    for kpi, key, value in parts:
        part = sums.groupBy(key).agg(value.cast("double").alias("value")).select(
            F.lit(kpi).alias("kpi"), F.col(key).cast("string").alias("group_key"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def all_reports(formatted: DataFrame) -> DataFrame:
    """The union of the five reported KPIs as (kpi, group_key, value), from one
    aggregation pass over the formatted zone."""
    return reports_from_sums(group_sums(formatted))
