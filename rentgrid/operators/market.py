"""Neighborhood and district market views over the formatted zone.

Exact quantiles are computed without collecting a group's values in memory:
values are first reduced to (group, value, multiplicity) with a map-side
partial aggregation, then a running count over each group's sorted distinct
values locates the wanted positions. A dominant group therefore costs one
sort of its distinct prices, which spills to disk if needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.columns import safe_divide
from rentgrid.operators.lookups import resolve


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def located_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """(``__g``, one column per named quantile) for every group with at least one
    non-NULL value: the value at position (n - 1) * q of the ascending values,
    interpolated linearly between neighbours."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("__c")))
    by_group = Window.partitionBy(group)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("__cum", F.sum("__c").over(running))
              .withColumn("__n", F.sum("__c").over(by_group)))
    aggs = [F.first("__n").alias("__n")]
    for name, q in quantiles.items():
        pos = (F.col("__n") - 1) * F.lit(q)
        for end, bound in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.min(F.when(F.col("__cum") > bound, F.col(value))).alias(f"__{name}_{end}"))
    located = ranked.groupBy(group).agg(*aggs)
    outs = []
    for name, q in quantiles.items():
        pos = (F.col("__n") - 1) * F.lit(q)
        lo, hi = F.col(f"__{name}_lo"), F.col(f"__{name}_hi")
        outs.append(F.when(hi == lo, lo).otherwise(lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return located.select(F.col(group).alias("__g"), *outs)


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group value: ``priced`` (non-NULL count) and each named quantile (see
    :func:`located_quantiles`). Groups with no values have NULL quantiles."""
    located = located_quantiles(df, group, value, quantiles)
    groups = df.groupBy(group).agg(F.count(value).alias("priced"))
    joined = groups.join(located, groups[group].eqNullSafe(located["__g"]), "left")
    return joined.select(group, "priced", *quantiles.keys())


def rent_quartiles(formatted: DataFrame) -> DataFrame:
    """Exact p25, median and p75 of listed rent per neighborhood id."""
    return exact_quantiles(formatted, "neighborhood_id", "price",
                           {"p25": 0.25, "median": 0.5, "p75": 0.75})


def approx_median_rent(formatted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median rent per neighborhood id from a mergeable quantile sketch; the
    rank error is at most 1 / ``accuracy`` of the group's priced rows."""
    return formatted.groupBy("neighborhood_id").agg(
        F.count("price").alias("priced"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median"))


def market_summary(formatted: DataFrame) -> DataFrame:
    """One row per neighborhood id: listings, mean and median rent, mean rent per
    square metre (positive sizes only), and the neighborhood's profile."""
    sqm = F.when(F.col("price").isNotNull() & (F.col("size") > 0), F.col("price") / F.col("size"))
    base = formatted.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg(sqm).alias("avg_sqm_price"),
        F.min("population").alias("population"),
        F.min("rfd").alias("rfd"),
        F.min("incidents").alias("incidents"))
    med = located_quantiles(formatted, "neighborhood_id", "price", {"median_price": 0.5})
    return (base.join(med, base.neighborhood_id.eqNullSafe(med.__g), "left")
            .select("neighborhood_id", "listings", "avg_price", "median_price", "avg_sqm_price",
                    "population", "rfd", "incidents"))


def district_profile(formatted: DataFrame) -> DataFrame:
    """Neighborhoods rolled up to districts; each neighborhood's profile counted
    once, income weighted by population."""
    per_id = formatted.groupBy("district", "neighborhood_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.min("population").alias("population"),
        F.min("rfd").alias("rfd"),
        F.min("incidents").alias("incidents"))
    both = F.col("population").isNotNull() & F.col("rfd").isNotNull()
    return per_id.groupBy("district").agg(
        F.sum("n").alias("listings"),
        F.count("neighborhood_id").alias("neighborhoods"),
        safe_divide(F.sum("price_sum"), F.sum("price_n")).alias("avg_price"),
        F.sum("population").alias("population"),
        F.sum("incidents").alias("incidents"),
        safe_divide(F.sum(F.when(both, F.col("population") * F.col("rfd"))),
                    F.sum(F.when(both, F.col("population")))).alias("rfd"))


def rent_vs_income(formatted: DataFrame) -> DataFrame:
    """Mean rent, income index and their ratio per neighborhood id."""
    out = formatted.groupBy("neighborhood_id").agg(F.avg("price").alias("avg_price"),
                                                   F.min("rfd").alias("rfd"))
    return out.withColumn("price_to_income", safe_divide(F.col("avg_price"), F.col("rfd")))


def incident_rates(profile: DataFrame) -> DataFrame:
    """Incidents per 1,000 residents per neighborhood id, ranked highest first.

    The profile holds one row per known neighborhood, so the global ranking
    window runs over a table bounded by the lookups."""
    rated = profile.select("neighborhood_id", "incidents", "population",
                           safe_divide(F.lit(1000.0) * F.col("incidents"), F.col("population")).alias("rate"))
    w = Window.orderBy(F.col("rate").desc_nulls_last(), F.col("neighborhood_id").asc())
    return rated.withColumn("rank", F.row_number().over(w))


def top_by_sqm_price(sqm_prices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` neighborhood ids with the highest finite mean rent per square metre."""
    order = [F.col("avg_sqm_price").desc(), F.col("neighborhood_id").asc()]
    top = sqm_prices.where(_finite(F.col("avg_sqm_price"))).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "neighborhood_id", "avg_sqm_price")


def source_coverage(rent_lookup: DataFrame, income_lookup: DataFrame, income_names: DataFrame,
                    resolved_listings: DataFrame, income_series: DataFrame,
                    theft: DataFrame, formatted: DataFrame) -> DataFrame:
    """For every known id: which lookups hold it and how many rows of each source reach it."""
    ids = (rent_lookup.select(F.col("_id").alias("neighborhood_id"), F.lit(True).alias("r"), F.lit(False).alias("i"))
           .unionByName(income_lookup.select(F.col("_id").alias("neighborhood_id"),
                                             F.lit(False).alias("r"), F.lit(True).alias("i")))
           .groupBy("neighborhood_id").agg(F.max("r").alias("in_rent"), F.max("i").alias("in_income")))

    def per_id(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias(name))

    def per_named_id(df: DataFrame, name: str) -> DataFrame:
        # Counted before the join, so a frequent name is one row in it.
        rows = df.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
        return resolve(rows, "name", income_names).groupBy("neighborhood_id").agg(F.sum("rows").alias(name))

    parts = [per_id(resolved_listings, "listings"),
             per_named_id(income_series, "income_entries"),
             per_named_id(theft, "incident_rows"),
             per_id(formatted, "formatted")]
    out = ids
    for p in parts:
        out = out.join(p, "neighborhood_id", "left")
    counts = ["listings", "income_entries", "incident_rows", "formatted"]
    return out.select("neighborhood_id", "in_rent", "in_income",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])



def yearly_rents(flat: DataFrame, rent_names: DataFrame) -> DataFrame:
    """Per neighborhood id and year of the snapshots: distinct listings and mean rent.

    A listing counts once for each date with its smallest rent of that date, so repeated rows change
    nothing. Rows are reduced to those before names are resolved."""
    day = ["neighborhood", "propertyCode", "snapshot_date"]
    days = resolve(flat.groupBy(*day).agg(F.min("price").alias("price")), "neighborhood", rent_names)
    once = days.groupBy("neighborhood_id", "propertyCode", "snapshot_date").agg(F.min("price").alias("price"))
    return once.groupBy("neighborhood_id", F.year("snapshot_date").alias("year")).agg(
        F.countDistinct("propertyCode").alias("listings"), F.avg("price").alias("avg_price"))


def year_panel(rents: DataFrame, incomes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Three tables with one row per (neighborhood_id, year) side by side. A year that only some
    of them know is kept, with NULL for the others; rows without a year are left out."""
    panel = rents.where("year IS NOT NULL")
    for other in (incomes, incidents):
        panel = panel.join(other.where("year IS NOT NULL"), ["neighborhood_id", "year"], "full")
    return panel.select("neighborhood_id", "year", "listings", "avg_price", "population", "rfd", "incidents")
