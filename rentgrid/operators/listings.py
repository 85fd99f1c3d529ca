"""Listing snapshot operators: flattening, latest row per code and history.

The listing table is the one that grows with the data. Operators here stream
rows (projection, filter) or aggregate a few columns with a partial, map-side
step first, so a neighborhood that holds a large share of the rows never has to
travel to one task as raw rows. Those that need whole rows deal them out by
code or by all columns first, since a part of the input files can be too large
in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.columns import snapshot_date
from rentgrid.operators.joins import join_small
from rentgrid.schemas import FLAT_LISTING_COLUMNS

_NESTED = {
    "detailedType_subTypology": ("detailedType", "subTypology"),
    "detailedType_typology": ("detailedType", "typology"),
    "suggestedTexts_subtitle": ("suggestedTexts", "subtitle"),
    "suggestedTexts_title": ("suggestedTexts", "title"),
}


# Where a row stands in its files: a repeatable order that needs no other column.
PLACE = ["__file", "__row"]


def placed(raw: DataFrame) -> DataFrame:
    """``raw``, which must come straight from Parquet files, with each row's place in them."""
    return raw.select("*", F.col("_metadata.file_path").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1]))


def flatten_listings(raw: DataFrame, keep_snapshot: bool = False) -> DataFrame:
    """Struct leaves become ``parent_child`` columns (NULL struct, NULL leaves);
    ``snapshot`` is replaced by ``snapshot_date``. Nothing is trimmed or folded."""
    cols = []
    for name in FLAT_LISTING_COLUMNS:
        if name in _NESTED:
            parent, child = _NESTED[name]
            cols.append(F.col(parent).getField(child).alias(name))
        else:
            cols.append(F.col(name))
    cols.append(snapshot_date("snapshot").alias("snapshot_date"))
    if keep_snapshot:
        cols.append(F.col("snapshot"))
    cols += [F.col(c) for c in PLACE if c in raw.columns]
    return raw.select(*cols)


def _latest_order(flat: DataFrame, key: str):
    """Newest date first, then the rows' places, or a fixed order over every other column
    where they aren't known, so that the choice among rows of the same code and date is
    repeatable. With places, a job reads only the columns that it uses."""
    order = [F.col("snapshot_date").desc_nulls_last()]
    if "snapshot" in flat.columns:
        order.append(F.col("snapshot").desc_nulls_last())
    if set(PLACE) <= set(flat.columns):
        return order + [F.col(c) for c in PLACE]
    order += [F.col(c).asc_nulls_last() for c in flat.columns
              if c not in (key, "snapshot_date", "snapshot")]
    return order


def latest_per_code(flat: DataFrame, key: str = "propertyCode", order_by: list | None = None) -> DataFrame:
    """One row per ``key``: the row of its latest snapshot date, or the first row
    in ``order_by`` (columns or column names, e.g. ``[F.col("seen_at").desc()]``)
    when given; the remaining columns break ties so the choice is repeatable.

    Rows are dealt out by ``key`` before they are sorted. A task then sorts one share of the
    codes, which more shuffle partitions make smaller, and never a whole part of the input files:
    those are well compressed, and many times as large in memory.
    """
    order = _latest_order(flat, key)
    if order_by:
        order = [F.col(c) if isinstance(c, str) else c for c in order_by] + order
    w = Window.partitionBy(key).orderBy(*order)
    return (flat.repartition(key).withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1)
            .drop("__rn", *PLACE))


def counted_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its repeats in ``__n``. Equal rows are brought
    together first, so that no task has to hold all distinct rows of a part of the input files."""
    return rows.repartition(*rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))


def snapshot_quality(raw: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct codes, exact repeats, rows without a
    neighborhood and rows unusable for pricing (NULL price, NULL or zero size)."""
    n = F.col("__n")
    return counted_rows(raw).groupBy("snapshot").agg(
        F.sum(n).alias("rows"),
        F.countDistinct("propertyCode").alias("codes"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("neighborhood").isNull(), n).otherwise(0)).alias("no_neighborhood"),
        F.sum(F.when(F.col("price").isNull() | F.col("size").isNull() | (F.col("size") == 0), n)
              .otherwise(0)).alias("no_price"),
    )


def daily_prices(flat: DataFrame) -> DataFrame:
    """(propertyCode, snapshot_date) with the smallest and largest non-NULL price that day."""
    return flat.groupBy("propertyCode", "snapshot_date").agg(
        F.min("price").alias("day_price"), F.max("price").alias("day_max_price"))


def price_changes(flat: DataFrame) -> DataFrame:
    """Each rent change between consecutive priced dates of a listing.

    After the per-day aggregation a code has at most one row per snapshot
    date, so the window over a code is bounded by the number of snapshots.
    """
    days = daily_prices(flat).where(F.col("day_price").isNotNull())
    w = Window.partitionBy("propertyCode").orderBy("snapshot_date")
    return (days
            .select("propertyCode", "snapshot_date", F.col("day_price").alias("price"),
                    F.lag("snapshot_date").over(w).alias("previous_date"),
                    F.lag("day_price").over(w).alias("previous_price"))
            .where(F.col("previous_date").isNotNull() & (F.col("price") != F.col("previous_price")))
            .select("propertyCode", "previous_date", "snapshot_date", "previous_price", "price",
                    (F.col("price") - F.col("previous_price")).alias("change")))


def price_history(flat: DataFrame) -> DataFrame:
    """A listing's first and last dates, date count, first/last price and price range."""
    days = daily_prices(flat)
    priced_date = F.when(F.col("day_price").isNotNull(), F.col("snapshot_date"))
    return days.groupBy("propertyCode").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count("snapshot_date").alias("snapshots"),
        F.min_by("day_price", priced_date).alias("first_price"),
        F.max_by("day_price", priced_date).alias("last_price"),
        F.min("day_price").alias("min_price"),
        F.max("day_max_price").alias("max_price"),
    )


def new_and_withdrawn(flat: DataFrame) -> DataFrame:
    """Per snapshot date: codes listed, codes new that day and codes withdrawn that day.

    A code is withdrawn on the first date of the table's date sequence after
    its last date. The date sequence has one row per snapshot, so it is
    ordered in one small window.
    """
    code_days = flat.select("propertyCode", "snapshot_date").distinct()
    dates = flat.select("snapshot_date").distinct()
    next_date = (dates.withColumn("next_date", F.lead("snapshot_date").over(
        Window.orderBy("snapshot_date"))))
    spans = code_days.groupBy("propertyCode").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"))
    listed = code_days.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("listed"))
    new = (spans.groupBy(F.col("first_date").alias("snapshot_date"))
           .agg(F.count(F.lit(1)).alias("new_codes")))
    nexts = next_date.select(F.col("snapshot_date").alias("__d"), "next_date")
    gone = (join_small(spans, nexts, "last_date", "__d", "inner", null_safe=False)
            .where(F.col("next_date").isNotNull())
            .groupBy(F.col("next_date").alias("snapshot_date"))
            .agg(F.count(F.lit(1)).alias("withdrawn_codes")))
    return (listed.join(new, "snapshot_date", "left").join(gone, "snapshot_date", "left")
            .select("snapshot_date", "listed",
                    F.coalesce("new_codes", F.lit(0)).alias("new_codes"),
                    F.coalesce("withdrawn_codes", F.lit(0)).alias("withdrawn_codes")))


def distinct_codes_by_spelling(flat: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct codes per raw neighborhood value."""
    return flat.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("propertyCode", relative_error).alias("approx_codes"))


def district_rent_trend(flat: DataFrame) -> DataFrame:
    """Per (district, snapshot date) over distinct rows: codes on offer, mean rent
    and mean rent per square metre (rows with a positive size)."""
    rows = counted_rows(flat)
    sqm = F.when(F.col("price").isNotNull() & (F.col("size") > 0), F.col("price") / F.col("size"))
    return rows.groupBy("district", "snapshot_date").agg(
        F.countDistinct("propertyCode").alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg(sqm).alias("avg_sqm_price"))


def district_rent_index(flat: DataFrame, base: float = 100.0) -> DataFrame:
    """A chained matched-listing rent index per district.

    A listing counts on a date when it has a positive price then and on the
    previous date on which its district has any (its smallest price each day); it
    is credited to its district on the later date (the smallest district value
    that day). Per district and date the step is the mean log price ratio of those
    listings; the index is ``base`` times the exponential of the running sum of
    steps, so changes in which listings are on offer do not move it. Rows are
    (district, snapshot_date) with matched listings. ``previous_date`` is the date that
    the row is compared with; where the row before it has an older one, no listing
    matched in between, and changes across that gap are not in the index.
    """
    priced = flat.where((F.col("price") > 0) & F.col("snapshot_date").isNotNull())
    previous = priced.select("district", "snapshot_date").distinct().select(
        F.struct("district", "snapshot_date").alias("__day"),
        F.lag("snapshot_date").over(Window.partitionBy("district").orderBy("snapshot_date")).alias("previous_date"))
    days = priced.groupBy("propertyCode", "snapshot_date").agg(
        F.min("price").alias("price"), F.min("district").alias("district"))
    w = Window.partitionBy("propertyCode").orderBy("snapshot_date")
    steps = days.select(F.struct("district", "snapshot_date").alias("__at"), "district", "snapshot_date", "price",
                        F.lag("snapshot_date").over(w).alias("__pd"), F.lag("price").over(w).alias("__pp"))
    matched = join_small(steps, previous, "__at", "__day", "inner").where(F.col("__pd") == F.col("previous_date"))
    per_day = matched.groupBy("district", "snapshot_date", "previous_date").agg(
        F.count(F.lit(1)).alias("matched_listings"),
        F.avg(F.log(F.col("price") / F.col("__pp"))).alias("__step"))
    running = Window.partitionBy("district").orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_day.select("district", "snapshot_date", "previous_date", "matched_listings",
                          (F.lit(base) * F.exp(F.sum("__step").over(running))).alias("rent_index"))


def survival_by_district(flat: DataFrame) -> DataFrame:
    """Per (district, days) at which listings ended: codes at risk, codes that ended and
    the share still listed after so many days.

    A code is on offer from its first date to the first date of the table after its last one;
    gaps in between are ignored. Codes on the table's last date haven't ended. They count as at risk for
    as long as they were seen, and no end is made up for them (the product-limit
    estimate). A code counts in every district that it names on its first date. Rows
    without a date play no part.
    """
    dated = flat.where(F.col("snapshot_date").isNotNull())
    dates = dated.select("snapshot_date").distinct()
    ends = dates.select(F.col("snapshot_date").alias("__last"),
                        F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("end"))
    code = Window.partitionBy("propertyCode")
    spans = (dated.groupBy("propertyCode", "district").agg(F.min("snapshot_date").alias("here"), F.max("snapshot_date").alias("last"))
             .withColumn("start", F.min("here").over(code)).withColumn("last", F.max("last").over(code))
             .where(F.col("here") == F.col("start")))
    seen = join_small(spans, ends, "last", "__last", "inner", null_safe=False)
    lives = (seen.groupBy("district", F.datediff(F.coalesce("end", "last"), "start").alias("days"))
             .agg(F.count(F.lit(1)).alias("codes"), F.count("end").alias("ended")))
    longer = Window.partitionBy("district").orderBy(F.desc("days"))
    shorter = Window.partitionBy("district").orderBy("days")
    return (lives.withColumn("at_risk", F.sum("codes").over(longer))
            .withColumn("still_listed", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
            .where(F.col("ended") > 0).select("district", "days", "at_risk", "ended", "still_listed"))
