"""How far incoming rent offers have moved away from what the room classifier learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.operators import rooms
from rentgrid.session import shared_work_dir

_MICROS_PER_DAY = 86_400_000_000


def _price_gap(offered: DataFrame, learned: DataFrame, examples: int) -> DataFrame:
    """(day, price_gap): the greatest distance between the two running shares over all prices.

    Between two prices of a day only the examples' share changes, and it never falls. So the
    greatest distance lies at a price of the day or right below one, and only those are compared.
    Both windows run over distinct prices, not over offers or listings.
    """
    prices = (learned.select("price", "n").unionByName(offered.select("price", F.lit(0).alias("n")))
              .groupBy("price").agg(F.sum("n").alias("at")))
    running = prices.select("price", F.sum("at").over(Window.orderBy("price")).alias("to"), "at")
    day = Window.partitionBy("day")
    both = (offered.groupBy("day", "price").agg(F.sum("n").alias("day_at")).join(running, "price")
            .withColumn("day_to", F.sum("day_at").over(day.orderBy("price")))
            .withColumn("offers", F.sum("day_at").over(day).cast("double")))
    here = F.abs(F.col("day_to") * F.lit(float(examples)) - F.col("to") * F.col("offers"))
    below = F.abs((F.col("day_to") - F.col("day_at")) * F.lit(float(examples)) - (F.col("to") - F.col("at")) * F.col("offers"))
    return both.groupBy("day").agg(F.max(F.greatest(here, below) / (F.col("offers") * examples)).alias("price_gap"))


def input_drift(offers: DataFrame, formatted: DataFrame) -> DataFrame:
    """Per UTC day of the parsed ``offers``: their number, the share with an id that ``formatted``
    lacks, and the distances of their prices and ids from those of the training examples.

    ``price_gap`` is the two-sample Kolmogorov-Smirnov distance, ``neighborhood_gap`` the total
    variation distance. Both lie in 0 to 1 and are NULL without examples.
    """
    shared_work_dir(formatted.sparkSession)
    # The only pass over the listings: all that follows reads counts.
    zone = formatted.groupBy("neighborhood_id", "price", "rooms").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    learned = rooms.training_examples(zone)
    examples = learned.agg(F.sum("n")).first()[0] or 0
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / _MICROS_PER_DAY).cast("int"))
    offered = (offers.groupBy(day.alias("day"), "neighborhood_id", F.col("price").cast("double").alias("price"))
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())

    ids = (zone.select("neighborhood_id", F.lit(0).alias("n")).unionByName(learned.select("neighborhood_id", "n"))
           .groupBy("neighborhood_id").agg(F.sum("n").alias("learned")))
    per_id = (offered.groupBy("day", "neighborhood_id").agg(F.sum("n").alias("n")).join(ids, "neighborhood_id", "left")
              .withColumn("offers", F.sum("n").over(Window.partitionBy("day"))))
    # Shares add up to 1 on both sides, so half of all differences is what the day has in excess.
    excess = F.greatest(F.col("n") * F.lit(float(examples)) - F.coalesce("learned", F.lit(0)) * F.col("offers"), F.lit(0.0))
    days = per_id.groupBy("day", "offers").agg(
        (F.sum(F.when(F.col("learned").isNull(), F.col("n")).otherwise(0)) / F.col("offers")).alias("unknown_share"),
        F.try_divide(F.sum(excess), F.col("offers") * F.lit(float(examples))).alias("neighborhood_gap"))
    if not examples:
        return days.select("day", "offers", "unknown_share", F.lit(None).cast("double").alias("price_gap"), "neighborhood_gap")
    return days.join(_price_gap(offered, learned, examples), "day").select(
        "day", "offers", "unknown_share", "price_gap", "neighborhood_gap")
