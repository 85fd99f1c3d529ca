"""The listing history: every state that a listing was offered in, with the dates it held.

A state is a code with the columns that the reports use. It has one row per unbroken run of
snapshot dates, from ``valid_from`` up to, but not including, ``valid_to``, which is NULL
while the state is still on offer. So an unchanged listing is stored once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.columns import snapshot_date
from rentgrid.operators.joins import join_small

STATE = ["propertyCode", "propertyType", "bathrooms", "rooms", "size", "neighborhood", "price", "district"]
HISTORY_COLUMNS = [*STATE, "valid_from", "valid_to"]


def listing_runs(listings: DataFrame, still_open: DataFrame | None = None) -> DataFrame:
    """The runs of all states in raw ``listings``, with ``last_seen``, each run's last date.

    ``still_open`` are the open rows of an earlier history; they continue where a state is
    also on the next date. All dates of ``listings`` must then be later than their ``last_seen``.
    Rows without a snapshot date play no part.
    """
    days = (listings.select(*STATE, snapshot_date("snapshot").alias("date")).where(F.col("date").isNotNull())
            .distinct().withColumn("since", F.col("date")))
    if still_open is not None:
        days = days.unionByName(still_open.select(*STATE, F.col("last_seen").alias("date"), F.col("valid_from").alias("since")))
    # One row per snapshot date, however many listings there are.
    in_order = Window.orderBy("date")
    dates = days.select("date").distinct().select(
        F.col("date").alias("__date"), F.row_number().over(in_order).alias("place"), F.lead("date").over(in_order).alias("next"))
    state = Window.partitionBy(*STATE).orderBy("place")
    runs = join_small(days, dates, "date", "__date", null_safe=False).withColumn("run", F.col("place") - F.row_number().over(state))
    return runs.groupBy(*STATE, "run").agg(
        F.min("since").alias("valid_from"), F.max_by("next", "date").alias("valid_to"), F.max("date").alias("last_seen")).drop("run")


def offered_on(history: DataFrame, date: datetime.date) -> DataFrame:
    """The states on offer on ``date``; between two snapshots, those of the earlier one."""
    day = F.lit(date)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*STATE)
