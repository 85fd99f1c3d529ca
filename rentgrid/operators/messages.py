"""Rent-offer message parsing, shared by batch and streaming jobs.

A message value is UTF-8 text ``tag,neighborhood_id,price``. A record is
well formed when splitting on commas gives at least three fields and the third
is strict ASCII integer text inside the 32-bit range; later fields are
ignored. Everything else is routed to a quarantine with a reason, so that
parsed and quarantined records together account for every record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.columns import int32_from_text

MISSING_VALUE = "missing_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_PRICE = "bad_price"


def _with_fields(records: DataFrame) -> DataFrame:
    raw = F.col("value").cast("string")
    fields = F.split(raw, ",", -1)
    return records.select(
        "partition", "offset", "timestamp",
        raw.alias("raw"),
        fields.alias("__f"),
        int32_from_text(F.get(fields, 2)).alias("__price"))


def _reason():
    return (F.when(F.col("raw").isNull(), F.lit(MISSING_VALUE))
            .when(F.size("__f") < 3, F.lit(TOO_FEW_FIELDS))
            .when(F.col("__price").isNull(), F.lit(BAD_PRICE)))


def parse_messages(records: DataFrame, on_malformed: str = "skip") -> DataFrame:
    """(partition, offset, timestamp, tag, neighborhood_id, price) of well-formed
    records; duplicate deliveries are kept.

    ``on_malformed="skip"`` leaves malformed records to :func:`quarantine_messages`;
    ``"fail"`` makes the query fail on the first one instead."""
    split = _with_fields(records)
    if on_malformed == "fail":
        split = split.withColumn("__reason", _reason()).where(
            F.when(F.col("__reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("malformed record: "), F.col("__reason"))))
            .otherwise(F.lit(True)))
    elif on_malformed != "skip":
        raise ValueError(f"on_malformed must be 'skip' or 'fail', not {on_malformed!r}")
    return (split.where(_reason().isNull())
            .select("partition", "offset", "timestamp",
                    F.get("__f", 0).alias("tag"),
                    F.get("__f", 1).alias("neighborhood_id"),
                    F.col("__price").alias("price")))


def quarantine_messages(records: DataFrame) -> DataFrame:
    """(partition, offset, timestamp, raw, reason) of every record that cannot be parsed."""
    split = _with_fields(records)
    return (split.withColumn("reason", _reason())
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "raw", "reason"))


def format_line(scored: DataFrame) -> DataFrame:
    """Adds ``line``: tag, neighborhood id, price and predicted rooms joined by commas, unquoted."""
    return scored.withColumn("line", F.concat_ws(",", F.col("tag"), F.col("neighborhood_id"),
                                                 F.col("price").cast("string"),
                                                 F.col("predicted_rooms").cast("string")))
