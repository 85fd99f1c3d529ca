"""Batch jobs over the rent-offer message topic, read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.operators import messages
from rentgrid.plans.inputs import Inputs


def parse_rent_messages(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed offers as (partition, offset, timestamp, tag, neighborhood_id, price)."""
    return messages.parse_messages(Inputs(spark, base).tables.rent_messages)


_SPLIT_SQL = """
m AS (SELECT "partition", "offset", "timestamp", decode(value) AS raw FROM rent_messages),
s AS (SELECT *, string_split(raw, ',') AS f,
             CASE WHEN len(string_split(raw, ',')) >= 3
                       AND regexp_full_match(string_split(raw, ',')[3], '[+-]?[0-9]+')
                  THEN TRY_CAST(string_split(raw, ',')[3] AS INTEGER) END AS price
      FROM m)"""

PARSE_RENT_MESSAGES_SQL = f"""
WITH {_SPLIT_SQL}
SELECT "partition", "offset", "timestamp", f[1] AS tag, f[2] AS neighborhood_id, price
FROM s WHERE raw IS NOT NULL AND price IS NOT NULL"""


def quarantine_malformed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every record that cannot be parsed, with its raw text and the reason."""
    return messages.quarantine_messages(Inputs(spark, base).tables.rent_messages)


QUARANTINE_MALFORMED_MESSAGES_SQL = f"""
WITH {_SPLIT_SQL}
SELECT "partition", "offset", "timestamp", raw,
       CASE WHEN raw IS NULL THEN 'missing_value' WHEN len(f) < 3 THEN 'too_few_fields'
            ELSE 'bad_price' END AS reason
FROM s WHERE raw IS NULL OR price IS NULL"""
