"""Streaming jobs run to completion over a recorded topic or snapshot files.

Each job starts its streaming query with an ``availableNow`` trigger against
the recorded input, writes to a sink in a fresh folder of the work area with
its own checkpoint, waits for the input to be consumed and returns the sink's
content. In production the same functions run with a processing-time trigger
against a broker topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.plans.inputs import FORMATTED_SQL, STREAMED_LISTINGS_SQL, Inputs
from rentgrid.plans.training import _trained
from rentgrid.session import fresh_run_dir
from rentgrid.sources.tables import table_path
from rentgrid.streaming import hours, offers, repeats
from rentgrid.streaming import listings as listing_stream
from rentgrid.streaming.io import Topic, read_batches

DRAIN = {"availableNow": True}


def _topic(base: str) -> Topic:
    return Topic("parquet", table_path(base, "rent_messages"))


def score_rent_stream(spark: SparkSession, base: str) -> DataFrame:
    """Trains the classifier, then scores the recorded offer topic as a stream."""
    _, model_path, _ = _trained(spark, base)
    run = fresh_run_dir(spark, "scoring")
    sink = Topic("parquet", f"{run}/scored")
    quarantine = Topic("parquet", f"{run}/quarantine")
    offers.run_scoring(spark, _topic(base), model_path, sink, quarantine, f"{run}/checkpoint",
                       DRAIN).awaitTermination()
    return read_batches(spark, sink, offers.SCORED_SCHEMA).select(*offers.SCORED_COLUMNS)


def stream_predictions_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Trains the classifier, then keeps hourly figures of the scored offer topic per neighborhood id."""
    _, model_path, _ = _trained(spark, base)
    run = fresh_run_dir(spark, "hourly-predictions")
    sink = Topic("parquet", f"{run}/hours")
    hours.run_hourly_predictions(spark, _topic(base), model_path, sink, f"{run}/checkpoint", DRAIN).awaitTermination()
    return hours.read_hourly_predictions(spark, sink)


def stream_unique_offers(spark: SparkSession, base: str) -> DataFrame:
    """Each offer of the recorded topic once, however frequently and late the broker delivered it."""
    run = fresh_run_dir(spark, "unique-offers")
    sink = Topic("parquet", f"{run}/offers")
    repeats.run_unique_offers(spark, _topic(base), sink, f"{run}/checkpoint", DRAIN).awaitTermination()
    return read_batches(spark, sink, repeats.OFFER_SCHEMA).select(*repeats.OFFER_SCHEMA.fieldNames())


def stream_offer_stats_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Running offer statistics per neighborhood id once the whole topic is read."""
    run = fresh_run_dir(spark, "offer-stats")
    offers.run_offer_stats(spark, _topic(base), f"{run}/stats", f"{run}/checkpoint", DRAIN).awaitTermination()
    return spark.read.parquet(offers.latest_snapshot_path(spark, f"{run}/stats"))


STREAM_OFFER_STATS_BY_NEIGHBORHOOD_SQL = """
WITH m AS (SELECT string_split(decode(value), ',') AS f FROM rent_messages WHERE value IS NOT NULL),
p AS (SELECT f[2] AS neighborhood_id, TRY_CAST(f[3] AS INTEGER) AS price FROM m
      WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+'))
SELECT neighborhood_id, count(*) AS offers, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM p WHERE price IS NOT NULL GROUP BY 1"""


def stream_latest_listings(spark: SparkSession, base: str) -> DataFrame:
    """The latest-row-per-code table maintained by streaming upserts of snapshot rows."""
    run = fresh_run_dir(spark, "latest-listings")
    table = f"{run}/table"
    listing_stream.run_latest_listings(spark, table_path(base, "listings"), table,
                                       f"{run}/checkpoint", DRAIN).awaitTermination()
    return listing_stream.read_latest_listings(spark, table)


def stream_offer_vs_market_price(spark: SparkSession, base: str) -> DataFrame:
    """Each streamed offer against the mean listed rent of its neighborhood."""
    run = fresh_run_dir(spark, "offer-vs-market")
    sink = Topic("parquet", f"{run}/out")
    offers.run_offers_vs_market(spark, _topic(base), Inputs(spark, base).formatted, sink,
                                f"{run}/checkpoint", DRAIN).awaitTermination()
    return spark.read.parquet(sink.location)


STREAM_OFFER_VS_MARKET_PRICE_SQL = f"""
WITH {FORMATTED_SQL},
mk AS (SELECT neighborhood_id, avg(price) AS market_avg_price FROM formatted GROUP BY 1),
m AS (SELECT "partition", "offset", string_split(decode(value), ',') AS f FROM rent_messages WHERE value IS NOT NULL),
p AS (SELECT "partition", "offset", f[2] AS neighborhood_id, TRY_CAST(f[3] AS INTEGER) AS price FROM m
      WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+'))
SELECT p."partition", p."offset", p.neighborhood_id, p.price, mk.market_avg_price,
       CASE WHEN mk.market_avg_price = 0 THEN NULL ELSE p.price / mk.market_avg_price END AS price_ratio
FROM p JOIN mk ON p.neighborhood_id = mk.neighborhood_id WHERE p.price IS NOT NULL"""

STREAM_LATEST_LISTINGS_SQL = f"WITH {STREAMED_LISTINGS_SQL} SELECT * FROM latest"


def offer_price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Streamed offers priced outside 1.5 interquartile ranges of their neighborhood's listed rents."""
    run = fresh_run_dir(spark, "offer-outliers")
    sink = Topic("parquet", f"{run}/out")
    offers.run_offer_outliers(spark, _topic(base), Inputs(spark, base).formatted, sink,
                              f"{run}/checkpoint", DRAIN).awaitTermination()
    return spark.read.parquet(sink.location)


OFFER_PRICE_OUTLIERS_SQL = f"""
WITH {FORMATTED_SQL},
q AS (SELECT neighborhood_id, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.75) AS p75
      FROM formatted WHERE price IS NOT NULL GROUP BY 1),
fq AS (SELECT *, p25 - 1.5 * (p75 - p25) AS low_fence, p75 + 1.5 * (p75 - p25) AS high_fence FROM q),
m AS (SELECT "partition", "offset", string_split(decode(value), ',') AS f FROM rent_messages WHERE value IS NOT NULL),
p AS (SELECT "partition", "offset", f[2] AS neighborhood_id, TRY_CAST(f[3] AS INTEGER) AS price FROM m
      WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+'))
SELECT p."partition", p."offset", p.neighborhood_id, p.price, fq.p25, fq.p75, fq.low_fence, fq.high_fence,
       CASE WHEN p.price < fq.low_fence THEN 'low' ELSE 'high' END AS direction
FROM p JOIN fq ON p.neighborhood_id = fq.neighborhood_id
WHERE p.price IS NOT NULL AND (p.price < fq.low_fence OR p.price > fq.high_fence)"""
