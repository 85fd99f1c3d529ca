"""Hourly figures of scored rent offers, kept up to date for a live dashboard.

The stream holds one small state row per clock hour and neighborhood, and hands on only
those that a micro-batch changed. Hours are never closed, so a record counts in the hour
of its own timestamp however late it arrives. Counts and sums don't depend on order,
so neither the batches nor a restart changes the result: Spark commits the state with the
source's position, and a repeated batch replaces its own output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentgrid.operators import messages, rooms
from rentgrid.streaming.io import Topic, read_message_stream, write_batch

KEY = ["hour_start", "neighborhood_id"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("neighborhood_id", T.StringType()),
    T.StructField("offers", T.LongType()), T.StructField("avg_price", T.DoubleType()),
    T.StructField("avg_predicted_rooms", T.DoubleType())])


def hourly_predictions(scored: DataFrame) -> DataFrame:
    """Offers, mean price and mean predicted rooms per UTC hour and neighborhood id."""
    # Windows start at whole hours since 1970 in UTC, whatever the session's time zone.
    return (scored.groupBy(F.window("timestamp", "1 hour").alias("hour"), "neighborhood_id")
            .agg(F.count(F.lit(1)).alias("offers"), F.avg("price").alias("avg_price"),
                 F.avg("predicted_rooms").alias("avg_predicted_rooms"))
            .select(F.col("hour.start").alias("hour_start"), "neighborhood_id", "offers", "avg_price", "avg_predicted_rooms"))


def run_hourly_predictions(spark: SparkSession, source: Topic, model_path: str, sink: Topic, checkpoint: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Scores the offers of ``source`` and publishes every changed hour to ``sink``.

    A broker topic gets a JSON message per changed row, whose key names hour and neighborhood: let the
    broker keep the last message of each key. A file sink gets a folder per batch; see
    :func:`read_hourly_predictions`. The model is loaded once per run.
    """
    if sink.same_as(source):
        raise ValueError("the output topic must differ from the input topic")
    model: PipelineModel = rooms.load_model(model_path)
    scored = rooms.predict_rooms(model, messages.parse_messages(read_message_stream(spark, source, max_files_per_trigger)))

    def publish(changed: DataFrame, batch_id: int) -> None:
        if sink.fmt == "kafka":
            changed = changed.select(F.to_json(F.struct(*KEY)).alias("key"), F.to_json(F.struct(*changed.columns)).alias("value"))
        write_batch(changed, sink, batch_id, "value", "key")

    return (hourly_predictions(scored).writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_hourly_predictions(spark: SparkSession, sink: Topic) -> DataFrame:
    """The current figures from a file sink: each hour's and neighborhood's row of its last batch."""
    schema = T.StructType([*HOURLY_SCHEMA, T.StructField("batch", T.LongType())])
    rows = spark.read.schema(schema).format(sink.fmt).options(**sink.options).load(sink.location)
    figures = [f for f in HOURLY_SCHEMA.fieldNames() if f not in KEY]
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*figures), "batch").alias("last")).select(*KEY, "last.*")
