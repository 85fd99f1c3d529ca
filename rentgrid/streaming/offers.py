"""Streaming jobs over rent offers: scoring, running statistics and market comparison."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentgrid.functions.columns import safe_divide
from rentgrid.operators import market, messages, rooms
from rentgrid.operators.joins import join_small
from rentgrid.session import shared_work_dir
from rentgrid.sources.sinks import remove_own_folder
from rentgrid.streaming.io import Topic, read_message_stream, start_sink, write_batch

SCORED_COLUMNS = ["partition", "offset", "tag", "neighborhood_id", "price", "predicted_rooms", "line"]
SCORED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("tag", T.StringType()), T.StructField("neighborhood_id", T.StringType()),
    T.StructField("price", T.IntegerType()), T.StructField("predicted_rooms", T.IntegerType()),
    T.StructField("line", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType())])


def score_offers(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Each parsed offer with the model's room class and its published line."""
    scored = rooms.predict_rooms(model, parsed)
    return messages.format_line(scored).select(*SCORED_COLUMNS)


def run_scoring(spark: SparkSession, source: Topic, model_path: str, sink: Topic,
                quarantine: Topic, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Starts the scoring stage: scored lines to ``sink`` and rejected records to
    ``quarantine``.

    One streaming query reads the topic once; each micro-batch is persisted,
    scored and split, and both outputs are written for that batch id (see
    :func:`write_batch`), so a replayed batch replaces its own output. The model
    is loaded once per run. The sinks may not be the source topic, because
    published lines are themselves valid offers and would loop.
    """
    if sink.same_as(source) or quarantine.same_as(source):
        raise ValueError("the output topic must differ from the input topic")
    model = rooms.load_model(model_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(score_offers(model, messages.parse_messages(batch)), sink, batch_id, "line")
            write_batch(messages.quarantine_messages(batch), quarantine, batch_id, "raw")
        finally:
            batch.unpersist()

    return (read_message_stream(spark, source).writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def offer_stats(parsed: DataFrame) -> DataFrame:
    """Offers, mean, smallest and largest price per neighborhood id."""
    return parsed.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def snapshot_writer(spark: SparkSession, out: str):
    """A batch function that writes each complete result as ``out/batch-<epoch>``.

    Rewriting the same epoch after a restart overwrites the same folder, so a
    replayed batch never leaves two copies. Once a newer snapshot is complete,
    the older ones this writer produced in the same run are removed."""
    written: list[str] = []

    def write(batch: DataFrame, epoch: int) -> None:
        path = f"{out}/batch-{epoch:012d}"
        batch.write.mode("overwrite").parquet(path)
        for old in [p for p in written if p != path]:
            remove_own_folder(spark, old)
            written.remove(old)
        if path not in written:
            written.append(path)
    return write


def latest_snapshot_path(spark: SparkSession, out: str) -> str | None:
    """The newest completed ``batch-<epoch>`` folder under ``out``, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [s.getPath().getName() for s in fs.listStatus(root)
            if s.getPath().getName().startswith("batch-")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return f"{out}/{max(done)}" if done else None


def run_offer_stats(spark: SparkSession, source: Topic, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keeps running offer statistics per neighborhood id in the state store and
    writes the full table after every micro-batch. Record timestamps play no
    part, so late records count like any other."""
    stats = offer_stats(messages.parse_messages(read_message_stream(spark, source)))
    return (stats.writeStream.outputMode("complete").foreachBatch(snapshot_writer(spark, out))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def market_prices(formatted: DataFrame) -> DataFrame:
    """Mean listed rent per neighborhood id of the formatted zone."""
    return formatted.groupBy("neighborhood_id").agg(F.avg("price").alias("market_avg_price"))


def offers_vs_market(parsed: DataFrame, market: DataFrame) -> DataFrame:
    """Each offer whose id has listings, with the id's mean rent and the offer's ratio to it."""
    m = market.select(F.col("neighborhood_id").alias("__mid"), "market_avg_price")
    joined = join_small(parsed, m, "neighborhood_id", "__mid", "inner", null_safe=False)
    return joined.select("partition", "offset", "neighborhood_id", "price", "market_avg_price",
                         safe_divide(F.col("price"), F.col("market_avg_price")).alias("price_ratio"))


def run_offers_vs_market(spark: SparkSession, source: Topic, formatted: DataFrame, sink: Topic,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream-static join of parsed offers with the formatted zone's mean rents."""
    shared_work_dir(spark)
    # One row per neighborhood id; checkpointed so micro-batches do not rebuild it.
    market = market_prices(formatted).checkpoint(eager=True)
    parsed = messages.parse_messages(read_message_stream(spark, source))
    out = offers_vs_market(parsed, market)
    return start_sink(out, sink, checkpoint, trigger or {"processingTime": "1 second"})


def rent_fences(formatted: DataFrame, k: float = 1.5) -> DataFrame:
    """Per neighborhood id with listed rents: quartiles and Tukey fences
    p25 - k * IQR and p75 + k * IQR."""
    q = market.rent_quartiles(formatted).where(F.col("priced") > 0)
    iqr = F.col("p75") - F.col("p25")
    return q.select("neighborhood_id", "p25", "p75",
                    (F.col("p25") - F.lit(k) * iqr).alias("low_fence"),
                    (F.col("p75") + F.lit(k) * iqr).alias("high_fence"))


def offers_outside_fences(parsed: DataFrame, fences: DataFrame) -> DataFrame:
    """Offers whose price lies below the low fence or above the high fence of their neighborhood."""
    f = fences.withColumnRenamed("neighborhood_id", "__fid")
    joined = join_small(parsed, f, "neighborhood_id", "__fid", "inner", null_safe=False)
    direction = (F.when(F.col("price") < F.col("low_fence"), F.lit("low"))
                 .when(F.col("price") > F.col("high_fence"), F.lit("high")))
    return (joined.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("partition", "offset", "neighborhood_id", "price", "p25", "p75",
                    "low_fence", "high_fence", "direction"))


def run_offer_outliers(spark: SparkSession, source: Topic, formatted: DataFrame, sink: Topic,
                       checkpoint: str, trigger: dict | None = None, k: float = 1.5) -> StreamingQuery:
    """Streams offers and publishes those outside their neighborhood's rent fences."""
    shared_work_dir(spark)
    # One row per neighborhood id; checkpointed so micro-batches do not rebuild it.
    fences = rent_fences(formatted, k).checkpoint(eager=True)
    parsed = messages.parse_messages(read_message_stream(spark, source))
    return start_sink(offers_outside_fences(parsed, fences), sink, checkpoint,
                      trigger or {"processingTime": "1 second"})
