"""Hands on each rent offer once, although the broker delivers some of them twice.

The stream remembers every offer that it has published, without a time limit, so a repeat is
recognised however late it arrives. That memory grows with the number of different offers and is
therefore kept in files on the executors' disks, with changes saved to the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentgrid.operators import messages
from rentgrid.streaming.io import Topic, read_message_stream, write_batch

OFFER = ["tag", "neighborhood_id", "price"]
OFFER_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()), T.StructField("neighborhood_id", T.StringType()),
    T.StructField("price", T.IntegerType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk instead of in the executors' heap."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _STATE_ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def run_unique_offers(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publishes the first delivery of every well-formed offer in ``source`` to ``sink``.

    Deliveries are of the same offer when tag, neighborhood id and price are equal. A broker topic
    gets ``tag,neighborhood_id,price`` lines, a file sink all columns of ``OFFER_SCHEMA``. After
    a restart the last batch may run again: a file sink then replaces its output, while a
    broker may get that batch's lines a second time.
    """
    if sink.same_as(source):
        raise ValueError("the output topic must differ from the input topic")
    offers = messages.parse_messages(read_message_stream(spark, source, max_files_per_trigger))

    def publish(new: DataFrame, batch_id: int) -> None:
        write_batch(new.withColumn("line", F.concat_ws(",", *OFFER)) if sink.fmt == "kafka" else new, sink, batch_id, "line")

    with state_on_disk(spark):
        return (offers.select(*OFFER_SCHEMA.fieldNames()).dropDuplicates(OFFER).writeStream.foreachBatch(publish)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())
