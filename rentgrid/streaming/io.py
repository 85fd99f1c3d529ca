"""Stream sources and sinks.

A rent-offer topic is read either from a message broker (``kafka``) or from a
folder of record files in the broker's record layout (for replays and tests).
Scored lines go to a broker topic or to a file sink; the file sink is
exactly-once with a checkpoint, the broker sink at-least-once.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rentgrid import schemas

RECORD_COLUMNS = [f.name for f in schemas.RENT_MESSAGES.fields]


# A new broker stream starts at the oldest message and takes its backlog in parts of
# at most so many messages; options of the source override both.
BROKER_READ_OPTIONS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000000"}


@dataclass
class Topic:
    """Where a stream comes from or goes to.

    ``fmt`` is ``kafka`` (``location`` is the topic, ``options`` carry
    ``kafka.bootstrap.servers`` and the like) or a file format such as
    ``parquet`` (``location`` is a folder, or a single file).
    """
    fmt: str
    location: str
    options: dict = field(default_factory=dict)

    def same_as(self, other: "Topic") -> bool:
        """True when writing to one could feed the other: the same broker topic,
        or file locations where one lies inside the other's folder."""
        if (self.fmt == "kafka") != (other.fmt == "kafka"):
            return False
        if self.fmt == "kafka":
            return (self.location == other.location and self.options.get("kafka.bootstrap.servers")
                    == other.options.get("kafka.bootstrap.servers"))

        def folder(path: str) -> str:
            path = path.rstrip("/")
            while any(ch in posixpath.basename(path) for ch in "*?[{"):
                path = posixpath.dirname(path)
            return path + "/"
        a, b = folder(self.location), folder(other.location)
        return a.startswith(b) or b.startswith(a)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A file stream over a folder or glob, or over one file (its folder, filtered to that name)."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if any(ch in path for ch in "*?[{") or is_folder(spark, path):
        return reader.load(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(folder)


def read_message_stream(spark: SparkSession, source: Topic,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of records in the declared record layout."""
    if source.fmt == "kafka":
        df = (spark.readStream.format("kafka").option("subscribe", source.location)
              .options(**(BROKER_READ_OPTIONS | source.options)).load())
        return df.select(*[F.col(c).cast(schemas.RENT_MESSAGES[c].dataType) for c in RECORD_COLUMNS])
    return read_file_stream(spark, source.location, schemas.RENT_MESSAGES, source.fmt,
                            max_files_per_trigger, source.options)


def start_sink(df: DataFrame, sink: Topic, checkpoint: str, trigger: dict,
               value_col: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Starts an append-mode query writing ``df`` to ``sink``.

    For a broker sink only ``value_col`` is published, with no key and
    ``acks=all``; a file sink keeps every column.
    """
    if sink.fmt == "kafka":
        out = df.select(F.col(value_col or "value").cast("string").alias("value"))
        writer = (out.writeStream.format("kafka").option("topic", sink.location)
                  .option("kafka.acks", "all").options(**sink.options))
    else:
        writer = df.writeStream.format(sink.fmt).options(**sink.options).option("path", sink.location)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint).trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def write_batch(df: DataFrame, sink: Topic, batch_id: int, value_col: str | None = None, key_col: str | None = None) -> None:
    """Writes one micro-batch's rows to ``sink`` from inside ``foreachBatch``.

    A file sink gets the folder ``<location>/batch=<id>``, overwritten when the
    batch is replayed after a restart, so every batch is stored exactly once.
    A broker sink publishes ``value_col`` with ``acks=all`` (at least once), with
    the key in ``key_col`` if one is named."""
    if sink.fmt == "kafka":
        key = [F.col(key_col).cast("string").alias("key")] if key_col else []
        (df.select(*key, F.col(value_col or "value").cast("string").alias("value"))
         .write.format("kafka").option("topic", sink.location).option("kafka.acks", "all")
         .options(**sink.options).save())
    else:
        df.write.mode("overwrite").format(sink.fmt).options(**sink.options).save(f"{sink.location}/batch={batch_id}")


def read_batches(spark: SparkSession, sink: Topic, schema: StructType) -> DataFrame:
    """Every batch written to a file sink by :func:`write_batch`, without the batch column."""
    return spark.read.schema(schema).format(sink.fmt).options(**sink.options).load(sink.location).drop("batch")
