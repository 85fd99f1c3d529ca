"""Incremental maintenance of the latest-row-per-code listing table.

Snapshot rows arrive as a stream in any order and batch size. Each
micro-batch is reduced to its latest row per code and merged with the stored
table by the same total order the batch job uses (newest snapshot date first,
then a fixed order over the other columns), so the result after all rows is
the same whatever the arrival order, and an older row that arrives late never
replaces a newer one.

The stored table is a plain Parquet folder partitioned by a hash of the code into
``buckets``. A batch merges the buckets that its codes fall in, first into a complete copy and then
from there into the table. If it stops while the table is written, the repeated batch starts from
that copy, so nothing is lost. Choose as many buckets as the table has files: then a
batch with few codes rewrites little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentgrid import schemas
from rentgrid.operators.listings import flatten_listings, latest_per_code
from rentgrid.session import fresh_run_dir
from rentgrid.sources.sinks import path_exists, remove_own_folder
from rentgrid.streaming.io import read_file_stream

BUCKET = "code_bucket"
DEFAULT_BUCKETS = 32


def code_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("propertyCode")), F.lit(buckets)).cast("int")


def merge_latest(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """The latest row per code over the stored rows and a batch of flattened rows."""
    batch_latest = latest_per_code(batch_rows)
    if current is None:
        return batch_latest
    return latest_per_code(current.unionByName(batch_latest))


def replace_buckets(merged: DataFrame, table: str) -> None:
    """Writes the buckets that ``merged`` holds over those of ``table``; the others stay.

    Rows are brought together by bucket first. A task then sorts a share of bounded size before it
    writes, and not a whole part of the stored files, which is many times as large in memory."""
    merged.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table)


def upsert_writer(spark: SparkSession, table: str, buckets: int, work: str | None = None):
    """A batch function that merges rows into ``table``. ``work`` is the folder of the complete
    copies, where a restarted stream finds that of the batch that it repeats."""
    work = work or fresh_run_dir(spark, "merged-listings")
    own: list[str] = []

    def merge(batch: DataFrame, epoch: int) -> None:
        copy = f"{work}/{epoch}"
        stored = T.StructType([*batch.schema, T.StructField(BUCKET, T.IntegerType())])
        if not path_exists(spark, f"{copy}/_SUCCESS"):
            rows = batch.withColumn(BUCKET, code_bucket(buckets))
            touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            if not touched:
                return
            current = None
            if path_exists(spark, table):
                current = spark.read.schema(stored).parquet(table).where(F.col(BUCKET).isin(touched))
            # Rebalance keeps rows of a bucket together but lets adaptive execution
            # split a large bucket over several tasks (and files) and merge small ones.
            merge_latest(current, rows).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(copy)
            own.append(copy)
        replace_buckets(spark.read.schema(stored).parquet(copy), table)
        for old in [c for c in own if c != copy]:
            remove_own_folder(spark, old)
            own.remove(old)
    return merge


def run_latest_listings(spark: SparkSession, source: str, table: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None,
                        buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Streams listing snapshot files from ``source`` and upserts them into ``table``."""
    rows = flatten_listings(read_file_stream(spark, source, schemas.LISTINGS,
                                             max_files_per_trigger=max_files_per_trigger), keep_snapshot=True)
    return (rows.writeStream.foreachBatch(upsert_writer(spark, table, buckets, f"{checkpoint}/merged"))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_latest_listings(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table, one row per code, without the snapshot name and bucket."""
    if not path_exists(spark, table):
        return flatten_listings(spark.createDataFrame([], schemas.LISTINGS))
    return spark.read.parquet(table).drop("snapshot", BUCKET)
