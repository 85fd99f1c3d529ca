"""The stored listing history, a Parquet folder partitioned by ``valid_to``.

Rows that have ended never change again. Adding a snapshot therefore reads and rewrites only the
partition of the rows still open, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.functions.columns import snapshot_date
from rentgrid.operators.history import STATE, listing_runs
from rentgrid.schemas import LISTINGS
from rentgrid.session import fresh_run_dir
from rentgrid.sources.sinks import path_exists, remove_own_folder

_STORED = T.StructType([*[LISTINGS[c] for c in STATE], *[T.StructField(c, T.DateType()) for c in ("valid_from", "last_seen", "valid_to")]])


def _write(runs: DataFrame, path: str, overwrite: str) -> None:
    """Rebalancing keeps the files few and lets adaptive execution split the large open partition."""
    (runs.hint("rebalance", "valid_to").write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy("valid_to").parquet(path))


def _complete_copy(runs: DataFrame) -> tuple[DataFrame, str]:
    copy = fresh_run_dir(runs.sparkSession, "listing-history")
    runs.write.parquet(copy)
    return runs.sparkSession.read.schema(runs.schema).parquet(copy), copy


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path)


def write_history(listings: DataFrame, path: str) -> None:
    """Stores the history of all raw ``listings`` at ``path``. An earlier one is replaced only once
    the new one is complete; if a job dies while that happens, the complete copy stays in the work folder."""
    runs = listing_runs(listings)
    if not path_exists(listings.sparkSession, path):
        _write(runs, path, "static")
        return
    complete, copy = _complete_copy(runs)
    _write(complete, path, "static")
    remove_own_folder(listings.sparkSession, copy)


def add_snapshots(listings: DataFrame, path: str) -> None:
    """Adds the snapshots in raw ``listings`` that are later than the stored history, with the same
    result as a full run over all snapshots.

    Dates up to the last stored one are skipped, so a step that failed can be repeated. A snapshot
    that was left out in the past needs a full run of :func:`write_history`.
    """
    spark = listings.sparkSession
    still_open = read_history(spark, path).where(F.col("valid_to").isNull())
    last = still_open.agg(F.max("last_seen")).first()[0]
    if last is None:
        write_history(listings, path)
        return
    later = listings.where(snapshot_date("snapshot") > F.lit(last))
    if later.isEmpty():
        return
    complete, copy = _complete_copy(listing_runs(later, still_open))
    # Rows that ended come first: until the open ones are replaced, a repeated step starts from the same state.
    _write(complete.where(F.col("valid_to").isNotNull()), path, "dynamic")
    _write(complete.where(F.col("valid_to").isNull()), path, "dynamic")
    remove_own_folder(spark, copy)
