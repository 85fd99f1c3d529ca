"""Writers for the formatted zone, KPI reports and collections."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentgrid.session import fresh_run_dir


def _folder(spark: SparkSession, path: str) -> tuple:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _folder(spark, path)
    return files.exists(found)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run created itself (staging output)."""
    files, found = _folder(spark, path)
    files.delete(found, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later
    jobs neither repeat its work nor depend on the executors that did it."""
    path = fresh_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_together(spark: SparkSession, tables: dict[str, DataFrame], accept: Callable[[], None] = lambda: None) -> None:
    """Writes ``tables`` as plain Parquet folders by their paths. Earlier ones are replaced only
    once all new ones are complete and ``accept``, which may raise an error, has passed them.

    A path that exists is written to the shared work folder first and then overwritten
    from there. If a job dies while that happens, the complete copy stays in the work folder.
    Where readers must not notice even that, use :func:`switch_table`.
    """
    written = {path: fresh_run_dir(spark, "complete-copy") if path_exists(spark, path) else path for path in tables}
    try:
        for path, df in tables.items():
            df.write.parquet(written[path])
        accept()
    except Exception:
        for copy in written.values():
            remove_own_folder(spark, copy)
        raise
    for path, copy in written.items():
        if copy != path:
            write_parquet_replacing(spark.read.parquet(copy), path)
            remove_own_folder(spark, copy)


def switch_table(spark: SparkSession, table: str, path: str) -> None:
    """Lets ``table`` of the session's catalog read the Parquet folder ``path`` from now on. Readers
    see the old folder or the new one, never a part of either. The old folder is left in place."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def write_parquet_replacing(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as one headerless CSV part file in the folder ``path``,
    replacing earlier output. The input is a small aggregated report, so one
    final partition is cheap; the aggregation itself stays parallel."""
    df.repartition(1).write.mode("overwrite").option("header", "false").csv(path)
