"""Readers for the six input tables, always with a declared schema.

A table is addressed as ``<base>/<name>.parquet``, which may be one file or a
folder of part files. Document collections can also come from JSON or from a
named connector (for example a document store), see :func:`scan_collection`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentgrid import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every Parquet file under ``path`` (a file, folder or glob) as one table."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the known input tables under ``base``, with its declared schema."""
    return scan_parquet(spark, table_path(base, name), schemas.TABLE_SCHEMAS[name])


def scan_collection(spark: SparkSession, location: str, schema: StructType,
                    fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A document collection as a table.

    ``fmt`` is ``parquet`` or ``json`` for files at ``location``; any other
    value is passed to ``spark.read.format`` with ``options`` (for a document
    store connector, ``location`` is then the collection name).
    """
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "parquet":
        return reader.parquet(location)
    if fmt == "json":
        return reader.json(location)
    return reader.format(fmt).option("collection", location).load()


class Tables:
    """The inputs of one run, read lazily from a base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLE_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
