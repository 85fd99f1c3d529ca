"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.sources.sinks import stored as stored

# A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """A repeatable fold number from the CRC-32 of the id written as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def text_bytes(text: str = "text") -> Column:
    """The UTF-8 bytes of a text column, empty where it is null."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def word_count(text: str = "text") -> Column:
    """Number of words of a text column, 0 where it is null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def most_frequent(counts: DataFrame, n: str, limit: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``, at most ``limit`` of them: all from the
    lowest count on that leaves no more. Only the distribution of ``n`` is sorted."""
    sizes = counts.groupBy(F.col(n).alias("least")).agg(F.count(F.lit(1)).alias("rows"))
    above = F.sum("rows").over(Window.orderBy(F.desc("least")))
    least = sizes.withColumn("above", above).where(F.col("above") <= limit).agg(F.min("least")).first()[0]
    return counts.where(F.col(n) >= least) if least is not None else counts.limit(0)
