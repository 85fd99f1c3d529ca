"""Shards that balance bytes, words and rows together, by vector bin packing.

Rows with equal texts form a group and stay together. Every group is a vector of its
bytes, words and rows; from large to small, each goes to the shard where the dot
product of its vector with what the shard has left is highest. Only a bounded number
of items is packed: groups too small to matter are first put together by a hash, and
a group larger than a shard is divided.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.tables import read, stored, text_bytes, word_count

SHARDS = 24
# A group is packed by itself if it holds more than this part of a shard.
PARTS = 256
ROWS_PER_CELL = 20_000
MEASURES = ["size", "words", "rows"]


def packed(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, a row of ``items`` (bytes, words, rows): of those whose bytes
    it fits in, the best match for all measures, else the one with most bytes left."""
    scaled = items / np.maximum(1, items.sum(axis=0)) * shards
    left = np.ones((shards, items.shape[1]))
    chosen = np.zeros(len(items), np.int64)
    for k in np.argsort(-scaled.max(axis=1), kind="stable"):
        fits = left[:, 0] >= scaled[k, 0]
        chosen[k] = np.argmax(np.where(fits, left @ scaled[k], -np.inf)) if fits.any() else np.argmax(left[:, 0])
        left[chosen[k]] -= scaled[k]
    return chosen


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as an empty one. The
    shards' sizes are near equal (``law`` is 'bytes'), as far as single documents allow.
    ``slot`` numbers a shard's rows from 0 without gaps. ``grown_shard`` is null: with
    another number of shards everything is packed anew.
    """
    text = text_bytes()
    rows = stored(docs.select("doc_id", (F.length(text) + 8).cast("long").alias("size"), word_count().alias("words"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")), "shards")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    group = ["hash", "text_crc32", "size"]
    # No more than shards * PARTS groups can hold that part of all bytes each.
    large = (rows.groupBy(*group).agg(F.sum("size").alias("bytes")).where(F.col("bytes") * shards * PARTS > total)
             .withColumn("pieces", F.when(F.col("bytes") * shards > total, F.ceil(F.col("bytes") * shards * 2 / F.lit(max(1, total)))).otherwise(1)))
    piece = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("pieces"))
    item = F.when(F.col("pieces").isNull(), F.concat(F.lit("small "), F.pmod("hash", F.lit(shards * PARTS)).cast("string"))).otherwise(
        F.concat_ws(" ", *group, piece))
    rows = rows.join(F.broadcast(large), group, "left").withColumn("item", item)
    items = rows.groupBy("item").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")).orderBy("item").toPandas()
    items["shard"] = packed(items[MEASURES].to_numpy(float), shards)
    placed = docs.sparkSession.createDataFrame(items[["item", "shard"]], "item string, shard int")

    # Slots: rows are counted in cells of a shard, and numbered within each.
    cells = max(1, count // (shards * ROWS_PER_CELL))
    rows = rows.join(F.broadcast(placed), "item").withColumn("cell", F.pmod(F.xxhash64("doc_id", "hash"), F.lit(cells)))
    counts = rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("shard", "cell", (F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "hash")) - 1
    return rows.withColumn("number", number).join(counts, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("number")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in shards of near equal size."""
    return sharded(read(spark, base, "documents"))
