"""Mixing text sources to target weights.

Every document gets a hash-random key. Within a source the documents are ordered by
key, the words before each one are summed up, and the source is cut where its
budget ends; a budget above the source's size repeats it as a whole first. The order
is split into ranges of the key, so the running sums need no more than one range
of a source at a time, however large the source is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.tables import read, stored, word_count

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
ROWS_PER_RANGE = 20_000
SEED = 17


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0, most: int = MOST_EPOCHS) -> DataFrame:
    """(origin, source_size, target) from one row per source (origin, source_size).

    The sources in code-point order, the null source last, have the weights in turn
    and divide ``share`` of all sizes. A target stops at ``most`` times its source's
    size, and the others share what is left by weight. So every target is the smaller
    of that bound and its weight times one common level, which is found by looking
    at the sources in the order in which they reach their bounds.
    """
    place = F.row_number().over(Window.orderBy(F.col("origin") == "", "origin")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("bound", F.lit(most) * F.col("source_size"))
    filling = Window.orderBy(F.col("bound") / F.col("weight"), "origin")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("bound").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = ((F.sum("source_size").over(everything) * share - full)
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("level", level)
    found = F.max(F.when(F.col("level") <= F.col("bound") / F.col("weight"), F.col("level"))).over(everything)
    return rows.withColumn("found", found).select(
        "origin", "source_size", F.least(F.col("bound").cast("double"), F.col("found") * F.col("weight")).alias("target"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0, most: int = MOST_EPOCHS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``size`` is the number of words, ``target`` the words wanted of the document's source
    and ``taken`` those that the mix takes of the document, repeats counted. One document
    of a source may be taken in part, so that a source's words meet its target exactly.
    Null sources are a source of their own; null and empty texts have size 0.
    """
    key = F.xxhash64(F.lit(SEED), "doc_id").bitwiseAND(F.lit(2**63 - 1))
    rows = stored(docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"),
                              word_count().alias("size"), key.alias("key")), "sizes")
    bits = max(0, math.ceil(math.log2(max(1, rows.count() / ROWS_PER_RANGE))))
    rows = rows.withColumn("range", F.shiftright("key", 63 - bits) if bits else F.lit(0).cast("long"))
    ranges = rows.groupBy("origin", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("origin").orderBy("range")) - F.col("words")
    targets = source_targets(ranges.groupBy("origin").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("long")
    ranges = (ranges.withColumn("before", before).join(targets, "origin")
              .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
              .withColumn("rest", budget - F.col("epochs") * F.col("source_size")).drop("words"))
    inside = F.sum("size").over(Window.partitionBy("origin", "range").orderBy("key", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.col("inside")))
    return (rows.withColumn("inside", inside).join(ranges, ["origin", "range"])
            .select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **mix: object) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once or repeated, but always whole.

    The one document at which a source's budget ends is taken if that leaves the source nearer to
    its target. Documents without words use no budget and stay once. Rows that share id
    and size are taken alike. ``docs`` may have any further columns.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    taken = mixed(docs, **mix).select(F.col("doc_id").alias("id"), F.col("size").alias("words"), copies.alias("copies")).dropDuplicates(["id", "words"])
    rows = docs.select(F.col("doc_id").alias("own_id"), word_count().alias("own_words"), F.struct("*").alias("row"))
    chosen = rows.join(taken.where("copies > 0"), F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_words") == F.col("words")))
    return chosen.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return mixed(read(spark, base, "documents"))
