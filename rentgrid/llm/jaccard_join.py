"""Groups of near-identical texts: an exact Jaccard join in metric space.

The Jaccard distance of two texts' shingle sets is a metric, so pivots can
split the texts into regions and the triangle inequality says which texts near
a border also belong to the neighboring region.

1. Single shingles are the first pivots. A text lies nearest to the pivots that
   it contains; ties are broken by one order of all shingles, frequent ones last.
   A partner within the allowed distance can lack only so many of a text's
   shingles, so copying the text to its first few pivots is a window wide
   enough for every partner. (Whole texts can't be the first pivots: nearly all
   texts have distance 1 to any other.)
2. Each such region hands over to its most typical text, the one with the
   smallest share of rare shingles. Regions of the same text merge, which makes
   one region of a group of copies.
3. Parity sketches, which never overstate a difference, drop texts without a
   possible partner before any full set is moved.
4. A region is joined recursively with exact sets: two texts become pivots, each
   text goes to the nearer one, and to both if its distances differ by at
   most twice the allowed distance, until few texts are left to compare.

Only links that connect different groups leave a region, so a group of copies
gives as many rows as texts, not as pairs. All links between texts are covered.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm import words
from rentgrid.llm.blocks import paired_blocks
from rentgrid.llm.tables import read, stored, text_bytes
from rentgrid.operators.components import connected_components
from rentgrid.operators.joins import join_small

# Shingles seen this often in one document of SAMPLED are ordered last. The list
# holds at most FREQUENT_LIMIT shingles; it steers the work, never the result.
SAMPLED = 16
FREQUENT_SEEN = 4
FREQUENT_LIMIT = 200_000
# Shingles of one block of a region, about 8 bytes each.
BLOCK_SHINGLES = 1_500_000
# A region of so few texts is compared directly.
LEAF = 48


def frequent_shingles(docs: DataFrame, text: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted hashes, frequency classes) of the most frequent shingles of a sixteenth
    of the texts."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words.shingle_sets(batch.column(0), length):
                yield pa.record_batch({"shingle": pa.array(found.view(np.int64))})

    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(SAMPLED)) == 0).select(text_bytes(text).alias("text"))
    top = (sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= FREQUENT_SEEN)
           .orderBy(F.desc("count"), "shingle").limit(FREQUENT_LIMIT).toPandas().to_numpy())
    hashes, order = np.unique(top[:, 0].astype(np.int64).view(np.uint64), return_index=True)
    return hashes, np.log2(np.maximum(top[order, 1].astype(float), 1)).astype(np.int8) + 1


def parity_sketch(found: np.ndarray) -> bytes:
    """One bit for about each shingle: the parity of the number of shingles that
    hash to it. Bits that differ between two sketches never outnumber the
    shingles that only one of the sets has."""
    bits = 1 << max(6, int(len(found)).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _described(docs: DataFrame, length: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    hashes, classes = frequent

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("n_shingles", "digest", "pivots", "rare", "sketch")}
            for found in words.shingle_sets(batch.column(1), length):
                n = len(found)
                order = np.zeros(n, np.int8)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                    order = np.where(hashes[at] == found, classes[at], 0)
                window = n + percent * n // -100 + 1 if n else 0
                out["n_shingles"].append(n)
                out["digest"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                out["pivots"].append(found[np.argsort(order, kind="stable")[:window]].view(np.int64))
                out["rare"].append(float(np.mean(order == 0)) if n else 0.0)
                out["sketch"].append(parity_sketch(found))
            yield pa.record_batch({"id": batch.column(0)} | {k: pa.array(v, t) for (k, v), t in zip(
                out.items(), (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.float64(), pa.binary()), strict=True)})

    return docs.mapInArrow(describe, "id long, n_shingles long, digest binary, pivots array<long>, rare double, sketch binary")


def _regions(texts: DataFrame, percent: int) -> DataFrame:
    """(pivot_id, id) for each text of every region that holds texts of like size."""
    near = texts.select("id", F.explode("pivots").alias("pivot"))
    shared = near.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("pivot")
    # Partners differ in size by one step at most, so they share one of two steps.
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / (1.0001 * math.log(100 / percent)))
    near = near.join(shared, "pivot").join(texts.select("id", "n_shingles", "rare"), "id").withColumn("step", F.explode(F.array(step, step + 1)))
    typical = (near.groupBy("pivot", "step").agg(F.min(F.struct("rare", "id")).alias("typical"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("pivot", "step", F.col("typical.id").alias("pivot_id")))
    return near.join(typical, ["pivot", "step"]).select("pivot_id", "id").distinct()


def possible_partners(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Whether each set may have a partner by its size and sketch."""
    found = np.zeros(len(sizes), dtype=bool)
    lengths = np.array([len(s) for s in sketches])
    for width in np.unique(lengths):
        # A sketch of twice the width folds into the narrower one.
        rows = np.flatnonzero((lengths == width) | (lengths == 2 * width))
        table = np.zeros((len(rows), width), np.uint8)
        for k, row in enumerate(rows):
            sketch = np.frombuffer(sketches[row], np.uint8)
            table[k] = sketch if len(sketch) == width else sketch[:width] ^ sketch[width:]
        table, n = table.view(np.uint64), sizes[rows]
        for k in range(len(rows) - 1):
            other = n[k + 1:]
            fits = np.flatnonzero(percent * np.maximum(other, n[k]) <= 100 * np.minimum(other, n[k])) + k + 1
            # J >= p/100 leaves at most (100-p)/(100+p) of both sizes on one side only.
            differing = np.bitwise_count(table[fits] ^ table[k]).sum(axis=1, dtype=np.int64)
            fits = fits[(100 + percent) * differing <= (100 - percent) * (n[fits] + n[k])]
            if len(fits):
                found[rows[k]] = True
                found[rows[fits]] = True
    return found


class Region:
    """The sets of one region, with exact distances from one of them to many."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), dtype=bool)
        self.percent, self.group = percent, np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def distances(self, one: int, others: np.ndarray) -> np.ndarray:
        """Jaccard distances from a set to others; links found on the way are kept."""
        own = self.codes[self.ends[one]:self.ends[one + 1]]
        self.marked[own] = True
        if len(others) * 4 > len(self.sizes):
            common = np.add.reduceat(self.marked[self.codes], self.ends[:-1], dtype=np.int64)[others]
        else:
            common = np.array([np.count_nonzero(self.marked[self.codes[self.ends[k]:self.ends[k + 1]]]) for k in others])
        self.marked[own] = False
        union = self.sizes[others] + len(own) - common
        for other in others[100 * common >= self.percent * union]:
            if self.group[other] != self.group[one]:
                self.links.append((one, int(other)))
                self.group[self.group == self.group[other]] = self.group[one]
        return 1 - common / union

    def join(self, members: np.ndarray) -> None:
        """Links all members within the allowed distance that aren't connected yet."""
        if len(members) > LEAF:
            first = self.distances(members[0], members)
            second = self.distances(members[np.argmax(first)], members)
            window = 2 * (1 - self.percent / 100) + 1e-9
            near, far = members[first - second <= window], members[second - first <= window]
            if max(len(near), len(far)) < 0.9 * len(members):
                self.join(near)
                self.join(far)
                return
        for k, one in enumerate(members[:-1]):
            rest = members[k + 1:]
            rest = rest[self.group[rest] != self.group[one]]
            if len(rest):
                self.distances(one, rest)


def joined_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, n_shingles, component_id) for every row of ``docs``.

    Texts link when their sets of ``length``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more; component_id is the smallest id reached over links.
    A text with fewer words is one shingle. A text without words, or a null one,
    has no shingles and is alone. Rows that share an id count as one document; a
    null id stays null and links nothing. An empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    frequent = frequent_shingles(docs, "text", length)
    described = stored(_described(docs.select("id", text_bytes().alias("text")), length, percent, frequent), "shingles")
    classes = described.where("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("id"))
    texts = described.join(classes, ["digest", "id"], "left_semi").drop("digest")

    regions = stored(_regions(texts, percent), "regions")
    sketched = regions.join(texts.select("id", "n_shingles", "sketch"), "id").withColumn("weight", F.lit(1))

    def partners(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.loc[possible_partners(rows["n_shingles"].to_numpy(), list(rows["sketch"]), percent), ["pivot_id", "id"]]

    blocks = ["pivot_id", "block_a", "block_b"]
    likely = stored(paired_blocks(sketched, ["pivot_id"], "id", "weight", 8192).groupBy(*blocks)
                    .applyInPandas(partners, "pivot_id long, id long").distinct(), "regions")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in words.shingle_sets(batch.column(1), length)]
            yield pa.record_batch({"id": batch.column(0), "shingles": pa.array(found, pa.binary())})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "shingles"]).sort_values(["rare", "id"])
        region = Region([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        region.join(np.arange(len(rows)))
        a, b = rows["id"].to_numpy()[np.array(region.links, dtype=np.int64).reshape(-1, 2).T]
        return pd.DataFrame({"a": a, "b": b})

    needed = likely.select("id").distinct()
    full = join_small(docs, needed.withColumnRenamed("id", "needed"), "id", "needed", "left_semi")
    full = full.select("id", text_bytes().alias("text")).mapInArrow(sets, "id long, shingles binary").where("length(shingles) > 0")
    members = likely.join(texts.select("id", "n_shingles", "rare"), "id")
    links = (paired_blocks(members, ["pivot_id"], "id", "n_shingles", BLOCK_SHINGLES).join(full, "id")
             .groupBy(*blocks).applyInPandas(link, "a long, b long"))
    groups = connected_components(links, "a", "b")
    named = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("digest").alias("of"), F.coalesce("component_id", "id").alias("component_id"))
    return described.join(named, F.col("digest") == F.col("of"), "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_identical_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return joined_groups(read(spark, base, "documents"), length=4, percent=85)
