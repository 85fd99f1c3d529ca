"""Near-duplicate embeddings: a subspace pigeonhole join.

Unit vectors with cosine c are sqrt(2 - 2c) apart. The vectors are rotated, which
spreads their differences evenly, and split into blocks of a few dimensions. If two
vectors lie within the allowed squared distance, then in at least one block they lie
within that block's proportional share of it. So each block is range-joined under its
own budget, and the union of the candidates is verified exactly.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.llm.blocks import paired_blocks
from rentgrid.llm.components import spanning_links
from rentgrid.llm.tables import read, stored
from rentgrid.operators.components import connected_components

BLOCK_DIMENSIONS = 8
# Vectors of one side that a task compares at once.
TOGETHER = 1024
MEMBERS = 8192
SLACK = 1e-9
# More than the error of a squared distance between unit vectors in single precision.
SINGLE_SLACK = 1e-5


@cache
def rotation(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a fixed rotation, first dimension of each block, each block's share of all dimensions)."""
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    starts = np.arange(0, width, BLOCK_DIMENSIONS)
    return turn, starts, np.diff(starts, append=width) / width


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def strip_places(embeddings: pd.Series, distance: float) -> pd.Series:
    """For each vector and block, where the block's first dimension lies, in strips twice as
    wide as the block's radius."""
    out = pd.Series(index=embeddings.index, dtype=object)
    for width, same in embeddings.groupby(embeddings.str.len()):
        turn, starts, shares = rotation(width)
        vectors = np.stack(same).astype(float)
        at = vectors @ turn[:, starts] / lengths(vectors)[:, None] / (2 * (np.sqrt(distance * shares) + SLACK))
        out[same.index] = pd.Series(list(at), index=same.index)
    return out


def close_pairs(vectors: np.ndarray, block: int, sides: list[tuple[np.ndarray, np.ndarray]], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All (one of a side, one of the other) with at least ``cosine`` for which ``block`` is the first
    block within its budget. If the other side begins with the first one, each pair comes once."""
    turn, starts, shares = rotation(vectors.shape[1])
    budget = (2 - 2 * cosine) * shares + SLACK
    norms = lengths(vectors)
    unit = vectors / norms[:, None]
    own = unit @ turn[:, starts[block]:starts[block] + BLOCK_DIMENSIONS]
    squares, ones = np.einsum("ij,ij->i", own, own)[:, None], np.ones((len(own), 1))
    # The product of a row of each is the squared distance of the two vectors within the block.
    left, right = np.hstack([-2 * own, squares, ones]).astype(np.float32), np.hstack([own, ones, squares]).astype(np.float32)
    turned, is_turned = np.empty_like(unit), np.zeros(len(unit), bool)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for side, other in sides:
        overlap = len(side) > 0 and np.array_equal(side, other[:len(side)])
        for k in range(0, len(side), TOGETHER):
            part, rest = side[k:k + TOGETHER], other[k:] if overlap else other
            a, b = np.nonzero(left[part] @ right[rest].T <= np.float32(budget[block] + SINGLE_SLACK))
            if overlap:
                a, b = a[a < b], b[a < b]
            for j in range(0, len(a), 64 * TOGETHER):
                x, y = part[a[j:j + 64 * TOGETHER]], rest[b[j:j + 64 * TOGETHER]]
                good = np.einsum("ij,ij->i", vectors[x], vectors[y]) / (norms[x] * norms[y]) >= cosine
                x, y = x[good], y[good]
                new = np.unique(np.concatenate([x, y]))
                new = new[~is_turned[new]]
                # Unlike a matrix product, this gives a vector the same digits in every task.
                turned[new], is_turned[new] = np.einsum("ij,jk->ik", unit[new], turn), True
                within = np.add.reduceat((turned[x] - turned[y]) ** 2, starts, axis=1) <= budget
                good = within[:, block] & ~within[:, :block].any(axis=1)
                found.append((x[good], y[good]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors link if their labels are equal and not null and their cosine, in double
    precision, is ``cosine`` or more. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id reached, and ``kept`` marks it.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do those of different lengths or with a null vec_id. Equal vectors
    are joined as one and counted as many.
    """
    # Single precision is kept where the table has it, since each vector is copied many times.
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    kind = "array<float>" if single else "array<double>"
    vectors = vectors.select("vec_id", F.col("label").alias("of"), F.col("embedding").cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("of").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    @F.pandas_udf("array<double>")
    def places(embeddings: pd.Series) -> pd.Series:
        return strip_places(embeddings, 2 - 2 * cosine)

    kinds = stored(usable.groupBy("of", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                   .withColumns({"width": F.size("embedding"), "places": places("embedding")}), "vectors")

    # A vector is in its own strip, and in the one before it if that may hold vectors within its radius.
    place = ["of", "width", "block", "strip"]
    near_border = F.col("at") - F.floor("at") <= 0.5
    strips = (kinds.select("of", "id", "copies", "embedding", "width", F.posexplode("places").alias("block", "at"))
              .withColumn("back", F.explode(F.when(near_border, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
              .select("of", "id", "copies", "embedding", "width", "block", (F.floor("at") - F.col("back")).alias("strip"), (F.col("back") == 0).alias("own")))
    dealt = paired_blocks(strips.withColumn("one", F.lit(1)), place, "id", "one", MEMBERS)

    def compare(rows: pa.Table) -> pa.Table:
        ids, copies, own, home = (rows[name].to_numpy() for name in ("id", "copies", "own", "home"))
        block, a, b = (rows[name][0].as_py() for name in ("block", "block_a", "block_b"))
        vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(ids), -1).astype(float)
        own_a, border_a, own_b, border_b = (np.flatnonzero((home == x) & (own == y)) for x in (a, b) for y in (True, False))
        # Two vectors near the border are compared in the strip that one of them is in.
        sides = [(own_a, np.concatenate([own_b, border_b]))] + ([(border_a, own_b)] if a != b else [])
        x, y = close_pairs(vectors, block, sides, cosine)
        counts = (np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))).astype(np.int64)
        kept, linked = spanning_links(x, y, len(ids)), counts > 0
        return pa.table({"id": np.concatenate([ids[linked], ids[x[kept]]]), "other": np.concatenate([ids[linked], ids[y[kept]]]),
                         "n": np.concatenate([counts[linked], np.zeros(len(kept), np.int64)])})

    found = stored(dealt.groupBy(*place, "block_a", "block_b").applyInArrow(compare, "id long, other long, n long"), "links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found, "id", "other")
    exact = [F.xxhash64(F.lit(seed), "embedding").alias(name) for seed, name in ((1, "first"), (2, "second"))]
    kinds = (kinds.select("of", *exact, "id", "copies").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("of", "first", "second", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("root")))
    return vectors.select("vec_id", "of", *exact).join(kinds, ["of", "first", "second"], "left").select(
        "vec_id", F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("n_links")), F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "vec_id")).cast("long").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label."""
    return near_duplicates(read(spark, base, "embeddings"))
