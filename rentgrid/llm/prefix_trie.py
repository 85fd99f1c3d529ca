"""The prefix tree of conversations: what many of them share from their first turn on.

A node is a distinct sequence of first turns, the root the empty one. The tree is built
from whole sequences:

1. Every conversation's turns are read once in order, and a running digest names the
   prefix that ends at each turn. Only digests and lengths travel, no texts.
2. Identical conversations collapse into one weighted sequence, whose other copies'
   turns are dropped here, with a list of the conversations that end there.
3. Sequences that are proper prefixes of others are taken out by an anti-join; the
   rest end in the leaves.
4. The prefixes of the weighted sequences are summed up per node.

A subtree's saving needs each of its nodes once. Every node belongs to the leaf with the smallest
conversation below it, and those of one leaf are the end of its path. So the
nodes below a prefix add up from one figure for each leaf, without pairs of nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.tables import stored

DIGEST = 16
ROOT = bytes(DIGEST)
# One row of an end list covers the conversation ids that are equal but for these last bits.
BLOCK_BITS = 12


def prefix_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars, before) for every turn: the digests of the
    conversation up to and before it, its length, and that of all turns before it.

    Turns are ordered by ``turn``, nulls first, then by role and text. The rows of a
    conversation pass through one task in order, which holds one digest however many there are.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", own.alias("own"), F.char_length(text).cast("long").alias("chars"))

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, node, before = None, 0, ROOT, 0
        for batch in batches:
            found = []
            ids, chars = batch.column(0).to_pylist(), batch.column(3).to_pylist()
            for conv_id, own, length in zip(ids, batch.column(2).to_pylist(), chars, strict=True):
                if conv_id != current:
                    current, depth, node, before = conv_id, 0, ROOT, 0
                parent, node, depth = node, hashlib.sha256(node + own).digest()[:DIGEST], depth + 1
                found.append((depth, node, parent, before))
                before += length
            depths, nodes, parents, sums = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
                                   pa.array(parents, pa.binary()), pa.array(chars, pa.int64()), pa.array(sums, pa.int64())],
                                  ["conv_id", "depth", "node", "parent", "chars", "before"])

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "own")
            .mapInArrow(running, "conv_id long, depth long, node binary, parent binary, chars long, before long"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names those that count; ones without turns end at the root.
    Without it, all that have turns do. Rows without a conv_id belong to no conversation, null
    roles and texts are empty ones, other columns play no part. No conversation, no node.

    ``nodes``: node and parent (digests; the root has no parent), depth, conv_id (the smallest
    conversation that begins so), n_convs (how many do), n_children, n_leaves (nodes without
    children in its subtree, itself included) and saved_chars (characters that storing each node
    of the subtree once saves). ``ends``: (node, block, conv_ids), the conversations that end at a
    node in ascending lists of bounded length, to be read in the order of ``block``.
    """
    steps = stored(prefix_digests(turns), "prefixes")
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node", (F.col("before") + F.col("chars")).alias("total"))).alias("last"))
    every = (turns if conversations is None else conversations).where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    root = F.lit(ROOT)
    ended = stored(every.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", root).alias("end"), F.coalesce("last.total", F.lit(0)).alias("total")), "ended")

    sequences = ended.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("total").alias("total"))
    kept = steps.join(sequences, "conv_id")
    inner = kept.select(F.col("parent").alias("end")).distinct()
    leaves = sequences.join(inner, "end", "left_anti").select("end", F.lit(True).alias("leaf"))
    sequences = sequences.join(leaves, "end", "left")
    top = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("binary").alias("parent"),
                           F.lit(0).cast("long").alias("before"), "weight", "total", "leaf")
    paths = stored(steps.drop("chars").join(sequences.drop("end"), "conv_id").unionByName(top), "paths")

    nodes = stored(paths.groupBy("node").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.first("before").alias("before"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("chars"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner")), "nodes")
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("before").alias("owned"))
    once = paths.where("leaf").join(owned, "conv_id").groupBy("node").agg(
        F.sum(F.col("total") - F.greatest("before", "owned")).alias("once"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(once, "node").join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("chars") - F.col("once")).alias("saved_chars"))
    ends = ended.groupBy(F.col("end").alias("node"), F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of each node's end list as decimal ids joined by
    commas, which tells whether two trees have the same conversations there. The lists pass
    through their task block by block."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for here, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if here != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = here, hashlib.sha256(ids)
                else:
                    digest.update(b"," + ids)
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return (ends.select("node", "block", F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(digests, "node binary, ends_sha256 string"))
