"""Packing tokenised documents into training sequences by best-two-fit.

Where a document fits depends on its length alone, and there are at most as many lengths as
a sequence has tokens. So the packing is planned on the number of pieces of each length:

1. A sequence is filled greedily, each time with the longest piece that still fits.
2. Its smallest piece is replaced by two unpacked pieces if they fill the gap that
   this leaves more tightly.
3. The sequence is repeated until one of its lengths runs short. So there are a few
   thousand different sequences at most, however many documents there are.

Spark then numbers the pieces within their lengths, in parallel for lengths of many
pieces, and a small join gives each its sequence and place.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.byte_pairs import PIECES, RANK_FILE
from rentgrid.llm.tables import read, stored, text_bytes

SEQUENCE_TOKENS = 2048
END = 0
# Pieces of one length that one task numbers.
NUMBERED_TOGETHER = 100_000
PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every document: the tokens of its whole text
    and an end token, in one piece, or in several of ``capacity`` tokens, of which the first may be shorter.
    A null or empty text is an end token alone; text that looks like a special token is ordinary text."""
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encode = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranked, special_tokens={}).encode_ordinary
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = array("I", encode(text.as_py().decode()))
                ids.append(END)
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    for column, value in zip(columns, (doc_id, piece, start, end - start, zlib.crc32(ids[start:end])), strict=True):
                        column.append(value)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA, strict=True)], schema=PIECE_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sequence_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """[(repeats, {length: pieces of it in each sequence})] that packs ``counts`` pieces of each length."""
    lengths = np.arange(capacity + 1)
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    plan = []
    while left.any():
        free, gap, used = left.copy(), capacity, Counter()
        while found := int(lengths[:gap + 1][free[:gap + 1] > 0].max(initial=0)):
            fitting = min(gap // found, int(free[found]))
            free[found] -= fitting
            used[found] += fitting
            gap -= found * fitting
        smallest = min(used)
        room = gap + smallest
        # The longest free partner of every length, and a second piece of the same length only if there is one.
        partner = np.maximum.accumulate(np.where(free > 0, lengths, 0))[room - lengths[:room]]
        partner[(partner == lengths[:room]) & (free[:room] < 2)] = 0
        pairs = np.where((free[:room] > 0) & (partner > 0), lengths[:room] + partner, 0)
        if pairs.max() > smallest:
            one = int(pairs.argmax())
            used.subtract([smallest])
            used.update([one, int(partner[one])])
        used = +used
        repeats = min(int(left[n]) // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= repeats * k
        plan.append((repeats, dict(used)))
    return plan


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length and others) with sequence_id and offset. Every sequence has
    at most ``capacity`` tokens and no gaps. Reruns over the same pieces agree. Ids may be null or
    repeat; every row gets a place of its own. A length is between 1 and ``capacity``."""
    counts = dict(pieces.groupBy("length").count().collect())
    rows, first = [], 0
    taken: Counter = Counter()
    for repeats, lengths in sequence_plan(counts, capacity):
        offset = 0
        for length, each in lengths.items():
            rows.append((length, taken[length], taken[length] + repeats * each, each, first, offset))
            taken[length] += repeats * each
            offset += each * length
        first += repeats
    spark = pieces.sparkSession
    plan = spark.createDataFrame(rows, "in_length long, from_number long, to_number long, each long, first long, at long")

    # A length of many pieces is numbered in parts that a hash deals out.
    parts = spark.createDataFrame([(n, -(-c // NUMBERED_TOGETHER)) for n, c in counts.items()], "length long, parts long")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "parts")).drop("parts")
    before = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", *[c for c in pieces.columns if c not in ("length", "doc_id", "piece")])
    numbered = (dealt.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")))
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("in_length")) & (F.col("number") >= F.col("from_number")) & (F.col("number") < F.col("to_number")))
    inside = F.col("number") - F.col("from_number")
    return placed.select(*pieces.columns, (F.col("first") + F.floor(inside / F.col("each"))).alias("sequence_id"),
                         (F.col("at") + inside % F.col("each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences, with the rank file in the folder TOKENIZER_DIR."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return packed(stored(token_pieces(read(spark, base, "documents"), rank_file), "pieces"))
