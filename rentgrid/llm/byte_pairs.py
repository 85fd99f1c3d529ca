"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

A text is split by a pattern, and every distinct piece is encoded once per task:
its bytes are folded by always merging the adjacent pair with the lowest rank,
in many pieces at once.
Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.tables import read

# Contractions, words, numbers and other signs, each with a space before it, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Pieces whose tokens a task remembers; beyond that it starts anew.
REMEMBERED = 300_000
# Texts are encoded together until they have this many pieces.
TOGETHER = 100_000
# Documents that leave a task together.
HANDED_ON = 256
NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges of a rank file as arrays: pairs of token ids and the token each becomes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.pairs, self.tokens = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)])

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, NONE where there is none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.tokens[at], NONE)

    def fold(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as little-endian 32-bit numbers. In every round
        each piece merges its first pair of lowest rank; pieces without one are done."""
        tokens = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(tokens), NONE)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        rank[inner] = self.ranks_of(tokens[inner], tokens[inner + 1])
        done = [(piece[:0], tokens[:0])]
        while len(tokens):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(piece))
            if (ended := lowest == NONE).any():
                over = np.repeat(ended, sizes)
                done.append((piece[over], tokens[over]))
                tokens, piece, rank = tokens[~over], piece[~over], rank[~over]
                lowest, sizes = lowest[~ended], sizes[~ended]
                if not len(tokens):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            at = at[np.diff(piece[at], prepend=-1) != 0]
            tokens[at] = rank[at]
            kept = np.ones(len(tokens), dtype=bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            tokens, piece, rank = tokens[kept], piece[kept], rank[kept]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(tokens) - 1)
                rank[left] = np.where((piece[left] == piece[right]) & (left != right), self.ranks_of(tokens[left], tokens[right]), NONE)
        piece, tokens = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(piece, kind="stable")
        ids, ends = tokens[order].astype("<u4").tobytes(), np.cumsum(np.bincount(piece, minlength=len(pieces))).tolist()
        return [ids[4 * start:4 * end] for start, end in zip([0, *ends], ends, strict=False)]


def encoder(merges: Merges) -> Callable[[Iterable[str]], Iterator[np.ndarray]]:
    """A function from texts to their token ids that remembers pieces it has seen."""
    split = regex.compile(PIECES).findall
    known: dict[str, bytes] = {}

    def encode(texts: Iterable[str]) -> Iterator[np.ndarray]:
        waiting: list[list[str]] = []
        held = 0
        for text in chain(texts, [None]):
            if text is not None:
                waiting.append(split(text))
                held += len(waiting[-1])
            if held > TOGETHER or text is None:
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*waiting).difference(known))
                known.update(zip(new, merges.fold([p.encode() for p in new]), strict=True))
                for pieces in waiting:
                    yield np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4")
                waiting, held = [], 0

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[np.ndarray], bytes]:
    """A function from token ids to the bytes of their text."""
    pieces = {rank: token for token, rank in ranks.items()}
    return lambda ids: b"".join(map(pieces.__getitem__, ids.tolist()))


def encoded(docs: DataFrame, rank_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of ``text`` in an added (or replaced) column ``tokens``, and with the text
    that these decode to in ``text``.

    A null or empty text has no tokens and stays as it is. Text that looks like a special token is
    ordinary text. The rank file is read here and sent to the tasks, which hand on a few documents at a time.
    """
    ranks = read_ranks(rank_file)
    sent = docs.sparkSession.sparkContext.broadcast((ranks, Merges(ranks)))
    docs = docs.withColumn(tokens, F.lit(None).cast("array<int>"))
    text_at, tokens_at = docs.columns.index(text), docs.columns.index(tokens)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = encoder(sent.value[1]), decoder(sent.value[0])
        for batch in batches:
            for start in range(0, batch.num_rows, HANDED_ON):
                columns = batch.slice(start, HANDED_ON).columns
                texts = columns[text_at].to_pylist()
                found = list(encode(t or "" for t in texts))
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                columns[tokens_at] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).view(np.int32)))
                columns[text_at] = pa.array([None if t is None else decode(f).decode() for t, f in zip(texts, found, strict=True)], columns[text_at].type)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(ids, docs.schema)


def decoded(docs: DataFrame, rank_file: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """``docs`` with the text of the token ids as binary in ``text``; null ids give an empty one."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = decoder(ranks.value)
        for batch in batches:
            yield pd.Series([b"" if ids is None else decode(np.asarray(ids)) for ids in batch], dtype=object)

    return docs.withColumn(text, F.pandas_udf(joined, "binary")(F.col(tokens)))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row: digests of the token
    ids as little-endian 32-bit numbers, and of the bytes that they decode to. Both
    happen in one pass, so the tokens themselves don't leave their task."""
    ranks = read_ranks(rank_file)
    sent = docs.sparkSession.sparkContext.broadcast((ranks, Merges(ranks)))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = encoder(sent.value[1]), decoder(sent.value[0])
        for batch in batches:
            rows = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decode(ids)).hexdigest())
                    for ids in encode(text.as_py() for text in batch.column(1))]
            n, ids, texts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document, with the rank file in the folder TOKENIZER_DIR."""
    return round_trip(read(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
