"""Ranked lexical search of a set of queries over all documents, by a length-stratified index.

A document's score depends on its length only through the normaliser m. Documents are read
once into small index segments. Within a segment, documents of equal m form a stratum, and
its postings are kept by term frequency, so a term's impact is computed once for
each frequency and not for each document.

No document of a stratum can beat the sum of the highest impacts in it. A query visits the
strata in the order of these bounds and skips those below the documents that
it has found in its task so far, so all results are exact.

Queries are sent to the tasks in blocks of bounded size, each of which reads the index once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.tables import read, stored, text_bytes

BEST = 20
# The share of a document's length in its normaliser, in percent.
LENGTH_PERCENT = 25
# UTF-8 bytes of the queries of a block, about.
BLOCK_BYTES = 256 << 10
SEGMENT_DOCUMENTS = 4096
# Documents of a stratum whose impacts are held as one matrix.
SLICE = 512

# ASCII letters and digits and all bytes of other characters belong to terms; A-Z become a-z.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and non-ASCII characters."""
    return text.translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tfs) of every document with terms: how many it has, and the numbers
    and frequencies of those in ``known``."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = sent.value
        for batch in batches:
            ids, sizes, ends, found, tfs = [], [], [0], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = Counter(terms(text.as_py()))
                if counts:
                    ids.append(doc_id)
                    sizes.append(counts.total())
                    for term in counts.keys() & numbers.keys():
                        found.append(numbers[term])
                        tfs.append(counts[term])
                    ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, tfs)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, tfs array<int>")


class Found:
    """The best documents of each query so far, and the score that a further one needs."""

    def __init__(self, queries: int, best: int) -> None:
        self.best = best
        self.rows = np.empty((3, 0), np.int64)
        self.least = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        rows = np.concatenate([self.rows, [query, doc_id, score]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(starts, append=rows.shape[1]))
        self.rows = rows[:, place < self.best]
        full = place == self.best - 1
        self.least[rows[0, full]] = rows[2, full]


def visit(found: Found, weights: np.ndarray, doc_id: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
    """Adds the best documents of one segment. ``weights`` has a row for each query and a column
    for each term; a posting says that term ``term`` occurs ``tf`` times in document ``doc``."""
    strata, stratum = np.unique(m, return_inverse=True)
    # Postings by stratum and frequency: one impact for each pair.
    pairs, posting = np.unique(stratum[doc] << 32 | tf, return_inverse=True)
    impact = (10**9 * (pairs & 0xFFFFFFFF) // (1000 * (pairs & 0xFFFFFFFF) + 12 * strata[pairs >> 32])).astype(weights.dtype)
    highest = np.zeros((weights.shape[1], len(strata)), weights.dtype)
    np.maximum.at(highest, (term, stratum[doc]), impact[posting])
    bounds = weights @ highest
    order = np.argsort(stratum[doc], kind="stable")
    ends = np.searchsorted(stratum[doc][order], np.arange(len(strata) + 1))
    for s in np.argsort(-bounds.max(axis=0), kind="stable"):
        members = np.flatnonzero(stratum == s)
        postings = order[ends[s]:ends[s + 1]]
        place = np.searchsorted(members, doc[postings])
        for start in range(0, len(members), SLICE):
            asking = np.flatnonzero(bounds[:, s] >= found.least)
            if not len(asking):
                break
            here = postings[(place >= start) & (place < start + SLICE)]
            used, column = np.unique(term[here], return_inverse=True)
            impacts = np.zeros((len(used), min(SLICE, len(members) - start)), weights.dtype)
            impacts[column, np.searchsorted(members, doc[here]) - start] = impact[posting[here]]
            scores = weights[np.ix_(asking, used)] @ impacts
            query, document = np.nonzero(scores >= found.least[asking, None])
            if len(query):
                found.add(asking[query], doc_id[members[start + document]], scores[query, document].astype(np.int64))


def _block_search(docs: DataFrame, queries: list[tuple[int | None, Counter]], best: int) -> DataFrame:
    """(item_id, query, doc_id, score): every task's best documents for the queries of a block."""
    known = {term: k for k, term in enumerate(sorted(set().union(*(counts for _, counts in queries))))}
    index = stored(term_counts(docs, known), "index")
    n, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * df.get(k, 0) + 1))) for k in range(len(known))]
    # No impact is above a million. Sums below 2^53 are exact as doubles, whose matrix product is much faster.
    highest = max(sum(weight[known[t]] * c for t, c in counts.items()) for _, counts in queries) * 10**6
    weights = np.zeros((len(queries), len(known)), np.float64 if highest < 2**53 else np.int64)
    for k, (_, counts) in enumerate(queries):
        for term, count in counts.items():
            weights[k, known[term]] = weight[known[term]] * count
    sent = docs.sparkSession.sparkContext.broadcast((weights, [item for item, _ in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = sent.value
        found = Found(len(items), best)
        for batch in batches:
            for start in range(0, batch.num_rows, SEGMENT_DOCUMENTS):
                part = batch.slice(start, SEGMENT_DOCUMENTS)
                doc_id, size = (part.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                m = 100 - LENGTH_PERCENT + LENGTH_PERCENT * size * n // length
                doc = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                term, tf = (part.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                visit(found, weights, doc_id, m, doc, term, tf)
        query, doc_id, score = found.rows
        yield pa.record_batch([pa.array([items[q] for q in query.tolist()], pa.int64()), pa.array(query), pa.array(doc_id), pa.array(score)],
                              ["item_id", "query", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, query long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of ``docs`` for the text of every item.

    Only documents with a score above 0 are returned; those with equal scores are ranked by
    ascending doc_id. Null and empty texts have no terms. Documents without an id count in all
    statistics but aren't returned. Repeated items count once; different texts
    with the same item_id are ranked apart. Other columns play no part.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), text_bytes().alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        queries = [(r.item_id, counts) for r in rows if (counts := Counter(terms(r.text)))]
        if queries:
            rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
            top = _block_search(docs, queries, best).withColumn("rank", rank).where(F.col("rank") <= best)
            result = result.unionByName(top.select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """The documents nearest to each benchmark item, to find those that contain its text."""
    return ranked_search(read(spark, base, "documents"), read(spark, base, "benchmark"))
