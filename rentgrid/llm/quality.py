"""Quality of whole texts by a support vector machine on naive Bayes features.

Each text is a set of n-gram indicators, hashed to a fixed number of columns. An
indicator is scaled by the logarithm of how much likelier it is in good texts than
in poor ones; a linear model with hinge loss, fitted by dual coordinate descent,
separates the scaled texts, and its margins are calibrated to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentgrid.llm import words
from rentgrid.llm.labelled import fit_logistic, labelled_sample, logistic
from rentgrid.llm.tables import fold, read, text_bytes

COLUMN_BITS = 18
# Labelled texts of each class that the model learns from, at most.
PER_CLASS = 2000
# Weight of training errors against the size of the model, and passes over the texts.
COST = 1.0
PASSES = 20


def indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's distinct columns: character trigrams of the text as it is, and words."""
    shift = np.uint64(64 - COLUMN_BITS)
    for _, data, offsets in words.byte_slices(column):
        wide = data.astype(np.uint64)
        grams = (wide[:-2] << np.uint64(16)) + (wide[1:-1] << np.uint64(8)) + wide[2:] if len(data) > 2 else wide[:0]
        grams = ((grams + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> shift
        hashes, bounds = words.word_hashes(data, offsets)
        hashes = hashes >> shift
        seen = np.zeros(1 << COLUMN_BITS, dtype=bool)
        for k in range(len(offsets) - 1):
            own = np.concatenate([grams[offsets[k]:max(offsets[k], offsets[k + 1] - 2)], hashes[bounds[k]:bounds[k + 1]]]).astype(np.int64)
            seen[own] = True
            if len(own) > 20_000:
                own = np.flatnonzero(seen)
            else:
                own = np.unique(own)
            seen[own] = False
            yield own


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per column, log of its smoothed share in good texts over that in poor ones."""
    shares = []
    for kind in (True, False):
        own = [t for t, y in zip(texts, good, strict=True) if bool(y) == kind]
        count = 1.0 + np.bincount(np.concatenate([*own, np.zeros(0, np.int64)]), minlength=1 << COLUMN_BITS)
        shares.append(count / count.sum())
    return np.log(shares[0] / shares[1])


def hinge_weights(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the scaled indicators, each text at unit length, and last an intercept."""
    weights = np.zeros(len(ratios) + 1)
    rows = [(t, ratios[t] / max(1e-12, np.linalg.norm(ratios[t]))) for t in texts]
    side = np.where(good, 1.0, -1.0)
    # Both classes weigh the same, however many texts each has.
    bound = COST * len(texts) / (2 * np.where(good, max(1, np.sum(good)), max(1, np.sum(~good))))
    dual = np.zeros(len(texts))
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(texts)):
            at, value = rows[k]
            gradient = side[k] * (weights[at] @ value + weights[-1]) - 1
            new = min(max(dual[k] - gradient / 2, 0.0), bound[k])
            step = (new - dual[k]) * side[k]
            if step:
                weights[at] += step * value
                weights[-1] += step
                dual[k] = new
    return weights


def margins(texts: list[np.ndarray], ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[t] @ ratios[t] / max(1e-12, np.linalg.norm(ratios[t])) for t in texts]) + weights[-1]


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, per_class: int = PER_CLASS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``score`` is the estimated probability of ``labels.quality`` = 1 by the text alone;
    ``predicted`` is 1 from 0.5 on. Learns from up to ``per_class`` labelled texts of
    either kind, none from the held-out fold of the id's CRC-32: four fifths fit the
    model, the rest calibrates it. A null text counts as an empty one, a null id as
    an empty id.
    """
    sample = labelled_sample(docs, labels, "quality", folds, held_out, per_class)
    texts = list(indicators(pa.array(sample["text"], pa.binary())))
    good, fitted = sample["label"].to_numpy() == 1, np.arange(len(sample)) % 5 != 0
    own = [t for t, y in zip(texts, fitted, strict=True) if y]
    ratios = log_count_ratios(own, good[fitted])
    weights = hinge_weights(own, good[fitted], ratios)
    rest = [t for t, y in zip(texts, fitted, strict=True) if not y]
    slope, shift = fit_logistic(margins(rest, ratios, weights)[:, None], good[~fitted], ridge=0.05)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([margins([t], ratios, weights)[0] for t in indicators(batch.column(2))])
            scores = logistic(slope * found + shift)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                                  ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), text_bytes().alias("text")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality_scores(read(spark, base, "documents"), read(spark, base, "labels"))
