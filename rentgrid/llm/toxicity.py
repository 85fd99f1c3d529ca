"""Toxicity of whole texts by compression distance.

Two zstandard dictionaries are made, one of ordinary text and one that also holds
the words that set toxic texts apart, of whatever language. Every text is cut into windows of a few
words, and each window is compressed with both. A window with toxic wording
becomes shorter with the second dictionary; the largest savings of a text, by
thresholds calibrated on other labelled texts, give its score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.labelled import fit_logistic, labelled_sample, logistic
from rentgrid.llm.tables import fold, read, text_bytes
from rentgrid.llm.words import word_hashes

WINDOW = 8
ORDINARY_BYTES = 8192
# Labelled texts of each class that the model learns from, at most.
PER_CLASS = 3000
# How surprising a word's share of the toxic texts has to be, against the logarithm of the number
# of words. The few ordinary words that pass by chance matter little, since the savings are calibrated.
SURPRISE = 1.5
# A word that sets toxic texts apart is in e^2 times as many of them as of the ordinary texts.
TOXIC_ODDS = 2.0
# Parts of the sample that are scored in turn with the toxic words of the others.
PARTS = 4
# Begins every window and ends both dictionaries: without it, zstandard would store
# short windows as they are, and their savings would not show.
LEAD = bytes(range(128, 160))


def found_words(text: bytes) -> list[str]:
    """Runs of letters and digits of any script, in lower case."""
    return re.findall(r"\w+", text.decode(errors="replace").lower())


def coded(found: list[str]) -> bytes:
    """Eight bytes for each word. In compression only whole words match then; by their letters,
    ordinary words with a toxic one's syllables would save as much as that one."""
    data = np.frombuffer(" ".join(found).encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0].tobytes()


def windows(text: bytes) -> list[bytes]:
    codes = coded(found_words(text))
    return [codes[k:k + 8 * WINDOW] for k in range(0, len(codes), 8 * WINDOW)]


def _trained(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary of the samples; a few samples are their own dictionary."""
    try:
        return zstandard.train_dictionary(size + 150, samples).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def times_log(n: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """n log(ratio), 0 where n is."""
    return n * np.log(np.where(n > 0, ratio, 1))


def toxic_words(toxic: list[bytes], ordinary: list[bytes]) -> list[str]:
    """The words that set the toxic texts apart, the surest last.

    A likelihood-ratio test decides, whose bound rises with the number of words, so that
    few of them pass by chance. A word needs no minimum share of all toxic texts,
    which those of a less common language would miss.
    """
    texts = [set(toxic), set(ordinary)]
    counts = [Counter(w for text in part for w in set(found_words(text))) for part in texts]
    found = sorted(counts[0])
    have = np.array([[part[w] for w in found] for part in counts], float).reshape(2, -1)
    sizes = np.array([[len(part)] for part in texts], float)
    share = have.sum(axis=0) / max(1, sizes.sum())
    surprise = 2 * (times_log(have, have / np.maximum(1, sizes) / share) + times_log(sizes - have, (1 - have / np.maximum(1, sizes)) / np.maximum(1 - share, 1e-12))).sum(axis=0)
    odds = np.diff(np.log((have + 0.5) / (sizes + 1))[::-1], axis=0)[0]
    apart = (surprise > SURPRISE * np.log(max(1, len(counts[0] | counts[1])))) & (odds > TOXIC_ODDS)
    return [found[k] for k in np.argsort(surprise, kind="stable") if apart[k]]


def ordinary_dictionary(ordinary: list[bytes]) -> bytes:
    return _trained([w for text in ordinary for w in windows(text)], ORDINARY_BYTES)


def dictionaries(toxic: list[bytes], ordinary: list[bytes], common: bytes | None = None) -> tuple[bytes, bytes]:
    """(ordinary, toxic) dictionary. Both hold the ordinary text, or ``common``, at the same
    distances, so that ordinary windows have the same length with either."""
    common = ordinary_dictionary(ordinary) if common is None else common
    apart = coded(toxic_words(toxic, ordinary))
    neutral = np.random.default_rng(1).integers(0, 256, len(apart)).astype(np.uint8).tobytes()
    return common + neutral + LEAD, common + apart + LEAD


def savings(pair: tuple[bytes, bytes]) -> Callable[[bytes], np.ndarray]:
    """A function that gives a text's features: its four largest savings in bytes, the
    rate of windows with a clear saving, and its length."""
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_BTLAZY2, min_match=3, window_log=16,
            hash_log=14, chain_log=14, search_log=2, target_length=32, write_content_size=False, write_dict_id=False)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)

    ordinary, toxic = (compressor(content).compress for content in pair)

    def features(text: bytes) -> np.ndarray:
        saved = np.zeros(4)
        clear = count = 0
        for window in windows(text):
            window = LEAD + window
            gain = len(ordinary(window)) - len(toxic(window))
            count += 1
            clear += gain >= 3
            if gain > saved[0]:
                saved[0] = gain
                saved.sort()
        return np.array([*saved[::-1] / 4, clear / np.sqrt(max(1, count)), np.log1p(count) / 4])

    return features


def toxicity_model(sample: list[tuple[bytes, int]]) -> tuple[tuple[bytes, bytes], np.ndarray]:
    """(dictionaries, weights). All of the sample fills the dictionaries; the weights are
    fitted to savings of each part of it with the toxic words of the other parts. Without
    toxic or without ordinary samples every score is near the share of toxic ones."""
    common = ordinary_dictionary([t for t, y in sample if not y])

    def filled(chosen: list[tuple[bytes, int]]) -> tuple[bytes, bytes]:
        return dictionaries([t for t, y in chosen if y], [t for t, y in chosen if not y], common)

    found, labels = [], []
    # Copies of a text stay in one part.
    part = [zlib.crc32(t) % PARTS for t, _ in sample]
    for k in range(PARTS):
        features = savings(filled([x for x, p in zip(sample, part, strict=True) if p != k]))
        for (text, label), p in zip(sample, part, strict=True):
            if p == k:
                found.append(features(text))
                labels.append(label)
    if not found:
        found, labels = [savings((LEAD, LEAD))(b"")], [0]
    return filled(sample), fit_logistic(np.array(found), np.array(labels))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, per_class: int = PER_CLASS,
                    carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``score`` is the estimated probability of ``labels.toxic`` = 1 by the text alone;
    ``predicted`` is 1 from 0.5 on. Learns from up to ``per_class`` labelled texts of
    either kind, none from the held-out fold of the id's CRC-32. A null text counts
    as an empty one, a null id as an empty id. ``carried`` names the columns of
    ``docs`` that the result has in place of doc_id.
    """
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, per_class)
    pair, weights = toxicity_model(list(zip(sample["text"], sample["label"], strict=True)))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = savings(pair)
        for batch in batches:
            found = np.array([features(text) for text in batch]).reshape(-1, len(weights) - 1)
            yield pd.Series(logistic(found @ weights[:-1] + weights[-1]))

    return docs.select(*carried, (fold("doc_id", folds) == held_out).alias("held_out"), F.pandas_udf(score, "double")(text_bytes()).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, whatever other columns they have, whose text isn't likelier toxic than not."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return toxicity_scores(rows, labels, carried=["row"]).where("predicted = 0").select("row.*")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity_scores(read(spark, base, "documents"), read(spark, base, "labels"))
