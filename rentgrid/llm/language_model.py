"""Probability of whole texts by a log-bilinear neural language model.

The model predicts each token from the three before it: their vectors, weighted by
position, are summed to one vector. Its products with the vectors of all groups of words,
normalised, give the probability of the token's group, those with the vectors of the classes
in that group the probability of its class, and those with the vectors of the words in that class
the probability of the word. Groups and classes have about equal shares of the tokens, so a
token costs less than the square root of the vocabulary. The weights are
trained with numpy by noise-contrastive estimation, in parallel on all partitions, and
averaged after each round.

Word counts cover all training texts. The most frequent words, whose counts are sent to all
tasks, have vectors of their own. The others, which grow with the corpus, share one, and
have their smoothed shares of its probability; their counts are joined on Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm import words
from rentgrid.llm.tables import fold, most_frequent, read, stored, text_bytes

DIMENSIONS = 16
CONTEXT = 3
# Words with vectors, whose counts every task knows, at most.
COUNTED = 200_000
NOISE = 64
# Members of a token's own group or class that it is told apart from.
MEMBER_NOISE = 2
BATCH = 2048
# Weights that partitions hand on together.
BLOCK = 1 << 17
RATE = 0.1
# The training texts are dealt over so many rounds, each text to one.
ROUNDS = 3


def word_counts(column_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) over a partition's texts, added up before they leave it."""
    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        word, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(word, kind="stable")
        word, starts = np.unique(word[order], return_index=True)
        return word, np.add.reduceat(n[order], starts) if len(starts) else n

    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for batch in column_batches:
        for _, data, offsets in words.byte_slices(batch.column(0)):
            parts.append(np.unique(words.word_hashes(data, offsets)[0], return_counts=True))
            if sum(len(word) for word, _ in parts) > 4_000_000:
                parts = [added(parts)]
                if len(parts[0][0]) > 2_000_000:
                    yield pa.record_batch([parts[0][0].view(np.int64), parts[0][1]], ["word", "n"])
                    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    word, n = added(parts)
    yield pa.record_batch([word.view(np.int64), n], ["word", "n"])


class Vocabulary:
    """Exact counts of frequent words, and the number of each word in the model."""

    def __init__(self, word: np.ndarray, n: np.ndarray, texts: int, total: int, distinct: int) -> None:
        order = np.argsort(word)
        self.word, self.n = word[order], n[order]
        self.number = np.empty(len(word), np.int64)
        self.number[np.argsort(-self.n, kind="stable")] = np.arange(len(word)) + 1
        self.end, self.other, self.texts = 0, len(word) + 1, texts
        self.tokens, self.distinct = total + texts, distinct + (texts > 0)
        own = np.concatenate([[texts], np.sort(n)[::-1]])
        # Other words' smoothed counts together, with one unseen word's.
        self.rest = self.tokens - own.sum() + 0.5 * (distinct - len(word) + 1)
        self.share = np.append(own + 0.5, self.rest) / (own.sum() + 0.5 * len(own) + self.rest)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, count) of each word, count -1 where it isn't known here."""
        if not len(self.word):
            return np.full(len(hashes), self.other), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.word, hashes), len(self.word) - 1)
        known = self.word[at] == hashes
        return np.where(known, self.number[at], self.other), np.where(known, self.n[at], -1)


def positions(numbers: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers before, number, text) of every token; a text ends with ``end``, and begins after it."""
    sizes = np.diff(bounds) + 1
    tokens = np.insert(numbers[bounds[0]:bounds[-1]], bounds[1:] - bounds[0], end)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = np.stack([np.where(place >= k, np.roll(tokens, k), end) for k in range(1, CONTEXT + 1)], axis=1)
    return before, tokens, text


def class_starts(share: np.ndarray, classes: float) -> np.ndarray:
    """First member of each of about so many classes: runs of members with about equal shares
    together; a member with a larger share is a class of its own."""
    width = 1 / np.ceil(classes)
    run = ((np.cumsum(share) - share) / width).astype(int)
    large = share >= width
    return np.flatnonzero((np.diff(run, prepend=-1) != 0) | large | np.append(False, large[:-1]))


def log_share(guess: np.ndarray, outputs: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Logarithm of the normalised probability of one output, ``own``, for each guess."""
    out = np.empty(len(guess))
    step = max(1, (1 << 20) // len(outputs))
    for k in range(0, len(guess), step):
        scores = guess[k:k + step] @ outputs.T
        if max(scores.max(), -scores.min()) > 60:
            # Exponentials beyond this could overflow, or vanish from a row's sum.
            scores -= scores.max(axis=1, keepdims=True)
        chosen = scores[np.arange(len(scores)), own[k:k + step]]
        out[k:k + step] = chosen - np.log(np.exp(scores, out=scores).sum(axis=1))
    return out


class LogBilinear:
    """Input vectors, output vectors of words, classes and groups, each with its bias last, and
    position weights of the model."""

    def __init__(self, share: np.ndarray) -> None:
        shares, self.starts, self.sizes, self.owner = [share], [], [], []
        for classes in (2 * np.sqrt(len(share)), np.sqrt(2 * np.sqrt(len(share)))):
            self.starts.insert(0, class_starts(shares[0], classes))
            self.sizes.insert(0, np.diff(self.starts[0], append=len(shares[0])))
            self.owner.insert(0, np.repeat(np.arange(len(self.starts[0])), self.sizes[0]))
            shares.insert(0, np.add.reduceat(shares[0], self.starts[0]))
        self.share = shares[0]
        within = [self.share, *(x / above[owner] for x, above, owner in zip(shares[1:], shares, self.owner, strict=False))]
        start = np.random.default_rng(5)
        self.weights = [start.normal(0, 0.1, (len(share), DIMENSIONS)).astype(np.float32),
                        *(np.column_stack([np.zeros((len(x), DIMENSIONS)), np.log(x)]).astype(np.float32) for x in reversed(within)),
                        np.full((CONTEXT, DIMENSIONS), 1 / CONTEXT, np.float32)]

    def path(self, tokens: np.ndarray) -> list[np.ndarray]:
        """The group, class and word of each token."""
        classes = self.owner[1].take(tokens)
        return [self.owner[0].take(classes), classes, tokens]

    def log_probabilities(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural logarithms of the tokens' normalised probabilities."""
        inputs, words_out, classes_out, groups_out, places = self.weights
        out = np.empty(len(tokens))
        for k in range(0, len(tokens), 1 << 18):
            order = np.argsort(tokens[k:k + (1 << 18)], kind="stable") + k
            path = self.path(tokens[order])
            guess = np.ones((len(order), DIMENSIONS + 1), np.float32)
            guess[:, :-1] = sum(inputs[before[order, j]] * places[j] for j in range(CONTEXT))
            found = log_share(guess, groups_out, path[0])
            for above, own, starts, sizes, vectors in zip(path, path[1:], self.starts, self.sizes, (classes_out, words_out), strict=False):
                bounds = np.searchsorted(above, np.arange(len(starts) + 1))
                for c in np.flatnonzero((np.diff(bounds) > 0) & (sizes > 1)):
                    rows, first = slice(bounds[c], bounds[c + 1]), starts[c]
                    found[rows] += log_share(guess[rows], vectors[first:first + sizes[c]], own[rows] - first)
            out[order] = found
        return out

    def train(self, before: np.ndarray, tokens: np.ndarray, state: list[np.ndarray], chance: np.random.Generator) -> None:
        """One pass over the tokens: the group of each is told apart from groups drawn by their
        shares, its class from classes drawn from its group, and the word from words drawn from its class."""
        def step(k: int, index: np.ndarray, slopes: np.ndarray) -> None:
            order = np.argsort(index)
            ranked = index.take(order)
            starts = np.flatnonzero(np.diff(ranked, prepend=-1))
            found, slope = ranked.take(starts), np.add.reduceat(slopes.take(order, axis=0), starts)
            seen = state[k].take(found, axis=0) + np.einsum("nd,nd->n", slope, slope)[:, None] / slope.shape[1]
            state[k][found] = seen
            self.weights[k][found] = self.weights[k].take(found, axis=0) - slope * (RATE / np.sqrt(seen))

        def excess(scores: np.ndarray, noise: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(np.clip(np.log(noise).astype(np.float32) - scores, -30, 30)))

        inputs, _, _, groups_out, places = self.weights
        summed = np.cumsum(self.share)
        order = chance.permutation(len(tokens))
        for k in range(0, len(order), BATCH):
            context, path = before.take(order[k:k + BATCH], axis=0), self.path(tokens.take(order[k:k + BATCH]))
            vectors = inputs.take(context, axis=0)
            guess = np.ones((len(context), DIMENSIONS + 1), np.float32)
            guess[:, :-1] = (vectors * places).sum(axis=1)
            # All groups are scored, and each counts as noise as often as it was drawn.
            drawn = np.bincount(np.minimum(np.searchsorted(summed, chance.random(NOISE)), len(summed) - 1), minlength=len(summed))
            taken = excess(guess @ groups_out.T, NOISE * self.share)
            errors, here = taken * drawn.astype(np.float32), (np.arange(len(guess)), path[0])
            errors[here] += taken[here] - 1
            back = errors @ groups_out
            steps = [(3, np.arange(len(summed)), errors.T @ guess)]
            for level, above, own, starts, sizes in zip((2, 1), path, path[1:], self.starts, self.sizes, strict=False):
                # Members of a class have similar shares, so each is drawn as often. A class of one needs no choice.
                some = np.flatnonzero(sizes[above] > 1)
                if not len(some):
                    continue
                size = sizes[above[some]][:, None]
                drawn = np.column_stack([own[some], starts[above[some]][:, None] + (chance.random((len(some), MEMBER_NOISE)) * size).astype(int)])
                outputs, guessed = self.weights[level].take(drawn, axis=0), guess.take(some, axis=0)
                errors = excess(np.einsum("nkd,nd->nk", outputs, guessed), MEMBER_NOISE / size)
                errors[:, 0] -= 1
                back[some] += np.einsum("nk,nkd->nd", errors, outputs)
                steps.append((level, drawn.ravel(), (errors[:, :, None] * guessed[:, None]).reshape(-1, DIMENSIONS + 1)))
            back = back[:, None, :-1]
            for level, index, slopes in [*steps, (0, context.ravel(), (back * places).reshape(-1, DIMENSIONS)),
                                         (4, np.arange(CONTEXT), (back * vectors).sum(axis=0))]:
                step(level, index, slopes)


def trained_model(texts: DataFrame, vocabulary: Vocabulary, shared: Broadcast) -> LogBilinear:
    """Each round trains on its share of every partition of ``texts`` (text, turn) from the same
    weights, then takes their mean, weighted by tokens. There are as many partitions as
    cores, since each hands on all weights. ``shared`` is the vocabulary as the tasks have it already;
    the weights go to them in half precision and are withdrawn after each round."""
    model = LogBilinear(vocabulary.share)
    context = texts.sparkSession.sparkContext
    for turn in range(ROUNDS):
        sent = context.broadcast([w.astype(np.float16) for w in model.weights])

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            vocabulary, seen = shared.value, 0
            own, old = LogBilinear(vocabulary.share), sent.value
            own.weights = [w.astype(np.float32) for w in old]
            state = [np.full_like(w[:, :1], 0.01) for w in own.weights]
            chance = np.random.default_rng(turn)
            for batch in batches:
                for _, data, offsets in words.byte_slices(batch.column(0)):
                    hashes, bounds = words.word_hashes(data, offsets)
                    before, tokens, _ = positions(vocabulary.look_up(hashes)[0], bounds, vocabulary.end)
                    own.train(before, tokens, state, chance)
                    seen += len(tokens)
            if seen:
                # Changes are small, so half precision is enough for them and halves the shuffle.
                flat = np.concatenate([(w - o).ravel() for w, o in zip(own.weights, old, strict=True)]).astype(np.float16)
                for at in range(0, len(flat), BLOCK):
                    yield pa.record_batch([[at], [flat[at:at + BLOCK].tobytes()], [seen]], ["at", "value", "seen"])

        def mean(parts: pa.Table) -> pa.Table:
            seen = parts["seen"].to_numpy().astype(float)
            total = sum(np.frombuffer(v.as_buffer(), np.float16).astype(float) * n for v, n in zip(parts["value"], seen / seen.sum(), strict=True))
            return pa.table({"at": parts["at"][:1], "value": [total.astype(np.float32).tobytes()]})

        found = (texts.where(F.col("turn") == turn).select("text").coalesce(context.defaultParallelism)
                 .mapInArrow(learn, "at long, value binary, seen long").groupBy("at").applyInArrow(mean, "at long, value binary").collect())
        sent.destroy()
        if found:
            flat = np.frombuffer(b"".join(bytes(row.value) for row in sorted(found)), np.float32)
            parts = np.split(flat, np.cumsum([w.size for w in model.weights])[:-1])
            old, model = model.weights, LogBilinear(vocabulary.share)
            model.weights = [w + p.reshape(w.shape) for p, w in zip(parts, old, strict=True)]
    return model


def scored(docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Tokens are the words of the text in lower case and one end. ``base_score`` is the
    text's log10 probability by smoothed word frequencies and ``score`` that by the model;
    both learn only from texts outside the held-out fold of the id's CRC-32. ``n_known``
    counts tokens that these contain. A null text counts as an empty one.
    """
    docs = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), text_bytes().alias("text"))
    training = docs.where(~F.col("held_out"))
    counts = stored(training.select("text").mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = most_frequent(counts, "n", COUNTED).orderBy("word").toPandas()
    vocabulary = Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), training.count(), total, distinct)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    model = trained_model(training.select("text", F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).alias("turn")), vocabulary, shared)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value, sent.value
        for whole in batches:
            for first, data, offsets in words.byte_slices(whole.column(2)):
                hashes, bounds = words.word_hashes(data, offsets)
                numbers, n = vocabulary.look_up(hashes)
                before, tokens, text = positions(numbers, bounds, vocabulary.end)
                rows = len(offsets) - 1
                likely = np.bincount(text, model.log_probabilities(before, tokens), rows) / np.log(10)
                word_text, known = np.repeat(np.arange(rows), np.diff(bounds)), n >= 0
                frequency = np.where(known, np.log10(np.maximum(n, 0) + 0.5), 0)
                other = numbers == vocabulary.other
                owner, rare = word_text[~known], hashes[~known]
                order = np.lexsort((rare, owner))
                owner, rare = owner[order], rare[order]
                begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(rare, prepend=np.uint64(0)) != 0))
                times = np.diff(begins, append=len(rare)).astype(np.int32)
                ends = np.searchsorted(owner[begins], np.arange(rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (rare[begins].view(np.int64), times)]
                yield pa.record_batch([
                    *(whole.column(k).slice(first, rows) for k in range(2)), np.diff(bounds) + 1, np.bincount(word_text[known], minlength=rows),
                    np.bincount(word_text, frequency, rows), likely + np.bincount(word_text, np.where(other, frequency - np.log10(vocabulary.rest), 0), rows), *lists],
                    ["doc_id", "held_out", "n_tokens", "n_known", "frequency", "score", "rare", "times"])

    found = stored(docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, frequency double, score double, "
                                          "rare array<long>, times array<int>").withColumn("row", F.xxhash64("doc_id", "rare", "score")), "scores")
    # A row without rare words needs no join; equal rows are counted, so that each gets its own share.
    pairs = found.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    copies = found.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    looked_up = (pairs.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known"))
        .join(copies, "row").select("row", (F.col("more") / F.col("copies")).alias("more"), (F.col("known") / F.col("copies")).alias("known")))
    scale = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    end = float(np.log10(vocabulary.texts + 0.5))
    more, known = F.coalesce("more", F.lit(0.0)), F.coalesce("known", F.lit(0)).cast("long")
    return found.drop("rare", "times").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known + int(vocabulary.texts > 0)).alias("n_known"), F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        (F.col("frequency") + more + end - F.col("n_tokens") * scale).alias("base_score"), (F.col("score") + more).alias("score"))


def document_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of all documents."""
    return scored(read(spark, base, "documents"))
