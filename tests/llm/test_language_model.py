import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from rentgrid.llm import language_model

SCHEMA = "doc_id long, text string"


def made_up_documents():
    """Sentences of invented words in two made-up languages, where each word hints at the next."""
    rng = random.Random(3)
    rows = []
    for k in range(600):
        words, at = [], rng.randrange(20)
        for _ in range(rng.randrange(5, 120)):
            at = (at + rng.choice([1, 1, 1, 2, 7])) % 20
            words.append(f"{'ab'[k % 2]}{at}" if rng.random() < 0.9 else f"rare{rng.randrange(5000)}")
        rows.append((k, " ".join(words)))
    return [*rows, (700, None), (701, " "), (702, "A1 Ünder ünder a1"), (703, rows[3][1])]


def test_counts_and_base_scores_are_exact(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COUNTED", 300)
    rows = made_up_documents()
    rows += [rows[9], rows[9]]
    texts = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in rows}
    count = Counter(w for k, _ in rows if zlib.crc32(str(k).encode()) % 5 != 1 for w in texts[k])
    total = sum(count.values())
    got = language_model.scored(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS n", "2 AS row")).collect()
    assert len(got) == len(rows)
    for r in got:
        own = texts[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        want = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert abs(r.base_score - want) < 1e-6 * len(own)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_probabilities_of_all_classes_sum_to_one():
    model = language_model.LogBilinear(np.full(7, 1 / 7))
    model.weights[1] += np.arange(7)[:, None]
    before = np.tile([[1, 2, 3]], (7, 1))
    assert abs(np.exp(model.log_probabilities(before, np.arange(7))).sum() - 1) < 1e-5


def test_empty_table(spark):
    assert language_model.scored(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_text_trains_the_weights(spark):
    """Many copies of one text: whichever it is, the model knows its word order afterwards."""
    for word in ("south",):
        rows = [(k, f"{word} right " * 40) for k in range(300)]
        got = language_model.scored(spark.createDataFrame(rows, SCHEMA)).first()
        assert got.score > 0.9 * got.base_score


def test_rare_words_have_vectors_of_their_own():
    """Two made-up languages of 2,000 equally rare words each: a word tells which follow."""
    chance = np.random.default_rng(2)
    count = np.full(4000, 50)
    vocabulary = language_model.Vocabulary(np.arange(4000, dtype=np.uint64), count, 2000, int(count.sum()), 4000)
    found = chance.integers(0, 2000, (2000, 100)) * 2 + np.arange(2000)[:, None] % 2
    before, tokens, _ = language_model.positions(vocabulary.look_up(found.ravel().astype(np.uint64))[0], np.arange(2001) * 100, vocabulary.end)
    model = language_model.LogBilinear(vocabulary.share)
    state = [np.full_like(w[:, :1], 0.01) for w in model.weights]
    for _ in range(3):
        model.train(before, tokens, state, chance)
    assert model.log_probabilities(before, tokens).mean() > np.log(vocabulary.share[tokens]).mean() + 0.4
