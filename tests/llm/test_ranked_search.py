import math
import random
import re

import pytest

from rentgrid.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, n long"


def words(text):
    return TERM.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def brute_force(docs, items, best):
    found = {doc_id: words(text) for doc_id, text in docs if words(text)}
    n, total = len(found), sum(map(len, found.values()))
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, document in found.items():
            m = 75 + 25 * len(document) * n // total
            score = 0
            for term in words(text):
                tf, df = document.count(term), sum(term in other for other in found.values())
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_bytes", [20, 1 << 20])
def test_same_ranks_as_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    vocabulary = ["the", "The", "É", "é", "x1", "漢字", "a-b", "o'c", "\x1cq", "ends."] + [f"w{k}" for k in range(30)]
    docs = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 9, 60])))) for k in range(250)]
    docs += [(k, "the copy w1 w1") for k in range(250, 320)] + [(320, None), (321, "... \n"), (322, "w2 " * 5000)]
    items = [(1, "The w1 w1 copy"), (2, "nothing here"), (3, ""), (4, None), (5, "É 漢字 w2, w3!"), (6, "w4 " * 40)]
    rng.shuffle(docs)
    got = search.ranked_search(spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS).repartition(3),
                               spark.createDataFrame(items + items[:1], "item_id long, text string"), best=7)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 7)


def test_small_strata_slices_and_whole_numbers_give_the_same(spark, monkeypatch):
    rng = random.Random(4)
    docs = [(k, " ".join(rng.choices("abcdefgh", k=rng.randrange(1, 9)))) for k in range(400)]
    items = [(k, " ".join(rng.choices("abcdefgh", k=3))) for k in range(5)] + [(9, "a b " * 400_000)]
    monkeypatch.setattr(search, "SEGMENT_DOCUMENTS", 90)
    monkeypatch.setattr(search, "SLICE", 4)
    got = search.ranked_search(spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS), spark.createDataFrame(items, "item_id long, text string"))
    want = brute_force(docs, items[:5], 20)
    assert sorted(tuple(r) for r in got.collect() if r.item_id < 9) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(docs, items).collect() == search.ranked_search(docs, items.limit(0)).collect() == []
