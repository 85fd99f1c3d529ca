import random
from collections import defaultdict

import numpy as np

from rentgrid.llm import mixing, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(n=400):
    rng = random.Random(2)
    rows = []
    for k in range(n):
        text = rng.choice([None, "", " ", "ünder é x" * 3] + [" ".join(["w"] * rng.randrange(1, 60))] * 20)
        source = "b" if k % 3 == 0 else rng.choice([None, "", "a", "c", "Z", "é"])
        rows.append((k, text, "en", source, None if text is None else len(text)))
    return rows


def plain_targets(sizes):
    """The excess of bounded sources is shared out again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(order)}
    target, left, open_sources = {}, float(sum(sizes.values())), set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 3 * sizes[s]}
        for s in full or open_sources:
            target[s] = 3.0 * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    return target


def test_each_source_gets_its_target(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = {r.doc_id: r for r in mixing.mixed(docs).collect()}
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 9)
    assert {r.doc_id: r for r in mixing.mixed(docs).collect()} == whole and len(whole) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, text, _, source, _ in rows:
        assert whole[doc_id].size == len((text or "").split())
        assert 0 <= whole[doc_id].taken <= 3 * whole[doc_id].size
        sizes[source] += whole[doc_id].size
        taken[source] += whole[doc_id].taken
    targets = plain_targets(sizes)
    for doc_id, _, _, source, _ in rows:
        assert whole[doc_id].source_size == sizes[source]
        assert abs(whole[doc_id].target - targets[source]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)


def test_mixed_rows_are_whole_and_near_their_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS words", "2 AS id", "3 AS taken", "4 AS copies")
    whole = {r.doc_id: r for r in mixing.mixed(docs).collect()}
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    copies, words = defaultdict(int), defaultdict(int)
    for row in out.collect():
        assert tuple(row) == (*rows[row.doc_id], 1, 2, 3, 4)
        copies[row.doc_id] += 1
        words[row.source] += whole[row.doc_id].size
    for doc_id, row in whole.items():
        assert copies[doc_id] == 1 if row.size == 0 else abs(copies[doc_id] * row.size - row.taken) <= row.size / 2
    targets = {rows[k][3]: r.target for k, r in whole.items()}
    largest = max(r.size for r in whole.values())
    assert all(abs(words[s] - target) <= largest / 2 + 1 for s, target in targets.items())


def test_empty_and_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mixed(empty).count() == mixing.mixed_documents(empty).count() == sharding.sharded(empty).count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "a", "x", "s", 1), (1, "a", "x", "s", 1)], SCHEMA).selectExpr("*", "1 AS shard", "2 AS size")
    assert mixing.mixed(odd).count() == sharding.sharded(odd).count() == 3


def test_shards_are_balanced_and_numbered(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 10)
    rng = random.Random(4)
    rows = [(k, "copied text " * 9 if k % 3 == 0 else None if k == 1 else "w" * rng.randrange(300), "en", "s", 0) for k in range(3000)]
    got = sharding.sharded(spark.createDataFrame(rows, SCHEMA), 6).collect()
    assert len(got) == len(rows)
    sizes, slots, shards = np.zeros(6), defaultdict(list), defaultdict(set)
    for r in got:
        text = rows[r.doc_id][1] or ""
        assert r.size == len(text) + 8 and r.law == "bytes"
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[text].add(r.shard)
    assert sizes.max() / sizes.min() < 1.05
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in shards.items() if not text.startswith("copied"))
