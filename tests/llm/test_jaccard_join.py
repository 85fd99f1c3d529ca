import random
import re

import numpy as np
import pyarrow as pa

from rentgrid.llm import jaccard_join, words

SCHEMA = "doc_id long, text string"


def plain_sets(texts, length):
    out = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(found[i:i + length]) for i in range(max(1, len(found) - length + 1))} if found else set())
    return out


def plain_groups(rows, length, percent):
    """Every pair compared, then labels spread until they settle."""
    sets = plain_sets([t for _, t in rows], length)
    label = [i for i, _ in rows]
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(s), k) for (i, _), s, k in zip(rows, sets, label, strict=True)}


def made_up_rows():
    """Random texts: families of edited copies, a passage common to many, and odd cases."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(4000)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 30, 120, 400])) + passage * (family % 2)
        for _ in range(rng.choice([1, 3, 70])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, "", " \n", "one", "One", "one two", "ONE two", "Ünder é", "ünder é", texts[0], texts[0].upper(), "x " * 9000]
    return list(enumerate(texts, start=3))


def test_words_break_at_rows_and_ascii_white_space():
    texts = ["ab c", "ab", "", "AB x", "c\x0bab"]
    data = pa.array([t.encode() for t in texts], pa.binary())
    (_, raw, offsets), = words.byte_slices(data)
    hashes, bounds = words.word_hashes(raw, offsets)
    assert bounds.tolist() == [0, 2, 3, 3, 4, 6]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3


def test_same_groups_as_comparing_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for length, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.joined_groups(docs, length=length, percent=percent).collect()}
        assert got == plain_groups(rows, length, percent)


def test_regions_split_by_blocks_and_pivots_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(jaccard_join, "LEAF", 4)
    rows = made_up_rows()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard_join.joined_groups(spark.createDataFrame(rows, SCHEMA), length=4, percent=85).collect()}
    assert got == plain_groups(rows, 4, 85)


def test_sketches_never_rule_out_a_partner():
    rng = np.random.default_rng(3)
    for n in (3, 60, 64, 500, 1025):
        one = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        other = np.unique(np.concatenate([one[:len(one) - n // 14], rng.integers(0, 2**64, n // 14, dtype=np.uint64)]))
        sizes = np.array([len(one), len(other)])
        assert jaccard_join.possible_partners(sizes, [jaccard_join.parity_sketch(s) for s in (one, other)], 85).all()


def test_odd_rows(spark):
    empty = jaccard_join.joined_groups(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "n_shingles", "component_id"] and empty.count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (2, "a b c d e f"), (9, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", digest string, pivots int")
    got = sorted(((r.doc_id, r.component_id) for r in jaccard_join.joined_groups(docs).collect()), key=str)
    assert got == [(2, 2), (7, 2), (7, 2), (9, 9), (None, 2)]
