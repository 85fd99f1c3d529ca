import random

import pyarrow as pa

from rentgrid.llm import fingerprints


def found(texts):
    return fingerprints.paragraphs(pa.array([t.encode() for t in texts], pa.binary()))


def made_up_text(rng, n):
    return "".join("w%d" % rng.randrange(500) + rng.choice("     \n") for _ in range(n))


def test_recovers_exactly_the_differing_paragraphs():
    rng = random.Random(1)
    ones = [made_up_text(rng, n) for n in (0, 3, 40, 400, 4000, 60, 60)]
    others = [t[:len(t) // 2] + made_up_text(rng, 30 * k) for k, t in enumerate(ones)]
    ones[-1] = others[-1]
    one, other = found(ones), found(others)
    row, digest, sign = fingerprints.differences(one, other, len(ones))
    for k in range(len(ones)):
        a, b = ({*d[r == k].tolist()} for r, d in (one, other))
        assert {*digest[(row == k) & (sign == 1)].tolist()} == a - b
        assert {*digest[(row == k) & (sign == -1)].tolist()} == b - a


def test_likeness_follows_the_edit(spark):
    rng = random.Random(2)
    base = [made_up_text(rng, 600) for _ in range(20)]
    rows = [(k, t, t[:len(t) // 2] + base[k - 1][:len(t) // 2], base[k - 1], 1) for k, t in enumerate(base)]
    rows += [(100, None, "", base[0], 1), (None, base[0], base[0], None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string, fingerprint int")
    got = {r.doc_id: r for r in fingerprints.compared(docs, "doc_id", "text", ["edited", "next"]).collect()}
    assert len(got) == 22
    for k in range(20):
        assert 0.35 < got[k].likeness_edited < 0.65 and got[k].likeness_next < 0.1
    assert got[100].likeness_edited == 1 and got[100].likeness_next == 0
    assert got[None].fingerprint == got[0].fingerprint == got[None].fingerprint_edited and got[None].likeness_edited == 1
    assert fingerprints.compared(docs.limit(0), "doc_id", "text", ["next"]).count() == 0


def test_stored_fingerprints_tell_the_differing_paragraphs():
    rng = random.Random(3)
    text = "\n".join(f"line {rng.random()}" for _ in range(300))
    edited = text.replace("line", "changed", 2) + "\nadded"
    own, other = found([text]), found([edited])
    one, two = fingerprints.fingerprints(own, 1)[0], fingerprints.fingerprints(other, 1)[0]
    a, b = ({*d.tolist()} for _, d in (own, other))
    removed, added = fingerprints.stored_differences(one, two)
    assert {*removed} == a - b and {*added} == b - a and len(removed) == 2 and len(added) == 3
    assert fingerprints.stored_differences(one, one) == ([], [])
    assert fingerprints.stored_differences(one, fingerprints.fingerprints(found([text[::-1]]), 1)[0]) is None
