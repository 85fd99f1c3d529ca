import hashlib
import random
import re
import time

from rentgrid.llm import secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
HEX = "0123456789abcdef"


def plain_spans(text):
    """The fixed patterns as they are stated: every match, then those that are long enough."""
    found = []
    for order, (pattern, group, least) in enumerate([
            (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]):
        flags = re.ASCII | (re.IGNORECASE if order == 0 else 0)
        found += [(m.start(), order, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [f"{secret_scan.KINDS[order]}:{start}:{end}" for start, order, end in sorted(found)]


def made_up_documents():
    """Invented words with invented credentials among them; none of them is real."""
    rng = random.Random(6)
    rows = []
    for k in range(400):
        words = ["".join(rng.choice(["th", "en", "er", "on", "at", "é"]) for _ in range(rng.randrange(1, 14))) for _ in range(60)]
        words.append("4" + "".join(rng.choice("0123456789") for _ in range(15)))
        made = "".join(rng.choice(HEX) for _ in range(rng.choice([18, 40])))
        words[k % 60] = [f"password={made}", f'Token = "{made}"', "AKIA" + made.upper()[:16], "plain", made[:18] if k > 300 else "plain"][k % 5]
        rows.append((k, " ".join(words), "en", "s", None))
    return [*rows, (900, None, None, None, None), (901, "", None, None, 0), (902, "secret=token:abcdef password=ab api_key:'x.y-zz'", None, None, 1)]


def test_named_secrets_stay_and_like_formats_are_added(spark):
    rows = made_up_documents()
    got = {r.doc_id: r for r in secret_scan.scanned(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS spans")).collect()}
    added = set()
    for doc_id, text, *_ in rows:
        want = plain_spans(text or "")
        spans = [s for s in got[doc_id].spans.split(",") if s]
        assert [s for s in spans if not s.startswith("format")] == want
        assert got[doc_id].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [got[doc_id].n_assign, got[doc_id].n_access, got[doc_id].n_hex] == [sum(s.startswith(k) for s in want) for k in secret_scan.KINDS[:3]]
        added |= {doc_id} if len(spans) > len(want) else set()
    bare = {k for k in range(301, 400) if k % 5 == 4}
    assert len(added & bare) >= 0.8 * len(bare) and not added - bare


def test_masked_texts(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    rows = secret_scan.without_secrets(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert not plain_spans(row.text or "")
    assert {r.doc_id: r.text for r in rows}[902] == "secret=token:abcdef password=ab [secret]'"
    empty = docs.limit(0)
    assert secret_scan.scanned(empty).count() == secret_scan.without_secrets(empty).count() == 0


def test_short_keys_and_keys_without_digits_are_found_by_their_format(spark):
    # Invented credentials: mixed-case keys of 12 and 20 characters, some without a digit.
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def key(n, alphabet):
        return "".join(rng.choice(alphabet) for _ in range(n))

    words = ["".join(rng.choice(["th", "en", "er", "on"]) for _ in range(rng.randrange(1, 10))) for _ in range(3000)]
    named = [f"password={key(rng.choice([12, 20]), letters + '0123456789' * (k % 2))}" for k in range(300)]
    docs = spark.createDataFrame([(k, " ".join([*rng.sample(words, 30), secret])) for k, secret in enumerate(named)], "doc_id long, text string")
    model = secret_scan.learned_formats(docs)
    for alphabet in (letters, letters + "0123456789"):
        for length in (12, 20):
            found = [secret_scan.all_secrets(f"the {key(length, alphabet)} on", model) for _ in range(50)]
            assert sum(len(spans) == 1 for spans in found) >= 45
    assert not any(secret_scan.all_secrets(word, model) for word in words)


def test_very_long_strings_and_many_secrets_take_little_time():
    model = ([secret_scan.Automaton(["a1" * 10])], secret_scan.Automaton(["word" * 5]))
    begin = time.process_time()
    secret_scan.all_secrets("x" * 1_000_000, model)
    secret_scan.all_secrets(f"{'0123abcd' * 4} ordinarywords " * 8000, model)
    assert time.process_time() - begin < 3


def test_no_rows_wait_in_memory_for_their_masked_texts(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    hidden = secret_scan.without_secrets(docs)
    assert hidden.columns == docs.columns
    plan = hidden._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
