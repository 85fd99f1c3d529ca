import random
import zlib

import numpy as np
import pandas as pd
import pytest

from rentgrid.llm import quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def made_up_tables():
    """Invented prose; toxic texts have mild insults, poor ones are broken up by signs."""
    rng = random.Random(9)
    docs, labels = [], []
    for k in range(900):
        words = ["".join(rng.choice(["th", "en", "er", "on", "at", "ing", "re"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 200))]
        toxic, poor = k % 4 == 0, k % 5 == 0
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["nitwit", "blockhead", "dunderhead", "nincompoop"])
        docs.append((k, (" ### " if poor else " ").join(words), "en", "s", 0))
        labels.append((k, int(not poor), int(toxic)))
    return [*docs, (5000, None, None, None, None), (5001, "", None, None, 0), (None, "the", None, None, 3), (5002, "on " * 9000, None, None, 0)], [*labels, (None, 1, 1), (3, None, None), labels[0]]


@pytest.mark.parametrize(("scores", "label", "folds", "held_out"), [(toxicity.toxicity_scores, 2, 5, 0), (quality.quality_scores, 1, 3, 1)])
def test_held_out_accuracy_and_odd_rows(spark, scores, label, folds, held_out):
    docs, labels = made_up_tables()
    wanted = {row[0]: row[label] for row in labels[:900]}
    got = scores(spark.createDataFrame(docs, DOCS).selectExpr("*", "1 AS score", "2 AS id"), spark.createDataFrame(labels, LABELS).selectExpr("*", "'x' AS text")).collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [r for r in got if r.doc_id in wanted and zlib.crc32(str(r.doc_id).encode()) % folds == held_out]
    assert all(r.held_out for r in held) and len(held) > 100
    assert np.mean([r.predicted == wanted[r.doc_id] for r in held]) > 0.95


@pytest.mark.parametrize("scores", [toxicity.toxicity_scores, quality.quality_scores])
def test_without_labels_or_documents(spark, scores):
    docs, labels = spark.createDataFrame([(1, "a b", "en", "s", 3)], DOCS), spark.createDataFrame([], LABELS)
    assert scores(docs, labels).count() == 1
    assert scores(docs.limit(0), labels).count() == 0


def test_ordinary_windows_are_as_long_with_either_dictionary():
    docs, labels = made_up_tables()
    rows = pd.DataFrame({"text": [d[1].encode() for d in docs[:900]], "toxic": [x[2] for x in labels[:900]]})
    pair = toxicity.dictionaries(list(rows.text[rows.toxic == 1]), list(rows.text[rows.toxic == 0]))
    features = toxicity.savings(pair)
    assert features(b"then there on a blockhead at the end")[0] > features(b"then there on a threeing at the end")[0]


def test_toxic_words_of_a_less_common_language():
    """Invented texts: one toxic text in ten is in a language of its own, whose six insults
    share their syllables with its ordinary words."""
    rng = random.Random(4)
    insults = ["blödüng", "schäfüng", "grüböd", "döflüng", "pfüböd", "zwäfäl"]

    def text(rare, toxic):
        parts = ["blöd", "üng", "schäf", "grüb", "öd", "döfl", "pfüb", "zwäf", "äl"] if rare else ["th", "en", "er", "on", "at", "ing"]
        words = ["".join(rng.choices(parts, k=rng.randrange(3, 5))) for _ in range(40)]
        for at in rng.sample(range(40), 3 * toxic):
            words[at] = rng.choice(insults if rare else ["nitwit", "blockhead"]).capitalize() + rng.choice(["", ",", "."])
        return " ".join(words).encode()

    sample = [(text(k % 10 == 0, k % 3 == 0), int(k % 3 == 0)) for k in range(1800)]
    pair, weights = toxicity.toxicity_model(sample)
    features = toxicity.savings(pair)
    assert all(features(text(True, True)) @ weights[:-1] + weights[-1] > 0 for _ in range(50))
    assert all(features(text(True, False)) @ weights[:-1] + weights[-1] < 0 for _ in range(50))
