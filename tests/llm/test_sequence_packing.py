import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentgrid.llm import sequence_packing as packing
from rentgrid.llm.byte_pairs import RANK_FILE

DOCS = "doc_id long, text string, length string"


def placed(rows, capacity):
    """Tokens in each sequence, after checking that its pieces follow each other without a gap."""
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values(), default=0) <= capacity
    return sequences


@pytest.mark.parametrize("capacity", [48, 2048])
def test_pieces_hold_all_tokens_and_fill_few_sequences(spark, capacity):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(5)
    texts = [None, "", "  two  spaces \r\n", "<|endoftext|> it's 漢字 é \x1c   x", "word " * 9000, "a" * 3000]
    texts += [" ".join(rng.choice(["one", "Two,", "three\n"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(k % 250, text, "x") for k, text in enumerate(texts)], DOCS)
    rows = packing.packed(packing.token_pieces(docs, os.path.join(folder, RANK_FILE), capacity), capacity).collect()

    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    want = []
    for k, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % capacity or capacity
        bounds = [0, *range(first, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
        want += [(k % 250, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())) for piece, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    tokens = sum(r.length for r in rows)
    assert len(placed(rows, capacity)) <= math.ceil(tokens / capacity) * 1.01 + 1


def test_two_smaller_pieces_replace_the_smallest_one():
    # Greedily 6 + 3 leaves one token free; 2 + 2 instead of 3 fills the sequence.
    assert packing.sequence_plan({6: 1, 3: 1, 2: 2}, 10)[0] == (1, {6: 1, 2: 2})


def test_lengths_of_many_pieces_are_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 50)
    pieces = spark.range(3000).selectExpr("id AS doc_id", "0 AS piece", "CASE WHEN id % 3 = 0 THEN 7L ELSE id % 20 + 1 END AS length")
    rows = packing.packed(pieces, 20).collect()
    assert len(rows) == 3000 and sum(placed(rows, 20).values()) == sum(r.length for r in rows)
    assert sorted(rows) == sorted(packing.packed(pieces.repartition(7), 20).collect())


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert packing.packed(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))).collect() == []
