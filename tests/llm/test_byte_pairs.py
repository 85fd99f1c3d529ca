import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rentgrid.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
RANKS = byte_pairs.read_ranks(PATH)
ENCODE = byte_pairs.encoder(byte_pairs.Merges(RANKS))
PUBLIC = tiktoken.Encoding("public", pat_str=byte_pairs.PIECES, mergeable_ranks=RANKS, special_tokens={})
ODD = ["", " ", "  two  spaces ", "it's we'll\n\n\tx", "<|endoftext|>", "é́ß漢字🙂‍", "\x1c\x1f  x y", "a" * 3000,
       "thonndon ernd" * 50, "12345 6 ½", "!!!???", "\u0000\x85"]


@pytest.mark.parametrize("text", ODD)
def test_same_ids_as_the_public_library(text):
    assert next(ENCODE([text])).tolist() == PUBLIC.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_same_ids_for_any_text_and_exact_round_trip(text):
    ids = next(ENCODE([text]))
    assert ids.tolist() == PUBLIC.encode_ordinary(text)
    assert byte_pairs.decoder(RANKS)(ids) == text.encode()


def test_tables(spark):
    docs = spark.createDataFrame([*enumerate(ODD), (None, None), (3, "again")], "doc_id long, text string").selectExpr("*", "1 AS tokens", "2 AS n_tokens")
    for row in byte_pairs.round_trip(docs, PATH).where("doc_id is not null and decoded_sha256 <> '" + hashlib.sha256(b"again").hexdigest() + "'").collect():
        text = ODD[row.doc_id]
        assert row.n_tokens == len(PUBLIC.encode_ordinary(text))
        assert row.ids_sha256 == hashlib.sha256(np.array(PUBLIC.encode_ordinary(text), "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    whole = byte_pairs.decoded(byte_pairs.encoded(docs, PATH), PATH, text="again")
    assert all(bytes(r.again).decode() == (r.text or "") for r in whole.collect())
    assert byte_pairs.round_trip(docs.limit(0), PATH).count() == 0
