"""Encoding and decoding against the sentencepiece library on whole texts."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.sentencepiece_codec import Codec, token_digests, tokenize


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec(model) -> Codec:
    return Codec(model)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("  ▁aeinrst\n\t<0x>éß"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_encodes_and_decodes_as_the_library_does(codec, text):
    ids = codec.library.encode(text)
    assert codec.encode(text) == ids
    assert codec.decode(ids) == codec.library.decode(ids)


def test_table_with_odd_rows(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(1, "The cat  sat\n"), (None, "x ▁ y"), (3, None), (3, ""), (4, "ab " * 30000), (4, "x" * 3000), (1, "The cat  sat\n")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids")
    got = sorted(map(tuple, token_digests(tokenize(frame, model)).collect()), key=str)
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        want.append((doc_id, len(ids), *digests))
    assert got == sorted(want, key=str)
    assert [tuple(r) for r in tokenize(frame.where("doc_id = 3").coalesce(1), model).collect()] == [(3, [], "")] * 2
    assert tokenize(frame.limit(0), model).collect() == []


def test_model_of_another_kind_is_refused():
    with pytest.raises(Exception):
        Codec(b"no model")
