"""Byte-pair ids against tiktoken, merging by rank, and the way back."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm import byte_bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def coders():
    import tiktoken

    ranks = byte_bpe.read_ranks(RANKS)
    return byte_bpe.BytePairCoder(ranks), tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = ["", " ", "  ", "a  b", "a \n b\n", "it's 's  's", "x" * 5000, " " * 300 + "a", "漢字かな😀" * 40, "\x1c\x00　é ́"]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t'srelthéßñ漢😀0²#.", max_size=60))
def test_ids_equal_the_library(coders, text):
    mine, library = coders
    ids = mine.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert mine.decode(ids) == text.encode()


def test_pieces_equal_merging_by_rank(coders):
    mine, library = coders
    for text in ODD + ["thereinafterwards", "unñeüßlichkeitenheit", "ababababab"]:
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == library.encode_ordinary(text)
        if " " not in text and text:
            raw = text.encode()[:200]
            assert mine.encode_piece(raw) == mine.merge(raw)


def test_table_round_trip(spark):
    texts = [None, *ODD, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert byte_bpe.encode_texts(docs.limit(0), RANKS).count() == 0
