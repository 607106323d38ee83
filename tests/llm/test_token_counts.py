"""Token counts against the tokenizer library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm import token_counts

DEFINITION = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "  ", "a  b", "a \n b\n", "it's 's  's", "'re 'r 'll 'l 've 'v're're", "''s", "1's2", "\n'll",
       "x" * 5000, " " * 300 + "a", "漢字かな😀" * 40, "\x1c\x00　é ́", "<|endoftext|>",
       "a<|endoftext|> b<|endoftext|><|endoftext|", "same", "same"]


@pytest.fixture(scope="module")
def definition():
    with open(DEFINITION, encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def counter(definition):
    return token_counts.TokenCounter(definition)


def by_library(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(DEFINITION)
    return [len(x.ids) for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'srelthvdéßñ漢😀0²#.", max_size=60), max_size=5))
def test_counts_equal_the_library(counter, texts):
    assert counter.count(texts).tolist() == by_library(texts)


def test_texts_longer_than_a_section(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "SECTION", 50)
    texts = ["it's  only we'll see \n\n 12 " * 40, "a" * 700, " " * 333 + "b", "'re" * 99, *ODD]
    assert counter.count(texts).tolist() == by_library(texts)


def test_full_memory_is_emptied(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_STATES", 20)
    monkeypatch.setattr(token_counts, "CACHED_PIECES", 3)
    texts = ["several words of no particular meaning, unfathomably concatenated"] * 2
    assert counter.count(texts).tolist() == by_library(texts)


def test_table(spark, definition):
    docs = spark.createDataFrame([(i or None, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    rows = token_counts.count_tokens(docs, definition).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in rows] == [
        (i or None, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(ODD, by_library(ODD)))]
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0
