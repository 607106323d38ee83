"""Packing: token ids, cuts, gapless sequences and the quality of the plan."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from vigil.llm import packing
from vigil.llm.storage import stored


def best_fit(lengths, capacity):
    """Item by item: the free tokens of each sequence."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if not fits:
            free.append(capacity)
            fits = [len(free) - 1]
        free[min(fits, key=free.__getitem__)] -= n
    return free


@given(st.lists(st.integers(1, 20), max_size=60))
def test_the_plan_equals_best_fit_over_single_pieces(lengths):
    plan = packing.best_fit_plan(dict(Counter(lengths)), 20)
    used = Counter()
    for length, _, count, first, each, _ in plan:
        for i in range(count):
            used[first + i // each] += length
    assert sorted(20 - n for n in used.values()) == sorted(best_fit(lengths, 20))


def test_sequences_have_no_gaps(spark):
    texts = [None, "", "the cat", "the cat", "x " * 50, "Ünï <|endoftext|> a\n\nb  c", " lead"] * 9
    docs = spark.createDataFrame([(i % 40, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = stored(packing.token_pieces(docs, packing.word_tokenizer_file(), capacity=16), "test")
    rows = packing.pack(pieces, 16).collect()
    assert len(rows) == pieces.count()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 16 and len(ends) == len(best_fit([r.length for r in rows], 16))
    assert packing.pack(pieces.limit(0), 16).count() == 0


def test_ids_are_the_tokenizers_own(spark, sf0001):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    pieces = packing.token_pieces(docs, packing.word_tokenizer_file()).toPandas().sort_values(["doc_id", "piece"])
    own = Tokenizer.from_file(packing.word_tokenizer_file())
    own.encode_special_tokens = True
    for doc, text in docs.select("doc_id", "text").collect():
        mine = pieces[pieces.doc_id == doc]
        assert np.frombuffer(b"".join(mine.ids), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids + [1]
        assert mine.start.tolist() == [4096 * i for i in range(len(mine))]
