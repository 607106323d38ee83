"""Language identification: held-out accuracy, odd texts and scores."""

from __future__ import annotations

import numpy as np

from vigil.llm import language_id


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = language_id.identify_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    learn = spark.createDataFrame([("en", "the house"), ("de", "das Haus"), (None, "x"), ("en", None)],
                                  "lang string, text string")
    texts = [None, "", " 12 +-", "the the", "DAS HAUS", "the " * 200_000, "das", "das"]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.fit(learn)).collect()}
    assert found == dict(enumerate(["und", "und", "und", "en", "de", "en", "de", "de"]))
    assert language_id.identify(docs.limit(0), language_id.fit(learn)).count() == 0
    nothing = language_id.identify(docs, language_id.fit(learn.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_blocks_hold_every_ngram_once(monkeypatch):
    text = "Ünïcode text, fairly short"
    whole = np.sort(np.concatenate(list(language_id.ngram_buckets(text))))
    monkeypatch.setattr(language_id, "_CHUNK", 5)
    assert (np.sort(np.concatenate(list(language_id.ngram_buckets(text)))) == whole).all()
