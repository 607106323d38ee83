"""The toxicity network: gradients, windows, what it learns, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vigil.llm import toxicity


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(float) for k, v in toxicity.new_weights(rng).items()}
    features = toxicity.word_features(["ab", "c", "Thé", "longer-word"])
    rows, labels = rng.integers(0, 5, (3, toxicity.WINDOW)), np.array([1.0, 0.0, 1.0])
    rows[:, 0] = 1

    def loss():
        p = toxicity._sigmoid(toxicity.forward(w, toxicity.gate_inputs(w, toxicity.embed(w, features)[0]), rows))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    g = toxicity.gradients(w, features, rows, labels, np.ones(3))
    for k, at in [("out", 3), ("attend", 5), ("bias", 0), ("recur", (1, 2, 9)), ("enter", (0, 3, 20)), ("gates", (1, 4)),
                  ("words", (features[0][2], 1)), ("chars", (features[1][0, 0], 2))]:
        before = w[k][at]
        w[k][at] = before + 1e-2
        up = loss()
        w[k][at] = before - 1e-2
        down = loss()
        w[k][at] = before
        assert g[k][at] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=2e-5), k


def test_windows_cover_all_words(monkeypatch):
    monkeypatch.setattr(toxicity, "_SECTION", 50)
    words = [f"w{i}" for i in range(500)]
    seen = set()
    for part in toxicity.sections(" ".join(words)):
        rows = toxicity.windows(np.arange(1, len(part) + 1))
        pairs = {(part[a - 1], part[b - 1]) for r in rows for a, b in zip(r, r[1:]) if a and b}
        seen |= pairs
    assert set(zip(words, words[1:])) <= seen


def made_up(n, seed):
    """Invented texts; those with an even number hold an invented insult somewhere."""
    rng = random.Random(seed)
    syllables = ["an", "re", "tho", "li", "mek", "su", "or", "da"]
    texts = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 150))]
        if i % 2 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), "grobbel" + rng.choice(syllables))
        texts.append(" ".join(words))
    return texts


def test_learns_and_scores_odd_texts(spark):
    model = toxicity.fit(made_up(500, 1), [(i + 1) % 2 for i in range(500)])
    scores = toxicity.score_texts(model, made_up(200, 2))
    assert ((scores >= toxicity.THRESHOLD) == (np.arange(200) % 2 == 0)).mean() > 0.97
    late = "an re tho " * 20_000 + "grobbelan grobbelsu"
    docs = spark.createDataFrame([(0, None, 1), (1, "", 1), (2, late, 1), (3, late, 1), (4, " \n", 1)],
                                 "doc_id long, text string, score int")
    rows = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert rows[0] == rows[1] == rows[4] == 0.0 and rows[2] == rows[3] > toxicity.THRESHOLD
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_one_label_alone_teaches_nothing():
    assert toxicity.fit(["a", "b"], [0, 0]) is None
    assert toxicity.score_texts(None, ["a", None]).tolist() == [0.0, 0.0]
