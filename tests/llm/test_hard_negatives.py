"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_all_pairs(rows, is_anchor):
    usable = {i: (label, np.floor(np.float32(x).astype(float) * 256)) for i, label, x, _ in rows
              if label is not None and x and None not in x and np.isfinite(x).all()}
    found = set()
    for anchor in filter(is_anchor, usable):
        label, x = usable[anchor]
        ranked = sorted((-int(x @ y), i, other) for i, (other, y) in usable.items() if i != anchor and len(x) == len(y))
        for s, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [r for r in ranked if r[2] != label and -50 * s <= -100 * r[0] <= -95 * s][:3]
            found |= {(anchor, positive, k, i, -s, -n) for k, (n, i, _) in enumerate(window, 1)}
    return found


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    made = [(i, int(i % 3), (centres[i % 4] + rng.normal(size=6) * 0.4).round(1).tolist(), "x") for i in range(700)]
    made += [(700 + i, label, x, "x") for i, (label, x) in enumerate([
        (None, [1.0] * 6), (1, None), (1, []), (1, [None] * 6), (1, [math.nan] * 6), (1, [math.inf] * 6), (1, [0.0] * 6),
        (2, [0.0] * 6), *[(1, [1.0] * 6)] * 8, *[(2, [0.9] * 6)] * 8, (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.8, 1.5])])]
    table = spark.createDataFrame(made, SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_negatives(table, F.col("vec_id") % 7 == 0).collect()]
    expected = by_all_pairs(made, lambda i: i % 7 == 0)
    assert set(found) == expected and len(found) == len(expected) > 500
    again = hard_negatives.mine_negatives(table.unionAll(table), F.col("vec_id") % 7 == 0)
    assert {tuple(r) for r in again.collect()} == expected  # an id that repeats counts once


def test_reading_stops_early():
    """With one strong direction the best rows stand at the front of its list."""
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(5000, 3)) * [2000, 10, 10])
    ids = np.arange(5000)
    block = hard_negatives.Block(3, ids.tobytes(), ids.tobytes(), x.tobytes())
    anchors = np.array([[9.0, 1, -1], [-9, 0, 1]])
    scores = hard_negatives.threshold_scores(anchors, block, lambda i, found: np.sort(found)[-3])
    assert np.isinf(scores).mean() > 0.5
    for row, exact in zip(scores, anchors @ x.T):
        assert np.sort(row)[-3:].tolist() == np.sort(exact)[-3:].tolist()


def test_no_rows(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
