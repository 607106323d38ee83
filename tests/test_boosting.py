"""Boosted trees: splits against brute force, any partitioning, and the work of a round."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from vigil.operators import boosting, modeling
from vigil.plans.modeling import splits

WHOLE = {"rounds": 3, "depth": 3, "rate": 0.1, "row_share": 1.0, "feature_share": 1.0, "seed": 1, "bins": 256, "least": 5}


@pytest.fixture(scope="module")
def drawn():
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 40, 600), rng.integers(-1, 6, 600)
    return [(int(x), int(y), int(rng.random() < (0.8 if x > 25 and y < 3 else 0.2))) for x, y in zip(a, b)]


def grown(spark, rows, **changed):
    return boosting.grow(spark.createDataFrame(rows, "a int, b int, label int"), ["a", "b"], "label", **WHOLE | changed)


def test_splits_and_leaves_equal_brute_force(spark, drawn):
    nodes = {(n[0], n[1]): n for n in grown(spark, drawn)}
    x, y = np.array(drawn)[:, :2], np.array(drawn)[:, 2]
    odds = np.zeros(len(y))
    for tree in range(WHOLE["rounds"]):
        residual, step = y - 1 / (1 + np.exp(-odds)), 0.8 if tree else 4.0

        def check(node, rows):
            lost = lambda r: 2 * residual[r].sum() ** 2 / len(r)
            gains = [lost(left) + lost(right) - lost(rows) for f in (0, 1) for cut in np.unique(x[rows, f])
                     for left, right in [(rows[x[rows, f] <= cut], rows[x[rows, f] > cut])] if min(len(left), len(right)) >= 5]
            _, _, feature, cut, value, n, gain = nodes[tree, node]
            assert n == len(rows) and value == pytest.approx(step * residual[rows].mean())
            if feature is None:
                assert node >= 8 or max(gains, default=0) < 1e-8
                odds[rows] += value
                return
            assert gain == pytest.approx(max(gains))
            check(2 * node, rows[x[rows, feature] <= cut])
            check(2 * node + 1, rows[x[rows, feature] > cut])

        check(1, np.arange(len(y)))
    *_, found = boosting.log_odds(boosting.dense_trees(list(nodes.values())), x.T.astype(float).copy())
    assert found == pytest.approx(odds)


def test_blocks_do_not_change_the_trees(spark, drawn, monkeypatch):
    whole = grown(spark, drawn)
    monkeypatch.setattr(boosting, "TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "RESTART", 2)
    parts = grown(spark, drawn)
    assert [n[:4] + n[5:6] for n in parts] == [n[:4] + n[5:6] for n in whole]
    assert [n[4] for n in parts] == pytest.approx([n[4] for n in whole])


def test_few_rows_take_few_jobs(spark, drawn):
    context = spark.sparkContext
    context.setJobGroup("few rows", "all trees in one task")
    nodes = grown(spark, drawn, rounds=30)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len({n[0] for n in nodes}) == 30 and len(context.statusTracker().getJobIdsForGroup("few rows")) < 30


def test_one_label_and_no_rows(spark):
    one = grown(spark, [(i, 0, 1) for i in range(50)])
    assert all(n[2] is None for n in one) and one[0][4] == 2.0
    with pytest.raises(ValueError):
        grown(spark, [])


def test_losses_of_all_rounds_take_one_pass(spark, sf0001):
    train, test = splits(spark, sf0001)
    bundle = modeling.fit(train, params=modeling.GBT_PARAMS | {"maxIter": 40, "maxDepth": 2})
    context = spark.sparkContext
    context.setJobGroup("losses", "log loss by round")
    losses = modeling.log_loss_by_round(bundle, test)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(losses) == 40 and len(context.statusTracker().getJobIdsForGroup("losses")) < 40
    scored = modeling.score(bundle, test, keep=("income",)).collect()
    loss = -sum(math.log(r.probability if r.income else 1 - r.probability) for r in scored) / len(scored)
    assert losses[-1][1] == pytest.approx(loss)


def test_rows_reach_the_leaf_that_a_walk_finds(monkeypatch):
    monkeypatch.setattr(boosting, "COMPARED_NODES", 4)  # two ways to find a row's side, above and below
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (5, 400))
    levels = [(rng.integers(0, 5, 1 << i), rng.integers(0, 9, 1 << i)) for i in range(5)]
    for row, place in enumerate(boosting.leaf_places(x, levels)):
        at = 0
        for feature, cut in levels:
            at = 2 * at + int(x[feature[at], row] > cut[at])
        assert at == place


def test_small_batches_are_scored_together(monkeypatch):
    monkeypatch.setattr(boosting, "SCORED_ROWS", 10)
    rows = pd.DataFrame({"a": range(43)})
    found = list(boosting.in_large_batches(rows[i:i + 4] for i in range(0, 43, 4)))
    assert [len(batch) for batch in found] == [12, 12, 12, 7]
    assert pd.concat(found)["a"].tolist() == list(range(43))
    assert not list(boosting.in_large_batches(iter([])))
