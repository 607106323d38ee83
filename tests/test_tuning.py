"""Folds, and cross-validated settings of the classifier."""

from __future__ import annotations

import statistics
from collections import Counter

import pytest

from vigil.operators import modeling
from vigil.operators.sampling import stratified_folds
from vigil.plans import tuning
from vigil.plans.modeling import splits


def test_folds_share_out_each_label(spark):
    rows = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(1001)], "id long, income int")
    found = stratified_folds(rows, "income", ["id"], 3).collect()
    sizes = Counter((r.fold, r.income) for r in found)
    assert len(found) == 1001 and len(sizes) == 6
    for label in (0, 1):
        of_label = [sizes[fold, label] for fold in range(3)]
        assert max(of_label) - min(of_label) <= 1
    assert sorted(stratified_folds(rows.repartition(7), "income", ["id"], 3).collect()) == sorted(found)


def area(rows):
    pairs = [(p.probability > n.probability) + (p.probability == n.probability) / 2
             for p in rows if p.label for n in rows if not n.label]
    return sum(pairs) / len(pairs)


def test_settings_are_ranked_by_their_folds(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "TREE_SETTINGS", {"minInstancesPerNode": 10})
    train = splits(spark, sf0001)[0]
    scored = tuning.cross_validate(train, (2, 3), (1, 4))
    rows = scored.collect()
    ids = sorted(r.id for r in train.collect())
    for setting in ((2, 1), (2, 4), (3, 1), (3, 4)):
        assert sorted(r.id for r in rows if (r.max_depth, r.rounds) == setting) == ids
    ranked = tuning.rank_settings(scored).collect()
    assert sorted(r.rank for r in ranked) == [1, 2, 3, 4]
    assert [r.rank for r in sorted(ranked, key=lambda r: (-r.mean_auc, r.rounds, r.max_depth))] == [1, 2, 3, 4]
    for r in ranked:
        areas = [area([x for x in rows if (x.max_depth, x.rounds, x.fold) == (r.max_depth, r.rounds, fold)]) for fold in range(3)]
        assert r.rows == len(ids)
        assert (r.mean_auc, r.std_auc) == pytest.approx((statistics.mean(areas), statistics.stdev(areas)))


def test_fewer_rounds_are_the_model_cut_short(spark, sf0001):
    train, test = splits(spark, sf0001)
    settings = modeling.GBT_PARAMS | {"maxDepth": 3}
    short, long = (modeling.fit(train, params=settings | {"maxIter": n}) for n in (2, 5))
    cut = {r.id: r.probability for r in modeling.score_by_rounds(long, test, [2, 5]).where("rounds = 2").collect()}
    assert cut == pytest.approx({r.id: r.probability for r in modeling.score(short, test).collect()})
