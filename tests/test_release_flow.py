"""From the raw extract to served requests, and exact explanations of a small model's scores."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.operators import explanations, modeling
from vigil.plans import release_flow, scoring
from vigil.plans.modeling import splits
from vigil.sources.tables import read_table

SMALL = modeling.GBT_PARAMS | {"maxIter": 4, "maxDepth": 3}


@pytest.mark.parametrize("margin", [-1.0, 1.0])
def test_a_better_candidate_serves_from_its_saved_model(spark, sf0001, monkeypatch, margin):
    fitted = []

    def fit(rows):
        fitted.append(modeling.fit(rows, params=SMALL))
        return fitted[-1]

    before = scoring.stage_version(spark, sf0001, "Production")
    stand_in = modeling.fit(splits(spark, sf0001)[0], params=SMALL | {"maxIter": 1, "maxDepth": 1})
    own = scoring.version_model

    def model_of(spark, base_dir, version, out_dir=None):
        return stand_in if version == before else own(spark, base_dir, version, out_dir)

    for module in (release_flow, scoring):
        monkeypatch.setattr(module, "version_model", model_of)
    out = tempfile.mkdtemp(prefix="release-")
    found = release_flow.run_release_from_raw(spark, sf0001, out, margin=margin, fit=fit).first()
    assert found.failed_checks == [] and found.train_rows + found.test_rows == found.valid_rows < found.raw_rows
    assert found.production_version == before and found.promoted == (margin < 0)
    assert found.serving_version == (found.candidate_version if found.promoted else before)
    logged = spark.read.parquet(out + "/inference_log")
    assert [r[0] for r in logged.select("model_version").distinct().collect()] == [str(found.serving_version)]
    assert (found.requests, found.positives) == (logged.count(), logged.where("prediction = 1").count())
    serving = fitted[0] if found.promoted else stand_in
    expected = scoring.score_requests(serving, scoring.accepted_requests(spark, sf0001), F.lit("x"))
    same = expected.select("request_id", F.col("prediction_proba").alias("p")).join(logged, "request_id")
    assert same.where("p = prediction_proba").count() == found.requests
    assert spark.read.json(out + "/evaluation").first().promoted == found.promoted


def test_rows_that_fail_a_check_stop_the_release(spark, sf0001):
    live, out = tempfile.mkdtemp(prefix="one-class-"), tempfile.mkdtemp(prefix="stopped-")
    rows = read_table(spark, sf0001, "census_raw")
    rows.where(~F.col("class").contains(">50K")).write.parquet(os.path.join(live, "census_raw.parquet"))
    found = release_flow.run_release_from_raw(spark, live, out, fit=None).first()
    assert "class_balance/income" in found.failed_checks and not found.promoted
    assert found.train_rows is found.serving_version is found.requests is None
    assert sorted(os.listdir(out)) == ["census_quarantine", "census_repaired"]


def test_leaf_gains_equal_the_mean_over_all_orders():
    shares = np.array([0.3, 0.5, 0.9])
    found = explanations.leaf_gains(shares)
    for case in range(8):
        follows = [case >> i & 1 for i in range(3)]
        value = lambda known: math.prod(follows[i] if i in known else shares[i] for i in range(3))
        orders = list(itertools.permutations(range(3)))
        for i in range(3):
            gains = [value({*o[:o.index(i) + 1]}) - value({*o[:o.index(i)]}) for o in orders]
            assert found[case, i] == pytest.approx(sum(gains) / len(orders))


def test_contributions_add_up_to_the_log_odds(spark, sf0001):
    train, test = splits(spark, sf0001)
    path = tempfile.mkdtemp(prefix="explained-")
    bundle = modeling.fit(train, params=SMALL)
    bundle.save(path)
    twice = test.unionByName(test.withColumn("id", -F.col("id") - 1))  # equal features under other ids
    rows = explanations.explain(bundle, path, twice).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, {})[r.feature] = r
    used = {r.feature for r in modeling.importance(spark, path).where("importance > 0").collect()}
    assert len(by_id) == twice.count() and used
    for i, own in by_id.items():
        p = next(iter(own.values())).probability
        assert len(own) == 14 and len({r.base for r in own.values()}) == 1
        assert own["age"].base + sum(r.contribution for r in own.values()) == pytest.approx(math.log(p / (1 - p)))
        assert all(r.contribution == 0 for f, r in own.items() if f not in used)
        order = sorted(own.values(), key=lambda r: (-abs(r.contribution), r.feature))
        assert [r.rank for r in order] == list(range(1, 15))
        assert {f: r.contribution for f, r in by_id[-i - 1].items()} == {f: r.contribution for f, r in own.items()}
    assert explanations.explain(bundle, path, test.limit(0)).count() == 0
