"""The classifier: probabilities, consistency of classes, batch independence and laws."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vigil.operators import modeling
from vigil.plans import modeling as model_jobs
from vigil.plans import monitoring, scoring
from vigil.plans.common import production_log

SMALL = modeling.GBT_PARAMS | {"maxIter": 3, "maxDepth": 3}


@pytest.fixture(scope="module")
def bundle(spark, sf001):
    return model_jobs.trained_model(spark, sf001)


def test_scores_are_probabilities_and_classes_follow(spark, sf001, bundle):
    _, test = model_jobs.splits(spark, sf001)
    scored = modeling.score(bundle, test, keep=("id", "income")).collect()
    assert scored and all(0.0 <= r.probability <= 1.0 for r in scored)
    assert all(r.prediction == (1 if r.probability > 0.5 else 0) for r in scored)
    one = test.orderBy("id").limit(1)
    alone = modeling.score(bundle, one, keep=("id",)).first()
    together = {r.id: r.probability for r in scored}
    assert alone.probability == pytest.approx(together[alone.id], abs=1e-12)


def test_scoring_without_a_model_is_an_error(spark, sf001):
    _, test = model_jobs.splits(spark, sf001)
    with pytest.raises(RuntimeError):
        modeling.score(None, test)


def test_round_losses_and_importances(spark, sf001, bundle):
    _, test = model_jobs.splits(spark, sf001)
    losses = modeling.log_loss_by_round(bundle, test)
    assert [r for r, _ in losses] == list(range(1, 201))
    assert all(v > 0 for _, v in losses)
    assert losses[-1][1] < losses[0][1]
    ranked = model_jobs.feature_importance(spark, sf001).orderBy("rank").collect()
    shares = [r.importance for r in ranked]
    assert len(ranked) == 14 and shares == sorted(shares, reverse=True) and shares[-1] >= 0
    assert math.isclose(sum(shares), 1.0)
    assert {"education_num", "marital_status", "capital_gain", "relationship"} & {r.feature for r in ranked[:4]}


def test_training_registers_a_useful_model(spark, sf001, bundle):
    out = tempfile.mkdtemp(prefix="train-")
    found = model_jobs.run_train_income_model(spark, sf001, out).first()
    assert found.test_auc > 0.7 and found.test_accuracy > 0.7
    events = spark.read.parquet(out + "/stage_events").orderBy("event_id").collect()
    assert [(r.stage, r.version, r.run_id) for r in events] == [
        (stage, found.version, found.run_id) for stage in ("None", "Staging")]
    assert spark.read.parquet(out + "/runs").first().train_rows == found.train_rows
    assert spark.read.parquet(out + "/round_log_loss").count() == 200


def test_unseen_categories_code_as_minus_one(spark, sf001, bundle):
    # A made-up row whose categories never occur in training.
    row = spark.createDataFrame([(1, 40, "Nowhere", "Nothing", "x", "y", "z", "q", "w", "e")],
                                "id long, age int, workclass string, education string, marital_status string, "
                                "occupation string, relationship string, race string, sex string, "
                                "native_country string")
    scored = modeling.score(bundle, row).first()
    assert 0.0 <= scored.probability <= 1.0
    matrix = modeling.design_matrix(row, bundle.codes, keep=("id",)).select(F.col("workclass")).first()
    assert matrix.workclass == -1


def test_replaying_a_model_against_itself_changes_nothing(spark, sf001, bundle):
    log = production_log(spark, sf001)
    small = modeling.fit(model_jobs.splits(spark, sf001)[0], params=SMALL)
    for other in (bundle, small):
        found = {(r[0], r[1]): r for r in scoring.replay(log, bundle, other).collect()}
        assert len(found) == 4 and sum(r.predictions for r in found.values()) == log.count()
        assert math.isclose(sum(r.share for r in found.values()), 1.0)
        for (old, new), r in found.items():
            assert (r.mean_change is None) == (r.predictions == 0)
            if r.predictions and old != new:
                assert (r.mean_change > 0) == (new > old)
        if other is bundle:
            assert found[0, 1].predictions == found[1, 0].predictions == 0


def test_replaying_reads_each_row_once(spark, sf0001):
    model = modeling.fit(model_jobs.splits(spark, sf0001)[0], params=SMALL)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    log = production_log(spark, sf0001).select("id", "age", "education", "capital_gain").checkpoint()
    found = scoring.replay(log.mapInPandas(counted, log.schema), model, model).agg(F.sum("predictions")).first()
    assert found[0] == read.value == log.count()


@pytest.mark.parametrize("job", ["log_loss_by_round", "evaluate_by_group", "train_income_model"])
def test_new_models_and_their_evaluation_share_one_split(spark, sf0001, monkeypatch, job):
    made, splits = [], model_jobs.splits

    def counted(*args):
        made.append(args)
        return splits(*args)

    monkeypatch.setattr(model_jobs, "splits", counted)
    monkeypatch.setattr(model_jobs, "_saved_or_fitted", lambda _, path, rows: modeling.fit(rows(), params=SMALL))
    assert getattr(model_jobs, job)(spark, sf0001).count() and len(made) == 1


def test_retraining_follows_drift_only(spark, sf001, monkeypatch):
    fits = []

    def fit(rows):
        fits.append(rows)
        return modeling.fit(rows, params=SMALL)

    monkeypatch.setattr(model_jobs, "version_model", lambda *_: modeling.fit(
        model_jobs.splits(spark, sf001)[0], params=SMALL | {"maxIter": 1, "maxDepth": 1}))
    as_of = dt.datetime(2026, 6, 28, tzinfo=dt.timezone.utc)
    day = monitoring.drift_history(spark, sf001, as_of, as_of).checkpoint()
    for drifting in (True, False):
        checked = day.withColumn("drift_detected", F.lit(drifting))
        monkeypatch.setattr(model_jobs, "drift_windows", lambda *_: (None, checked))
        out = tempfile.mkdtemp(prefix="retrain-")
        found = model_jobs.run_retrain_on_drift(spark, sf001, out, as_of, fit=fit).first()
        assert (found.drift_score, found.production_version) == (day.first().drift_score, day.first().reference_version)
        assert found.retrained == drifting and len(fits) == 1
        if drifting:
            assert found.promoted == (found.improvement >= 0.005)
            events = [(r.stage, r.version) for r in spark.read.parquet(out + "/stage_events").orderBy("event_id").collect()]
            new = found.candidate_version
            promoted = [("Archived", int(found.production_version)), ("Production", new)] if found.promoted else []
            assert events == [("None", new), ("Staging", new), *promoted]
        else:
            assert found.candidate_auc is None and not found.promoted and not os.listdir(out)
