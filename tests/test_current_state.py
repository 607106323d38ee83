"""Gauges, bands, the prediction share test, the quality gate and request logging, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from vigil.operators import modeling
from vigil.plans import dashboards, monitoring, scoring, serving, training
from vigil.plans.modeling import splits
from vigil.sources.tables import read_table

AS_OF = dt.datetime(2026, 8, 31)


def test_gauges_show_the_newest_values(spark, sf0001):
    calls = [r for r in read_table(spark, sf0001, "api_calls").collect() if r.model_version is not None]
    found = dashboards.latest_gauges(spark, sf0001).collect()
    assert len(found) == 1
    assert found[0].model_version == max(calls, key=lambda r: (r.ts, r.call_id)).model_version
    assert found[0].shadow_divergence_rate == serving.shadow_divergence(spark, sf0001).first().divergence_rate
    assert found[0].drift_score == monitoring.daily_drift_check(spark, sf0001).first().drift_score


def band(value, yellow, red):
    return "red" if value >= red else "yellow" if value >= yellow else "green"


def test_bands_follow_the_history(spark, sf0001):
    running = sorted((r.ts, r.divergence_rate) for r in serving.shadow_divergence_running(spark, sf0001).collect())
    history = {r.as_of: r.drift_score for r in monitoring.drift_history(spark, sf0001).collect()}
    found = dashboards.severity_bands(spark, sf0001).collect()
    assert len(found) == len(history) == 85
    for r in found:
        before = [rate for ts, rate in running if ts < r.as_of]
        assert r.drift_score == history[r.as_of] and r.drift_band == band(r.drift_score, 0.10, 0.15)
        assert r.divergence_rate == pytest.approx(before[-1] if before else 0.0)
        assert r.divergence_band == band(r.divergence_rate, 0.10, 0.25)


def test_positive_share_of_two_weeks(spark, sf0001):
    rows = {r.id: r for r in read_table(spark, sf0001, "inference_log").collect()
            if not r.model_version.startswith("shadow-") and r.prediction is not None}
    week = dt.timedelta(days=7)
    old, new = ([r.prediction for r in rows.values() if start <= r.timestamp < start + week]
                for start in (AS_OF - 2 * week, AS_OF - week))
    pooled = (sum(old) + sum(new)) / (len(old) + len(new))
    z = (sum(old) / len(old) - sum(new) / len(new)) / math.sqrt(pooled * (1 - pooled) * (1 / len(old) + 1 / len(new)))
    found = monitoring.drift_z_test(spark, sf0001).first()
    assert (found.n_ref, found.n_cur) == (len(old), len(new))
    assert found.z == pytest.approx(z) and found.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert found.drifted == (found.p_value < 0.05)


def test_gate_fails_where_the_input_is_missing(spark):
    found = training.validation_gate(spark, tempfile.mkdtemp(prefix="empty-")).first()
    assert found.asDict() == {"passed": 0, "total": 21, "failed": ["input:missing"], "success": False}


def test_requests_are_logged_once_and_rejects_quarantined(spark, sf0001, monkeypatch):
    model = modeling.fit(splits(spark, sf0001)[0], params=modeling.GBT_PARAMS | {"maxIter": 2, "maxDepth": 2})
    monkeypatch.setattr(scoring, "version_model", lambda *_: model)
    out = tempfile.mkdtemp(prefix="logged-")
    verdicts = {r.request_id: r for r in serving.quarantine_requests(spark, sf0001).collect()}
    for _ in range(2):  # a rerun adds nothing
        logged = scoring.run_score_and_log_requests(spark, sf0001, out)
        assert sorted(r.request_id for r in logged.collect()) == sorted(i for i, r in verdicts.items() if r.accepted)
        rejected = spark.read.parquet(out + "/quarantine").collect()
        assert sorted(r.request_id for r in rejected) == sorted(i for i, r in verdicts.items() if not r.accepted)
        assert all(r.reasons for r in rejected)
        stored = spark.read.parquet(out + "/inference_log").collect()
        assert sorted(r.id for r in stored) == list(range(len(stored))) and len(stored) == logged.count()
