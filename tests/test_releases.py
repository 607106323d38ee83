"""Jobs around releases: the paired AUC test, metrics by group, incidents, the store, shadow scoring."""

from __future__ import annotations

import math
import tempfile

import pytest

from vigil.operators import modeling
from vigil.plans import monitoring, scoring, training
from vigil.plans.modeling import splits


def area(rows):
    """ROC area of (label, score) rows by comparing every pair."""
    pos, neg = ([s for y, s in rows if y == c] for c in (1, 0))
    wins = [(p > n) + (p == n) / 2 for p in pos for n in neg]
    return sum(wins) / len(wins) if wins else None


def test_incidents_cover_the_drifting_days_and_alert_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="incidents-")
    found = monitoring.run_drift_incidents(spark, sf001, out).orderBy("started_at").collect()
    days = {r.as_of: r for r in monitoring.drift_history(spark, sf001).where("drift_detected").collect()}
    assert found and sum(r.days for r in found) == len(days)
    for before, after in zip(found, found[1:]):
        assert (after.started_at - before.ended_at).days >= 2
    for r in found:
        assert (r.ended_at - r.started_at).days + 1 == r.days
        assert r.peak_score == days[r.peak_at].drift_score and r.drifted_columns == sorted(set(r.drifted_columns))
    assert monitoring.sinks.read_alerts(spark, out + "/alerts").count() == len(found)


def test_store_keeps_its_rows_on_a_second_run(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    once = training.run_init_feature_store(spark, sf0001, root).collect()
    assert len(once) == 50 and all(r.rows > 0 for r in once)
    assert training.run_init_feature_store(spark, sf0001, root).collect() == once


def test_shadow_model_is_logged_and_never_blocks_production(spark, sf0001):
    train, _ = splits(spark, sf0001)
    small = modeling.GBT_PARAMS | {"maxIter": 1, "maxDepth": 2}
    production, shadow = (modeling.fit(train, params=small | {"maxDepth": d}) for d in (1, 4))
    out = tempfile.mkdtemp(prefix="shadow-")
    both = scoring.run_shadow_score_requests(spark, sf0001, out, production, shadow)
    roles = {r.role: r["count"] for r in both.groupBy("role").count().collect()}
    assert roles["production"] == roles["shadow"] > 0
    scoring.run_shadow_score_requests(spark, sf0001, out, production, shadow)
    log = spark.read.parquet(out + "/inference_log")
    assert log.count() == log.select("id").distinct().count() == 2 * roles["production"]
    assert spark.read.parquet(out + "/shadow_divergence").first().total_requests == roles["production"]

    broken = modeling.ModelBundle(None, shadow.codes)
    out = tempfile.mkdtemp(prefix="shadow-")
    alone = scoring.run_shadow_score_requests(spark, sf0001, out, production, broken)
    assert [r.role for r in alone.select("role").distinct().collect()] == ["production"]
    assert spark.read.parquet(out + "/inference_log").count() == roles["production"]
