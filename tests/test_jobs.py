"""Job-level laws on the sf0.01 tables: splits, feature tables, snapshots, logs, checks and alerts."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.operators import requests
from vigil.plans import monitoring, serving, training
from vigil.plans.common import AS_OF
from vigil.sources.tables import read_table
from vigil.spec import CENSUS


def rows_of(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_featurize_splits_cover_the_cleaned_input(spark, sf001):
    out = training.run_featurize_census(spark, sf001, tempfile.mkdtemp(prefix="feat-"))
    cleaned = training.cleaned_census(spark, sf001)
    assert rows_of(out, CENSUS.raw_order) == rows_of(cleaned, CENSUS.raw_order)
    for split in ("train", "test"):
        ids = sorted(r.id for r in out.where(F.col("split") == split).select("id").collect())
        assert ids == list(range(len(ids)))
    again = training.run_featurize_census(spark, sf001, tempfile.mkdtemp(prefix="feat-"))
    assert rows_of(again, ["split", "id", *CENSUS.raw_order]) == rows_of(out, ["split", "id", *CENSUS.raw_order])


def test_append_continues_ids_and_overwrite_replaces(spark, sf001):
    folder = tempfile.mkdtemp(prefix="append-")
    out = training.run_append_training_features(spark, sf001, folder)
    ids = sorted(r.id for r in out.select("id").collect())
    assert ids == list(range(len(ids)))
    frame = out.limit(20)
    training.write_features(frame, folder, "features_test")
    training.write_features(frame, folder, "features_test")
    assert training.read_features(spark, folder, "features_test").count() == 20
    with pytest.raises(ValueError):
        training.write_features(frame, folder, "features_other")


def test_reference_snapshot_is_a_sub_multiset_of_train(spark, sf001):
    snap = training.build_reference_snapshot(spark, sf001)
    train = training.split_census(spark, sf001).where(F.col("split") == "train")
    n = train.count()
    assert snap.count() == min(5000, n)
    have = rows_of(train, CENSUS.raw_order)
    assert all(have[k] >= c for k, c in rows_of(snap, CENSUS.raw_order).items())
    assert {r.model_version for r in snap.select("model_version").distinct().collect()} == {"49"}


def test_compaction_keeps_each_id_once_and_is_idempotent(spark, sf001):
    folder = tempfile.mkdtemp(prefix="compact-")
    out = serving.run_compact_inference_log(spark, sf001, folder)
    log = read_table(spark, sf001, "inference_log")
    first = out.count()
    assert first == log.select("id").distinct().count() == out.select("id").distinct().count()
    again = serving.run_compact_inference_log(spark, sf001, folder)
    assert again.count() == first


def test_accepted_requests_are_clean_parsed_rows(spark, sf001):
    raw = read_table(spark, sf001, "prediction_requests")
    checked = requests.validate_requests(raw).where("_obj")
    parsed = requests.parse_requests(raw)
    ok = parsed.where((F.size("bad_fields") == 0) & F.col("age").isNotNull())
    for f in ("workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation", "relationship",
              "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country"):
        ok = ok.where(F.col(f).isNotNull())
    ok = ok.where(F.col("age").between(17, 90) & F.col("education_num").between(1, 16)
                  & F.col("hours_per_week").between(1, 99) & (F.col("fnlwgt") >= 0)
                  & (F.col("capital_gain") >= 0) & (F.col("capital_loss") >= 0))
    assert checked.where("accepted").count() == ok.count()


def test_daily_check_matches_history_and_alerts_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="daily-")
    first = monitoring.run_daily_drift_check(spark, sf001, folder, AS_OF).first()
    history = {r.as_of.replace(tzinfo=None): r for r in monitoring.drift_history(spark, sf001).collect()}
    same = history[AS_OF.replace(tzinfo=None)]
    assert (first.reference_version, first.drift_score, first.drift_detected) == \
        (same.reference_version, same.drift_score, same.drift_detected)
    monitoring.run_daily_drift_check(spark, sf001, folder, AS_OF)
    alerts = spark.read.parquet(f"{folder}/alerts")
    assert alerts.count() == (1 if first.drift_detected else 0)


def test_alert_payload_keys(spark, sf001):
    import json

    out = monitoring.run_drift_alerts(spark, sf001, tempfile.mkdtemp(prefix="alerts-"))
    for r in out.collect():
        payload = json.loads(r.payload)
        assert set(payload) == {"event_type", "drift_score", "detected_at", "report_path"}
        assert payload["drift_score"] == r.drift_score and payload["report_path"] == r.report_path


def test_drift_by_version_equals_a_direct_check(spark, sf001):
    from vigil.operators import drift, logs

    by_version = {r.model_version: r for r in monitoring.drift_by_version(spark, sf001).collect()}
    busiest = max(by_version.values(), key=lambda r: r.current_rows)
    log = logs.unique_ids(logs.production_rows(read_table(spark, sf001, "inference_log")))
    cur = log.where(F.col("model_version") == busiest.model_version)
    ref = read_table(spark, sf001, "reference_snapshot").where(F.col("model_version") == busiest.model_version)
    cols, num = CENSUS.monitored, CENSUS.monitored_numeric
    ct = drift.count_table(drift.value_counts(ref, cols, num), drift.value_counts(cur, cols, num))
    direct = drift.drift_summary(drift.drift_table(ct, cols, num)).first()
    assert (busiest.reference_rows, busiest.current_rows) == (ref.count(), cur.count())
    assert (busiest.total_columns, busiest.drifted_columns, busiest.drift_score, busiest.drift_detected) == \
        (direct.total_columns, direct.drifted_columns, direct.drift_score, direct.drift_detected)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from tests.compare import normalise
    from vigil.plans import dashboards

    jobs = (dashboards.daily_serving_summary, monitoring.drift_history, serving.compact_inference_log)
    in_utc = [normalise(job(spark, sf001).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = [normalise(job(spark, sf001).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
