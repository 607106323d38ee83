"""Streams equal their batch jobs across several files, micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.compare import normalise
from vigil.plans import dashboards, monitoring
from vigil.sources.tables import read_table
from vigil.streaming import monitoring as stream_monitoring
from vigil.streaming import telemetry


def restart_run(runner, spark, sf001):
    """Stream half of the log and telemetry, then append the rest as new files and resume."""
    root = tempfile.mkdtemp(prefix="vigil-stream-")
    live, out = os.path.join(root, "tables"), os.path.join(root, "out")
    for name in ("stage_events", "reference_snapshot"):
        read_table(spark, sf001, name).write.parquet(os.path.join(live, f"{name}.parquet"))
    halves = {}
    for name, order in (("inference_log", "id"), ("api_calls", "call_id")):
        df = read_table(spark, sf001, name)
        cut = df.approxQuantile(order, [0.5], 0.0)[0]
        halves[name] = (df.where(F.col(order) <= cut), df.where(F.col(order) > cut), order)
    for name, (head, _, order) in halves.items():
        write_in_order(head, order, os.path.join(live, f"{name}.parquet"))
    runner(spark, live, out)
    for name, (_, tail, order) in halves.items():
        write_in_order(tail, order, os.path.join(live, f"{name}.parquet"))
    return runner(spark, live, out)


def write_in_order(df, order, path, chunks=3):
    """Append ``df`` as ``chunks`` files written one after another, in ``order``, as a log grows."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def test_request_metrics_equal_batch(spark, sf001):
    got = restart_run(telemetry.run_request_metrics, spark, sf001)
    assert normalise(got.collect()) == normalise(dashboards.request_rate(spark, sf001).collect())


def test_latency_p95_equal_batch(spark, sf001):
    got = restart_run(telemetry.run_latency_p95, spark, sf001)
    assert normalise(got.collect()) == normalise(dashboards.latency_p95(spark, sf001).collect())


def test_stream_drift_equal_history(spark, sf001):
    got = restart_run(stream_monitoring.run_stream_drift, spark, sf001)
    assert normalise(got.collect()) == normalise(monitoring.drift_history(spark, sf001).collect())


def test_scoring_stream_equals_batch_in_any_order(spark, sf0001, monkeypatch):
    """Late files bring both new requests and earlier deliveries of requests logged weeks before."""
    from vigil.operators import modeling
    from vigil.plans import scoring
    from vigil.plans.modeling import splits
    from vigil.streaming import scoring as stream_scoring

    model = modeling.fit(splits(spark, sf0001)[0], params=modeling.GBT_PARAMS | {"maxIter": 3, "maxDepth": 3})
    monkeypatch.setattr(scoring, "version_model", lambda *_: model)
    root = tempfile.mkdtemp(prefix="vigil-score-")
    live, out = os.path.join(root, "tables"), os.path.join(root, "out")
    read_table(spark, sf0001, "stage_events").write.parquet(os.path.join(live, "stage_events.parquet"))
    sent = read_table(spark, sf0001, "prediction_requests")
    t = F.unix_micros("received_at")
    cut = sent.select(t.alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    again = F.pmod(F.xxhash64("request_id"), F.lit(10))
    earlier = sent.where((t > cut) & (again == 0)).withColumn("received_at", F.expr("received_at - interval 40 days"))
    path = os.path.join(live, "prediction_requests.parquet")
    sent.where(t > cut).coalesce(1).write.parquet(path)
    first = stream_scoring.run_stream_score_and_log(spark, live, out).count()
    time.sleep(0.05)
    sent.where((t <= cut) | (again == 1)).unionByName(earlier).coalesce(1).write.mode("append").parquet(path)
    streamed = stream_scoring.run_stream_score_and_log(spark, live, out)
    batch = scoring.score_and_log(spark, live)
    assert earlier.count() and 0 < first < streamed.count()
    assert normalise(streamed.collect()) == normalise(batch.select(*streamed.columns).collect())
    logged = spark.read.parquet(out + "/inference_log")  # plain repeats weren't logged again
    assert logged.count() == streamed.count() + logged.groupBy("request_id").count().where("count > 1").count()
