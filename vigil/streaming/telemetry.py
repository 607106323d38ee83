"""Streaming request metrics: sliding-window counts, rates and bucketed latency p95.

Windows are one minute sliding every 15 seconds; a 30-minute watermark keeps calls
that arrive out of order within that bound and lets Spark drop the state of windows
that can no longer change. Each micro-batch emits the windows it updated (update
mode) into a versioned table, so the current answer is the latest row per window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import telemetry
from vigil.spec import LATENCY_BOUNDS
from vigil.sources.workspace import new_workspace
from vigil.streaming.io import latest, read_stream, run_to_end, write_batch

LATENESS = "30 minutes"
RATE_KEYS = ["window_start", "endpoint", "status_code"]
P95_KEYS = ["window_start", "endpoint"]


def request_windows(calls: DataFrame) -> DataFrame:
    """Streaming counts per sliding window, endpoint and status."""
    return (calls.withWatermark("ts", LATENESS)
            .groupBy(telemetry.sliding_window().alias("w"), "endpoint", "status_code")
            .agg(F.count(F.lit(1)).alias("requests")))


def latency_windows(calls: DataFrame) -> DataFrame:
    """Streaming cumulative latency bucket counts per sliding window and endpoint."""
    return (calls.withWatermark("ts", LATENESS)
            .groupBy(telemetry.sliding_window().alias("w"), "endpoint")
            .agg(*telemetry.bucket_counts(F.col("latency_s")), F.count(F.lit(1)).alias("requests")))


def run_request_metrics(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the request-rate stream to the end of its input; return the latest row per window."""
    sink = os.path.join(out_dir, "request_rate")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "endpoint", "status_code", "requests")
        write_batch(rows, sink, batch_id)

    run_to_end(request_windows(read_stream(spark, base_dir, "api_calls")), os.path.join(out_dir, "ck-rate"), on_batch)
    cur = latest(spark, sink, RATE_KEYS, ["window_end", "requests"])
    return cur.select("window_start", "window_end", "endpoint", "status_code", "requests",
                      (F.col("requests") / 60.0).alias("rate"))


def stream_request_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and rates per sliding window, endpoint and status, kept by a stream."""
    return run_request_metrics(spark, base_dir, new_workspace(spark, "stream-metrics"))


def run_latency_p95(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the latency stream to the end of its input; return p95 per window and endpoint."""
    sink = os.path.join(out_dir, "latency_buckets")
    counts = [f"_le{i}" for i in range(len(LATENCY_BOUNDS))]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "endpoint", *counts, "requests")
        write_batch(rows, sink, batch_id)

    run_to_end(latency_windows(read_stream(spark, base_dir, "api_calls")), os.path.join(out_dir, "ck-p95"), on_batch)
    cur = latest(spark, sink, P95_KEYS, ["window_end", *counts, "requests"])
    p95 = telemetry.bucket_quantile([F.col(c) for c in counts], F.col("requests"))
    return cur.select("window_start", "window_end", "endpoint", "requests", p95.alias("p95"))


def stream_latency_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucketed 95th-percentile latency per sliding window and endpoint, kept by a stream."""
    return run_latency_p95(spark, base_dir, new_workspace(spark, "stream-p95"))
