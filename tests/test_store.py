"""The feature store: fresh tables read as empty; logged batches get versions, times and ids."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vigil.operators import logs
from vigil.sources.store import init_feature_tables, log_inferences


def test_fresh_store_reads_empty(spark):
    root = tempfile.mkdtemp(prefix="store-")
    listing = {r.table: r.rows for r in init_feature_tables(spark, root, "default").collect()}
    assert listing == {"features_train": 0, "features_test": 0, "inference_log": 0}
    window = logs.since(spark.table("default.inference_log"), dt.datetime(2026, 8, 31, tzinfo=dt.timezone.utc), 7)
    assert window.count() == 0
    for name in listing:
        spark.sql(f"DROP TABLE default.{name}")


def test_logged_batch_gets_version_time_and_ids(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/inference_log"
    rows = spark.range(10).select(F.lit(30).alias("age"), F.lit("Private").alias("workclass"),
                                  (F.col("id") % 2).cast("int").alias("prediction"),
                                  F.lit(0.42).alias("prediction_proba"), F.col("id").cast("string").alias("request_id"))
    log_inferences(rows, "7", path)
    log_inferences(rows.limit(3), "8", path)
    stored = spark.read.parquet(path)
    assert stored.count() == 13
    assert sorted(r.id for r in stored.select("id").collect()) == list(range(13))
    assert {r.model_version for r in stored.select("model_version").distinct().collect()} == {"7", "8"}
    assert stored.where(F.col("timestamp").isNull()).count() == 0
