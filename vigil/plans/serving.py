"""Serving-side jobs: requests, responses, shadow comparisons and the inference log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import utc_date
from vigil.operators import features, logs, requests, shadow
from vigil.plans.common import AS_OF, log_rows, production_snapshot
from vigil.sources.tables import read_table, table_path
from vigil.sources.workspace import new_workspace
from vigil.spec import CENSUS


def parse_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed feature rows from raw JSON bodies, serving defaults filled in."""
    return requests.parse_requests(read_table(spark, base_dir, "prediction_requests"))


def quarantine_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted or rejected, with every reason, for each raw request row."""
    return requests.quarantine_requests(read_table(spark, base_dir, "prediction_requests"))


def format_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving responses rebuilt from logged production scores."""
    log = logs.unique_ids(logs.production_rows(log_rows(spark, base_dir)))
    p = F.col("prediction_proba").cast("double")
    pred = (p > 0.5).cast("int")
    return log.where(F.col("prediction_proba").isNotNull()).select(
        "id", pred.alias("prediction"), F.round(p, 4).alias("prediction_proba"), "model_version",
        F.when(pred == 1, ">50K").otherwise("<=50K").alias("income_label"))


def conform_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged rows projected onto the model's 14 features in model order, cleaned."""
    return features.conform(logs.unique_ids(log_rows(spark, base_dir)), keep=["id"])


def fit_category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category codes fitted on the cleaned census rows."""
    from vigil.plans.training import cleaned_census

    return features.fit_category_codes(cleaned_census(spark, base_dir), CENSUS.categorical)


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged rows encoded with codes fitted once on the Production training snapshot."""
    codes = features.fit_category_codes(production_snapshot(spark, base_dir, AS_OF), CENSUS.categorical)
    rows = conform_features(spark, base_dir)
    return features.encode_categories(rows, codes, CENSUS.categorical)


def run_compact_inference_log(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the log once per id, partitioned by event date, to a new path; return it read back.

    Only the dates being written are replaced (dynamic partition overwrite), and the
    source is never the destination.
    """
    src = log_rows(spark, base_dir)
    out = os.path.join(out_dir, "inference_log")
    if out.rstrip("/") == table_path(base_dir, "inference_log").rstrip("/"):
        raise ValueError("refusing to overwrite the log being read")
    compacted = logs.unique_ids(src).withColumn("event_date", utc_date("timestamp"))
    (compacted.hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out))
    back = spark.read.schema(compacted.schema).parquet(out)
    return back.select("id", "timestamp", "event_date", *[c for c in src.columns if c not in ("id", "timestamp")])


def compact_inference_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inference log with replayed writes removed, partitioned by event date."""
    return run_compact_inference_log(spark, base_dir, new_workspace(spark, "compact-log"))


def shadow_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of compared requests where the shadow class differs from Production's."""
    return shadow.divergence(shadow.shadow_pairs(log_rows(spark, base_dir)))


def shadow_divergence_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative shadow divergence as of each compared request, in time order."""
    return shadow.running_divergence(shadow.shadow_pairs(log_rows(spark, base_dir)))


def divergence_by_version_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shadow divergence per (production version, shadow version)."""
    return shadow.divergence(shadow.shadow_pairs(log_rows(spark, base_dir)),
                             ["production_version", "shadow_version"])


def prediction_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production predictions per class; shadow rows, null predictions and replays out.

    Counting distinct ids per class lets Spark dedupe on (class, id) before it
    counts, so the two class keys never concentrate rows on two tasks.
    """
    rows = logs.production_rows(log_rows(spark, base_dir)).where(F.col("prediction").isNotNull())
    return rows.groupBy("prediction").agg(F.count_distinct("id").alias("predictions"))


def inference_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows and distinct logged ids per model version, plus a total row."""
    per_id = log_rows(spark, base_dir).groupBy("model_version", "id").agg(F.count(F.lit(1)).alias("copies"))
    per_version = per_id.groupBy("model_version").agg(
        F.sum("copies").alias("stored_rows"), F.count(F.lit(1)).alias("logged_rows"))
    total = per_version.agg(F.coalesce(F.sum("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
                            F.coalesce(F.sum("logged_rows"), F.lit(0)).cast("long").alias("logged_rows"))
    return per_version.select("model_version", F.col("stored_rows").cast("long"),
                              F.col("logged_rows").cast("long")).unionByName(
        total.select(F.lit(None).cast("string").alias("model_version"), "stored_rows", "logged_rows"))
