"""Dashboard queries over HTTP telemetry, the inference log and the drift history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import utc_day_start
from vigil.operators import shadow, telemetry
from vigil.operators.running import running_totals
from vigil.plans.common import AS_OF, log_rows
from vigil.plans.monitoring import _single_window, drift_history
from vigil.sources.tables import read_table


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_calls")


def request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per endpoint and status code, plus the grand total."""
    return telemetry.request_counts(_calls(spark, base_dir))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint, cumulative latency bucket counts with latency sum and count."""
    return telemetry.latency_histogram(_calls(spark, base_dir))


def request_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per second per endpoint and status over sliding one-minute windows."""
    return telemetry.request_rate(_calls(spark, base_dir))


def latency_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket-interpolated 95th-percentile latency per endpoint and sliding window."""
    return telemetry.latency_p95(_calls(spark, base_dir))


def daily_serving_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and endpoint: volume, rejections, errors, latency and positive share."""
    return telemetry.daily_summary(_calls(spark, base_dir))


def latest_gauges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current serving gauges: model version in use, shadow divergence rate, drift score."""
    calls = _calls(spark, base_dir).where(F.col("model_version").isNotNull())
    version = calls.agg(F.max_by("model_version", F.struct("ts", "call_id")).alias("model_version"))
    rate = shadow.divergence(shadow.shadow_pairs(log_rows(spark, base_dir))).select("divergence_rate")
    _, summary = _single_window(spark, base_dir, AS_OF, 7)
    return version.select(
        "model_version", rate.scalar().alias("shadow_divergence_rate"),
        summary.select("drift_score").scalar().alias("drift_score"))


def severity_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily green/yellow/red bands for the drift score and the shadow divergence rate.

    The divergence as of midnight d is the cumulative value over pairs before d. Pairs are
    counted per day once; the day counts, laid on a dense calendar, get running totals,
    and day d - 1's totals answer midnight d by an equi-join.
    """
    history = drift_history(spark, base_dir).select("as_of", "drift_score")
    pairs = shadow.shadow_pairs(log_rows(spark, base_dir)).withColumn("day", utc_day_start("ts"))
    daily = pairs.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prod_pred") != F.col("shadow_pred")).alias("d"))
    span = daily.agg(F.min("day").alias("lo")).select(
        "lo", history.agg(F.max("as_of")).scalar().alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    dense = calendar.join(daily, "day", "left").select(
        "day", F.unix_micros("day").alias("_t"),
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("d", F.lit(0)).alias("d"))
    cum = running_totals(dense, [], "_t", {"n_cum": F.col("n"), "d_cum": F.col("d")})
    asof = cum.select((F.col("day") + F.expr("INTERVAL 1 DAY")).alias("as_of"),
                      F.try_divide(F.col("d_cum").cast("double"), F.col("n_cum")).alias("divergence_rate"))
    rate = F.coalesce("divergence_rate", F.lit(0.0))
    return history.join(asof, "as_of", "left").select(
        "as_of", "drift_score", telemetry.severity(F.col("drift_score"), 0.10, 0.15).alias("drift_band"),
        rate.alias("divergence_rate"), telemetry.severity(rate, 0.10, 0.25).alias("divergence_band"))
