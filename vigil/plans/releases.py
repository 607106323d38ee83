"""What each promotion of the serving model changed: traffic, predictions, latency and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.time import utc_date
from vigil.operators import logs, registry
from vigil.sources.tables import read_table
from vigil.spec import MODEL_NAME

SCORING_ENDPOINTS = ("/predict", "/shadow")


def promotions(events: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """Each promotion to Production with the span it was live and the version before it."""
    order = Window.orderBy("event_time", "event_id")  # a few rows: one per promotion of one model
    return (registry.unique_events(events)
            .where((F.col("model_name") == model_name) & (F.col("stage") == "Production"))
            .select("event_id", "version", F.lag("version").over(order).alias("previous_version"),
                    F.col("event_time").alias("live_from"), F.lead("event_time").over(order).alias("live_until")))


def _while_live(rows: DataFrame, time: str, live: DataFrame) -> DataFrame:
    """``rows`` with the ``event_id`` of the promotion live at their time; earlier rows drop out.

    Promotions are listed once for each day they were live, so rows meet only those of their day.
    """
    last = rows.agg(F.max(utc_date(time))).scalar()
    first = utc_date("live_from")
    until = F.coalesce(utc_date("live_until"), F.greatest(first, last))
    days = live.select("event_id", "live_from", "live_until", F.explode(F.sequence(first, until)).alias("_day"))
    inside = (F.col(time) >= F.col("live_from")) & (F.col("live_until").isNull() | (F.col(time) < F.col("live_until")))
    return rows.withColumn("_day", utc_date(time)).join(days, "_day").where(inside)


def release_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per promotion: traffic while it was live and the change from the one before."""
    live = promotions(read_table(spark, base_dir, "stage_events"))
    log = read_table(spark, base_dir, "inference_log").select("id", "timestamp", "model_version", "prediction")
    served = _while_live(logs.production_rows(logs.unique_ids(log)), "timestamp", live).groupBy("event_id").agg(
        F.count("*").alias("predictions"), F.avg((F.col("prediction") == 1).cast("double")).alias("positive_share"))
    calls = read_table(spark, base_dir, "api_calls").where(F.col("endpoint").isin(*SCORING_ENDPOINTS))
    error = F.coalesce(F.col("status_code").between(500, 599), F.lit(False)).cast("double")
    answered = _while_live(calls.select("ts", "status_code", "latency_s"), "ts", live).groupBy("event_id").agg(
        F.count("*").alias("calls"), F.avg("latency_s").alias("mean_latency"), F.avg(error).alias("server_error_share"))
    order = Window.orderBy("live_from", "event_id")
    return live.join(served, "event_id", "left").join(answered, "event_id", "left").select(
        "event_id", "version", "previous_version", "live_from", "live_until",
        F.coalesce("predictions", F.lit(0)).cast("long").alias("predictions"), "positive_share",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"), "mean_latency", "server_error_share",
        *[(F.col(c) - F.lag(c).over(order)).alias(f"{c}_change") for c in ("positive_share", "mean_latency")])
