"""Shared parameters and readers for the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import logs, registry
from vigil.sources.tables import read_table
from vigil.spec import CENSUS, MODEL_NAME

UTC = dt.timezone.utc
# Default cut-off of the monitoring jobs: the end of the served traffic.
AS_OF = dt.datetime(2026, 8, 31, tzinfo=UTC)
# First and last UTC midnight of the daily drift backfill.
HISTORY_FIRST = dt.datetime(2026, 6, 8, tzinfo=UTC)
HISTORY_LAST = dt.datetime(2026, 8, 31, tzinfo=UTC)
WINDOW_DAYS = 7


def log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "inference_log")


def production_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production rows of the inference log, each logged id once."""
    return logs.unique_ids(logs.production_rows(log_rows(spark, base_dir)))


def recent_production(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                      days: int = WINDOW_DAYS) -> DataFrame:
    """Production rows with timestamp >= as_of - days, each id once, monitored columns."""
    log = logs.since(log_rows(spark, base_dir), as_of, days)
    return logs.unique_ids(logs.production_rows(log)).select("id", *CENSUS.monitored)


def production_version(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                       model_name: str = MODEL_NAME) -> DataFrame:
    """Zero or one row: the version (int) of ``model_name`` in Production at ``as_of``."""
    events = read_table(spark, base_dir, "stage_events")
    current = registry.current_stages(events, as_of)
    return registry.version_in_stage(current, model_name, "Production").select("version")


def production_snapshot(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Reference snapshot rows of the version in Production at ``as_of``."""
    snap = read_table(spark, base_dir, "reference_snapshot")
    version = production_version(spark, base_dir, as_of).select(
        F.col("version").cast("string").alias("model_version"))
    return snap.join(version, "model_version", "left_semi")
