"""Streaming daily drift check over the inference log.

The stream keeps, in checkpointed state, the ids it has seen (replays count once)
and the count of every (day, column, value) of production traffic, plus rows per
day. Each micro-batch emits the counts it changed; ``foreachBatch`` merges them
into a table that holds each date whole, recomputes the 7-day windows those days belong
to from the current counts of the nearby dates only, and stores the new summaries, so a backfill arriving days late
corrects the windows it falls in. Detected windows raise one alert per window and
verdict.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import utc_date, utc_day_start
from vigil.operators import drift, logs
from vigil.plans.common import HISTORY_FIRST, HISTORY_LAST, WINDOW_DAYS
from vigil.plans.monitoring import COLUMNS, NUMERIC, ROWS, SUMMARY_COLUMNS, alert_rows, windows_from_daily
from vigil.sources import sinks
from vigil.sources.workspace import new_workspace
from vigil.streaming.io import latest, merge_dates, merged_dates, read_stream, read_versions, run_to_end, write_batch

COUNT_KEYS = ["day", "column", "value", "num"]


def daily_value_counts(log: DataFrame, summarize: bool = False) -> DataFrame:
    """Streaming counts per (day, column, value) of production rows, each id once.

    Row counts per day ride along as the pseudo-column ``__rows__``, so one stateful
    aggregation carries both.
    """
    rows = logs.production_rows(log).dropDuplicates(["id"]).withColumn("day", utc_day_start("timestamp"))
    rows = rows.withColumn(ROWS, F.lit("*"))
    return drift.value_counts(rows, (*COLUMNS, ROWS), NUMERIC, ["day"], summarize=summarize)


def run_stream_drift(spark: SparkSession, base_dir: str, out_dir: str, first: dt.datetime = HISTORY_FIRST,
                     last: dt.datetime = HISTORY_LAST, days: int = WINDOW_DAYS, max_files: int | None = None,
                     summarize: bool = False) -> DataFrame:
    """Run the streaming drift check to the end of its input; return the latest summary per window."""
    counts_path = os.path.join(out_dir, "daily_counts")
    summary_path = os.path.join(out_dir, "drift_summary")
    alerts_path = os.path.join(out_dir, "alerts")
    reports = os.path.join(out_dir, "drift_columns")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("d", utc_date("day")).checkpoint(eager=True)
        merge_dates(spark, batch, counts_path, batch_id, COUNT_KEYS)
        changed_days = batch.select("day").distinct()
        affected = changed_days.select(F.explode(F.sequence(
            F.col("day") + F.expr("INTERVAL 1 DAY"), F.col("day") + F.make_dt_interval(F.lit(days)),
            F.expr("INTERVAL 1 DAY"))).alias("as_of"))
        nearby = None
        if read_versions(spark, summary_path) is None:
            affected = None
        else:
            lo, hi = batch.agg(F.min("d"), F.max("d")).first()
            if lo is not None:
                nearby = F.col("d").between(lo - dt.timedelta(days=days), hi + dt.timedelta(days=days))
        current = merged_dates(spark, counts_path, nearby)
        daily = current.where(F.col("column") != ROWS)
        daily_rows = current.where(F.col("column") == ROWS).select("day", "n")
        table, summary = windows_from_daily(spark, base_dir, daily, daily_rows, first, last, days, only=affected,
                                            summarize=summarize, keep_table=True)
        summary = summary.checkpoint(eager=True)
        write_batch(summary, summary_path, batch_id)
        write_batch(table.join(summary.select("as_of"), "as_of", "left_semi"), reports, batch_id)
        sinks.append_alerts(spark, alert_rows(summary, reports), alerts_path)

    run_to_end(daily_value_counts(read_stream(spark, base_dir, "inference_log", max_files), summarize),
               os.path.join(out_dir, "ck"), on_batch)
    values = [c for c in SUMMARY_COLUMNS if c != "as_of"]
    return latest(spark, summary_path, ["as_of"], values).select(*SUMMARY_COLUMNS)


def stream_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 7-day drift check of every day kept up to date from the inference log stream."""
    return run_stream_drift(spark, base_dir, new_workspace(spark, "stream-drift"))


def approx_stream_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming daily drift check with numeric values kept as ~1% log-scale bins.

    State per window and column is bounded by the number of bins (exact below 100, then
    about 230 bins per decade), not by the distinct values of the column. Row counts,
    versions and categorical tests are exact; numeric scores move by the binning only.
    """
    return run_stream_drift(spark, base_dir, new_workspace(spark, "approx-stream-drift"), summarize=True)
