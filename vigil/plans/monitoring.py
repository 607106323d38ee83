"""Drift monitoring jobs over the inference log and the training snapshots.

Current data C is the production traffic of a window (shadow copies out, replayed ids
once); reference data R is the training snapshot of the version in Production. All
checks share one grouped plan: value counts per group (a window's ``as_of`` or a
model version) feed ``drift.drift_table`` and ``drift.drift_summary``, so a backfill
of 85 days costs one pass over the log, not 85.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.time import utc_date, utc_day_start, utc_iso
from vigil.operators import drift, logs, registry
from vigil.plans.common import (AS_OF, HISTORY_FIRST, HISTORY_LAST, WINDOW_DAYS, log_rows,
                                production_log, production_snapshot, production_version,
                                recent_production)
from vigil.sources import sinks
from vigil.sources.tables import read_table
from vigil.sources.workspace import materialize, new_workspace
from vigil.spec import CENSUS, MODEL_NAME

COLUMNS = CENSUS.monitored
NUMERIC = CENSUS.monitored_numeric
CATEGORICAL = CENSUS.monitored_categorical
SUMMARY_COLUMNS = ["as_of", "reference_version", "reference_rows", "current_rows",
                   "total_columns", "drifted_columns", "drift_score", "drift_detected"]


def _columns(spark: SparkSession, names) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in names])).alias("column"))


def _window_count_table(spark: SparkSession, base_dir: str, as_of: dt.datetime,
                        days: int = WINDOW_DAYS) -> DataFrame:
    ref = drift.value_counts(production_snapshot(spark, base_dir, as_of), COLUMNS, NUMERIC)
    cur = drift.value_counts(recent_production(spark, base_dir, as_of, days), COLUMNS, NUMERIC)
    return materialize(drift.count_table(ref, cur))


def recent_inferences(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                      days: int = WINDOW_DAYS) -> DataFrame:
    """Production inference rows since as_of - days (inclusive), ids once, uncleaned."""
    return recent_production(spark, base_dir, as_of, days)


def drift_count_table(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Count of every distinct value of each monitored column in R and in C."""
    return _window_count_table(spark, base_dir, as_of).select("column", "value", "n_ref", "n_cur")


def select_drift_test(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The drift test each monitored column gets from its type, R's size and distinct count."""
    ct = _window_count_table(spark, base_dir, as_of)
    return drift.select_tests(ct, NUMERIC)


def _statistics(spark: SparkSession, base_dir: str, as_of: dt.datetime) -> DataFrame:
    return drift.column_statistics(_window_count_table(spark, base_dir, as_of), NUMERIC)


def drift_wasserstein(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Wasserstein-1 distance per numeric column, scaled by R's population deviation."""
    stats = _statistics(spark, base_dir, as_of)
    return (_columns(spark, NUMERIC).join(stats, "column", "left")
            .select("column", F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
                    F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur"),
                    F.col("wasserstein").alias("distance")))


def drift_jensen_shannon(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Jensen-Shannon distance of value shares per monitored column."""
    stats = _statistics(spark, base_dir, as_of)
    return _columns(spark, COLUMNS).join(stats.select("column", F.col("js").alias("distance")), "column", "left")


def drift_ks(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per numeric column."""
    stats = drift.scored_tests(_statistics(spark, base_dir, as_of))
    return _columns(spark, NUMERIC).join(stats, "column", "left").select(
        "column", F.col("ks_stat").alias("statistic"), F.col("ks_p").alias("p_value"),
        (F.col("ks_p") <= drift.P_VALUE_THRESHOLD).alias("drifted"))


def drift_chi_square(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Chi-square goodness of fit of current category counts to reference shares."""
    stats = drift.scored_tests(_statistics(spark, base_dir, as_of))
    usable = F.col("chi_stat").isNotNull()
    return _columns(spark, CATEGORICAL).join(stats, "column", "left").select(
        "column", F.when(usable, F.col("k")).alias("k"), F.col("chi_stat").alias("statistic"),
        F.col("chi_p").alias("p_value"), (F.col("chi_p") < drift.P_VALUE_THRESHOLD).alias("drifted"))


def drift_distributions(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Reference and current distributions per column: value counts, or ten equal-width bins."""
    return drift.distributions(_window_count_table(spark, base_dir, as_of), NUMERIC)


def drift_table(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per column: chosen test, score, threshold and verdict, Production reference vs last week."""
    return drift.drift_table(_window_count_table(spark, base_dir, as_of), COLUMNS, NUMERIC)


def drift_z_test(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Pooled z-test of the positive prediction share, last week against the week before."""
    log = logs.since(log_rows(spark, base_dir), as_of, 2 * WINDOW_DAYS, upper=True)
    rows = logs.unique_ids(logs.production_rows(log)).where(F.col("prediction").isNotNull())
    current = F.col("timestamp") >= F.lit(as_of - dt.timedelta(days=WINDOW_DAYS))
    agg = rows.agg(
        F.count_if(~current).alias("n_ref"), F.count_if(current).alias("n_cur"),
        F.count_if(~current & (F.col("prediction") == 1)).alias("x_ref"),
        F.count_if(current & (F.col("prediction") == 1)).alias("x_cur"))
    z = drift.two_proportion_z(F.col("x_ref").cast("double"), F.col("n_ref").cast("double"),
                               F.col("x_cur").cast("double"), F.col("n_cur").cast("double"))
    out = agg.select("n_ref", "n_cur",
                     F.try_divide(F.col("x_ref"), F.col("n_ref")).alias("ref_share"),
                     F.try_divide(F.col("x_cur"), F.col("n_cur")).alias("cur_share"),
                     F.when((F.col("n_ref") > 0) & (F.col("n_cur") > 0), z).alias("z"))
    pv = F.when(F.col("z").isNull(), F.lit(None).cast("double")).when(F.col("z") == 0, F.lit(1.0)) \
        .otherwise(drift.normal_two_sided_p(F.col("z")))
    return out.withColumn("p_value", pv).withColumn("drifted", F.col("p_value") < drift.P_VALUE_THRESHOLD)


def grouped_drift(ref_counts: DataFrame | None, cur_counts: DataFrame | None, groups: DataFrame,
                  group_cols: list[str], buckets: int = 64, keep_table: bool = False,
                  ct: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-column drift table and per-group summary for every group listed in ``groups``.

    ``groups`` carries the group keys plus reference_rows and current_rows (and any other
    descriptive columns, which are kept in the summary). The count table is materialised
    once because every test reads it; with ``keep_table`` the per-column table is too,
    for jobs that both write it and summarise it. A ready count table may be passed as ``ct``.
    """
    if ct is None:
        ct = materialize(drift.count_table(ref_counts, cur_counts, group_cols))
    table = drift.drift_table(ct, COLUMNS, NUMERIC, groups, group_cols, buckets=buckets)
    if keep_table:
        table = materialize(table)
    summary = groups.join(drift.drift_summary(table, group_cols), group_cols, "left")
    return table, summary


def _require_reference(summary: DataFrame) -> DataFrame:
    missing = F.raise_error(F.concat(F.lit("no reference snapshot for Production version "),
                                     F.coalesce(F.col("reference_version"), F.lit("none"))))
    return summary.withColumn(
        "reference_rows",
        F.when(F.col("reference_rows") == 0, missing).otherwise(F.col("reference_rows")).cast("long"))


ROWS = "__rows__"


def daily_counts(log: DataFrame, summarize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(value counts per day, row counts per day) of production rows, each id once.

    Rows per day ride along as the pseudo-column ``__rows__`` of the same aggregate, and
    the small daily table is materialised, so the log is read and deduplicated once.
    """
    cur = (logs.unique_ids(logs.production_rows(log)).withColumn("day", utc_day_start("timestamp"))
           .withColumn(ROWS, F.lit("*")))
    both = materialize(drift.value_counts(cur, (*COLUMNS, ROWS), NUMERIC, ["day"], summarize=summarize))
    return both.where(F.col("column") != ROWS), both.where(F.col("column") == ROWS).select("day", "n")


def windows_from_daily(spark: SparkSession, base_dir: str, daily: DataFrame, daily_rows: DataFrame,
                       first: dt.datetime = HISTORY_FIRST, last: dt.datetime = HISTORY_LAST,
                       days: int = WINDOW_DAYS, only: DataFrame | None = None,
                       buckets: int = 64, summarize: bool = False,
                       keep_table: bool = False) -> tuple[DataFrame, DataFrame]:
    """(per-column table, summary) of the daily check at every midnight in [first, last].

    Window d holds rows with timestamp in [d - days, d). ``daily`` (day, column, value,
    num, n) and ``daily_rows`` (day, n) are summed into each window they cover, and
    reference counts per snapshot version are joined to the days that version was in
    Production. ``only`` restricts the windows computed (a frame of ``as_of`` values);
    ``summarize`` bins numeric reference values as the daily counts were binned.
    """
    events = read_table(spark, base_dir, "stage_events")
    day_list = spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("as_of"))
    if only is not None:
        day_list = day_list.join(only.select("as_of").distinct(), "as_of", "left_semi")
    prod = registry.stage_by_day(events, MODEL_NAME, "Production", first, last)
    windows = day_list.join(prod, "as_of", "left").select(
        "as_of", F.col("version").cast("string").alias("reference_version"))

    snap = read_table(spark, base_dir, "reference_snapshot")
    ref_by_version = drift.value_counts(snap, COLUMNS, NUMERIC, ["model_version"], summarize=summarize)
    ref_rows = snap.groupBy("model_version").agg(F.count(F.lit(1)).alias("reference_rows"))
    version_of = windows.select("as_of", F.col("reference_version").alias("model_version"))
    ref_counts = ref_by_version.join(version_of, "model_version").drop("model_version")

    def spread(df: DataFrame) -> DataFrame:
        shifted = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_k"))
        shifted = shifted.withColumn("as_of", F.col("day") + F.make_dt_interval(F.col("_k")))
        return shifted.join(windows.select("as_of"), "as_of", "left_semi")

    cur_counts = (spread(daily).groupBy("as_of", "column", "value", "num")
                  .agg(F.sum("n").alias("n")))
    cur_rows = spread(daily_rows).groupBy("as_of").agg(F.sum("n").alias("current_rows"))
    groups = (windows.join(ref_rows, windows.reference_version == ref_rows.model_version, "left")
              .drop("model_version").join(cur_rows, "as_of", "left")
              .select("as_of", "reference_version",
                      F.coalesce("reference_rows", F.lit(0)).cast("long").alias("reference_rows"),
                      F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows")))
    table, summary = grouped_drift(ref_counts, cur_counts, groups, ["as_of"], buckets, keep_table)
    return table, _require_reference(summary).select(*SUMMARY_COLUMNS)


def drift_windows(spark: SparkSession, base_dir: str, first: dt.datetime = HISTORY_FIRST,
                  last: dt.datetime = HISTORY_LAST, days: int = WINDOW_DAYS,
                  buckets: int = 64, keep_table: bool = False) -> tuple[DataFrame, DataFrame]:
    """(per-column table, summary) of the daily check at every UTC midnight in [first, last].

    Current counts are taken per day once (one pass over the log) and summed into each
    window; late rows count in the window of their timestamp.
    """
    lo = first - dt.timedelta(days=days)
    log = log_rows(spark, base_dir).where(
        (F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(last)))
    daily, rows = daily_counts(log)
    return windows_from_daily(spark, base_dir, daily, rows, first, last, days, buckets=buckets,
                              keep_table=keep_table)


def drift_history(spark: SparkSession, base_dir: str, first: dt.datetime = HISTORY_FIRST,
                  last: dt.datetime = HISTORY_LAST) -> DataFrame:
    """The daily drift check backfilled for every midnight of the traffic span."""
    return drift_windows(spark, base_dir, first, last)[1]


def _with_rows(df: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Value counts of the monitored columns plus the row count as the pseudo-column ``__rows__``."""
    return drift.value_counts(df.withColumn(ROWS, F.lit("*")), (*COLUMNS, ROWS), NUMERIC, list(group_cols))


def _single_window(spark: SparkSession, base_dir: str, as_of: dt.datetime,
                   days: int, keep_table: bool = False) -> tuple[DataFrame, DataFrame]:
    """(per-column table, one-row summary) of the check at ``as_of``.

    One window needs no group key: the count table, the tests and the summary are
    global. Row counts ride in the count table, so each side is read once; the version
    and row counts are attached as scalar subqueries of small tables.
    """
    ref = production_snapshot(spark, base_dir, as_of)
    cur = recent_production(spark, base_dir, as_of, days)
    both = materialize(drift.count_table(_with_rows(ref), _with_rows(cur)))
    ct = both.where(F.col("column") != ROWS)
    sizes = both.where(F.col("column") == ROWS)
    table = drift.drift_table(ct, COLUMNS, NUMERIC)
    if keep_table:
        table = materialize(table)
    version = production_version(spark, base_dir, as_of).select(F.col("version").cast("string")).scalar()
    summary = drift.drift_summary(table).select(
        F.lit(as_of).alias("as_of"), version.alias("reference_version"),
        F.coalesce(sizes.agg(F.sum("n_ref")).scalar(), F.lit(0)).cast("long").alias("reference_rows"),
        F.coalesce(sizes.agg(F.sum("n_cur")).scalar(), F.lit(0)).cast("long").alias("current_rows"),
        "total_columns", "drifted_columns", "drift_score", "drift_detected")
    return table.withColumn("as_of", F.lit(as_of)), _require_reference(summary).select(*SUMMARY_COLUMNS)


def run_daily_drift_check(spark: SparkSession, base_dir: str, out_dir: str,
                          as_of: dt.datetime = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Run the daily check, write its reports and alert, and return the summary read back.

    The per-column report and the summary go under ``out_dir/drift_columns`` and
    ``out_dir/drift_summary`` partitioned by report_date, replacing only that day's
    partition; a detected drift appends one alert to ``out_dir/alerts`` unless that day
    already has it.
    """
    table, summary = _single_window(spark, base_dir, as_of, days, keep_table=True)
    sinks.write_daily(table, os.path.join(out_dir, "drift_columns"), "as_of")
    schema = sinks.write_daily(summary, os.path.join(out_dir, "drift_summary"), "as_of")
    written = sinks.read_daily(spark, os.path.join(out_dir, "drift_summary"), schema).where(
        F.col("as_of") == F.lit(as_of)).select(*SUMMARY_COLUMNS)
    sinks.append_alerts(spark, alert_rows(written, os.path.join(out_dir, "drift_columns")),
                        os.path.join(out_dir, "alerts"))
    return written


def daily_drift_check(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Daily check of the last 7 days against the Production snapshot, with reports and alert."""
    return run_daily_drift_check(spark, base_dir, new_workspace(spark, "daily-drift"), as_of)


def drift_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of each Production version's whole traffic against its own training snapshot.

    One count table grouped by version carries every version's value and row counts, so
    the log and the snapshots are each read once; a hot version is combined map-side.
    """
    g = ["model_version"]
    cur = production_log(spark, base_dir)
    snap = read_table(spark, base_dir, "reference_snapshot")
    both = materialize(drift.count_table(_with_rows(snap, g), _with_rows(cur, g), g))
    sizes = both.where((F.col("column") == ROWS) & (F.col("n_cur") > 0))
    groups = sizes.select("model_version", F.col("n_ref").cast("long").alias("reference_rows"),
                          F.col("n_cur").cast("long").alias("current_rows"))
    ct = both.where(F.col("column") != ROWS).join(groups.select(*g), g, "left_semi")
    _, summary = grouped_drift(None, None, groups, g, ct=ct)
    return summary.select("model_version", "reference_rows", "current_rows", "total_columns",
                          "drifted_columns", "drift_score", "drift_detected")


def alert_rows(summary: DataFrame, reports_dir: str) -> DataFrame:
    """One retraining alert per detected drift: time, score, report location and JSON payload."""
    detected = summary.where(F.col("drift_detected"))
    path = F.concat(F.lit(reports_dir.rstrip("/") + "/report_date="),
                    utc_date("as_of").cast("string"))
    iso = utc_iso("as_of")
    out = detected.select(F.col("as_of").alias("detected_at"),
                          F.lit("drift-detected").alias("event_type"), "drift_score",
                          path.alias("report_path"), iso.alias("_iso"))
    payload = F.to_json(F.struct("event_type", "drift_score", F.col("_iso").alias("detected_at"),
                                 "report_path"))
    return out.select("detected_at", "event_type", "drift_score", "report_path",
                      payload.alias("payload"))


def run_drift_alerts(spark: SparkSession, base_dir: str, out_dir: str,
                     first: dt.datetime = HISTORY_FIRST, last: dt.datetime = HISTORY_LAST) -> DataFrame:
    """Backfill daily reports, append one alert per detected day, and return the new alerts."""
    table, summary = drift_windows(spark, base_dir, first, last, keep_table=True)
    reports = os.path.join(out_dir, "drift_columns")
    sinks.write_daily(table, reports, "as_of")
    schema = sinks.write_daily(summary, os.path.join(out_dir, "drift_summary"), "as_of")
    written = sinks.read_daily(spark, os.path.join(out_dir, "drift_summary"), schema).select(*SUMMARY_COLUMNS)
    alerts_dir = os.path.join(out_dir, "alerts")
    sinks.append_alerts(spark, alert_rows(written, reports), alerts_dir)
    return sinks.read_alerts(spark, alerts_dir).where(
        (F.col("detected_at") >= F.lit(first)) & (F.col("detected_at") <= F.lit(last)))


def drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retraining alerts for every day of the backfill whose drift check detected drift."""
    return run_drift_alerts(spark, base_dir, new_workspace(spark, "drift-alerts"))


def run_drift_incidents(spark: SparkSession, base_dir: str, out_dir: str,
                        first: dt.datetime = HISTORY_FIRST, last: dt.datetime = HISTORY_LAST) -> DataFrame:
    """Runs of drifting days with the columns that drifted; each alerts once, on its first day."""
    table, summary = drift_windows(spark, base_dir, first, last, keep_table=True)
    columns = table.where("drifted").groupBy("as_of").agg(F.collect_set("column").alias("_columns"))
    # One row per day checked, so ordering them in one window is cheap.
    day = F.unix_date(utc_date("as_of"))
    drifting = materialize(summary.where("drift_detected").join(columns, "as_of", "left")
                           .withColumn("_run", day - F.row_number().over(Window.orderBy("as_of"))))
    earliest_peak = F.min_by("as_of", F.struct(-F.col("drift_score"), "as_of"))
    incidents = drifting.groupBy("_run").agg(
        F.min("as_of").alias("started_at"), F.max("as_of").alias("ended_at"), F.count("*").cast("int").alias("days"),
        F.max("drift_score").alias("peak_score"), earliest_peak.alias("peak_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_columns")))).alias("drifted_columns")).drop("_run")
    starts = drifting.join(incidents.select(F.col("started_at").alias("as_of")), "as_of", "left_semi")
    sinks.append_alerts(spark, alert_rows(starts, os.path.join(out_dir, "drift_columns")),
                        os.path.join(out_dir, "alerts"))
    return incidents.withColumn("is_open", F.col("ended_at") == F.lit(last))


def drift_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive drifting days merged into incidents, with one retraining alert each."""
    return run_drift_incidents(spark, base_dir, new_workspace(spark, "drift-incidents"))
