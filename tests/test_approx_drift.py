"""Binned numeric summaries keep every drift score within the stated error of the exact one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vigil.plans import monitoring
from vigil.plans.common import HISTORY_FIRST, HISTORY_LAST, WINDOW_DAYS, log_rows


def test_binned_scores_within_error(spark, sf001):
    log = log_rows(spark, sf001).where(
        (F.col("timestamp") >= F.lit(HISTORY_FIRST - dt.timedelta(days=WINDOW_DAYS)))
        & (F.col("timestamp") < F.lit(HISTORY_LAST)))
    daily, rows = monitoring.daily_counts(log, summarize=True)
    approx, approx_summary = monitoring.windows_from_daily(spark, sf001, daily, rows, summarize=True)
    exact, exact_summary = monitoring.drift_windows(spark, sf001)
    a = {(r.as_of, r.column): r for r in approx.collect()}
    e = {(r.as_of, r.column): r for r in exact.collect()}
    assert a.keys() == e.keys()
    for key, ex in e.items():
        ap = a[key]
        assert ap.test == ex.test
        if ex.score is None:
            assert ap.score is None
            continue
        tol = max(0.02 * abs(ex.score), 0.005)
        assert abs(ap.score - ex.score) <= tol, (key, ap.score, ex.score)
        if abs(ex.score - ex.threshold) > tol:
            assert ap.drifted == ex.drifted, key
    sa = {r.as_of: r for r in approx_summary.collect()}
    for r in exact_summary.collect():
        assert (sa[r.as_of].reference_rows, sa[r.as_of].current_rows, sa[r.as_of].reference_version) == \
            (r.reference_rows, r.current_rows, r.reference_version)
