"""Joint drift: what single columns hide, and the traffic's quiet and shifted weeks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np

from tests.conftest import data_root
from vigil.plans import joint_drift

UTC = dt.timezone.utc


def test_quiet_and_shifted_weeks_of_traffic(spark):
    rows = {r.as_of: r for r in joint_drift.joint_drift_check(spark, os.path.join(data_root(), "sf0.1")).collect()}
    assert len(rows) == 13
    auc = {day: rows[dt.datetime(2026, *day)].auc for day in ((6, 8), (7, 27), (8, 31))}
    assert min(r.reference_rows for r in rows.values()) >= 4000
    assert auc[7, 27] > 0.6 and 0.45 < auc[6, 8] < 0.55 and 0.45 < auc[8, 31] < 0.55
