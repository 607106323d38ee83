"""Drift tests against a brute-force Python computation and the reference scenarios."""

from __future__ import annotations

import math
import random

import pytest

from vigil.functions.stats import chi2_sf, kolmogorov_sf
from vigil.operators import drift
from vigil.spec import CENSUS

COLS = CENSUS.monitored
NUM = CENSUS.monitored_numeric
SCHEMA = ("age int, workclass string, education string, education_num int, marital_status string, "
          "occupation string, relationship string, race string, sex string, capital_gain int, "
          "capital_loss int, hours_per_week int, native_country string")
BASE = (30, "Private", "Bachelors", 13, "Never-married", "Exec-managerial", "Not-in-family", "White", "Male",
        0, 0, 40, "United-States")


def shifted(rnd):
    return (rnd.randint(60, 89), "Self-emp-inc", "Doctorate", 16, "Divorced", "Farming-fishing", "Wife", "Black",
            "Female", 99999, 4000, 1, "Mexico")


def summary(spark, ref_rows, cur_rows):
    ref = spark.createDataFrame(ref_rows, SCHEMA)
    cur = spark.createDataFrame(cur_rows, SCHEMA)
    ct = drift.count_table(drift.value_counts(ref, COLS, NUM), drift.value_counts(cur, COLS, NUM))
    table = drift.drift_table(ct, COLS, NUM)
    return table, drift.drift_summary(table).first()


def test_shifted_traffic_drifts_on_every_column(spark):
    rnd = random.Random(1)
    _, s = summary(spark, [BASE] * 300, [shifted(rnd) for _ in range(300)])
    assert (s.total_columns, s.drifted_columns, s.drift_score, s.drift_detected) == (13, 13, 1.0, True)


def test_identical_traffic_does_not_drift(spark):
    _, s = summary(spark, [BASE] * 300, [BASE] * 300)
    assert (s.drift_score, s.drift_detected) == (0.0, False)


def test_empty_current_side_scores_zero(spark):
    table, s = summary(spark, [BASE] * 10, [])
    assert (s.total_columns, s.drift_score, s.drift_detected) == (0, 0.0, False)
    assert all(r.score is None and r.drifted is None for r in table.collect())


def test_threshold_is_strict(spark):
    # 2 of 13 drifted columns exceed 15%; exactly 15% does not (checked on a prepared table).
    t13 = spark.createDataFrame([(f"c{i}", 0.0 if i < 2 else 1.0, i < 2) for i in range(13)],
                                "column string, score double, drifted boolean")
    assert drift.drift_summary(t13).first().drift_detected is True
    t20 = spark.createDataFrame([(f"c{i}", 0.0, i < 3) for i in range(20)], "column string, score double, drifted boolean")
    row = drift.drift_summary(t20).first()
    assert row.drift_score == 0.15 and row.drift_detected is False


def _random_rows(rnd, n, shift):
    out = []
    for _ in range(n):
        out.append((
            None if rnd.random() < 0.05 else rnd.randint(17, 70) + shift,
            rnd.choice(["Private", "Private", "State-gov", " Private", "?", None]),
            rnd.choice(["HS-grad", "Bachelors", "Masters"]),
            rnd.randint(1, 16), rnd.choice(["Divorced", "Never-married"]),
            rnd.choice(["Sales", "Tech-support", "Other-service", "Sales "]),
            rnd.choice(["Husband", "Wife"]), rnd.choice(["White", "Black", "Other"]),
            rnd.choice(["Male", "Female"]), rnd.choice([0, 0, 0, 2174, 15024 + shift]),
            rnd.choice([0, 0, 1902]), rnd.randint(1, 99), rnd.choice(["United-States", "Mexico", None])))
    return out


def _brute(ref, cur, col, numeric):
    r = [x for x in ref if x is not None]
    c = [x for x in cur if x is not None]
    if not r or not c:
        return None
    n, m = len(r), len(c)
    values = sorted(set(r) | set(c))
    k = len(values)
    p = {v: r.count(v) / n for v in values}
    q = {v: c.count(v) / m for v in values}
    if n > 1000 and numeric and k > 5:
        F = [sum(1 for x in r if x <= v) / n for v in values]
        G = [sum(1 for x in c if x <= v) / m for v in values]
        w = sum(abs(F[i] - G[i]) * (values[i + 1] - values[i]) for i in range(k - 1))
        mu = sum(r) / n
        return "wasserstein", w / max(math.sqrt(sum((x - mu) ** 2 for x in r) / n), 0.001)
    if n > 1000:
        s = 0.0
        for v in values:
            a = (p[v] + q[v]) / 2
            s += (p[v] * math.log(p[v] / a) if p[v] > 0 else 0) + (q[v] * math.log(q[v] / a) if q[v] > 0 else 0)
        return "jensen_shannon", math.sqrt(max(s / 2, 0))
    if numeric and k > 5:
        d = max(abs(sum(1 for x in r if x <= v) / n - sum(1 for x in c if x <= v) / m) for v in values)
        return "ks", 1.0 if d == 0 else kolmogorov_sf(d * math.sqrt(n * m / (n + m)))
    if k > 2:
        if any(p[v] == 0 and q[v] > 0 for v in values):
            return "chi_square", 0.0
        stat = sum((q[v] * m - p[v] * m) ** 2 / (p[v] * m) for v in values if p[v] > 0)
        return "chi_square", chi2_sf(stat, k - 1)
    v0 = values[0]
    pooled = (p[v0] * n + q[v0] * m) / (n + m)
    if pooled in (0, 1):
        return "z_test", 1.0
    z = (p[v0] - q[v0]) / math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return "z_test", math.erfc(abs(z) / math.sqrt(2))


@pytest.mark.parametrize("n_ref,n_cur,shift", [(400, 300, 0), (400, 350, 3), (1500, 600, 2)])
def test_drift_table_matches_brute_force(spark, n_ref, n_cur, shift):
    rnd = random.Random(n_ref + shift)
    ref, cur = _random_rows(rnd, n_ref, 0), _random_rows(rnd, n_cur, shift)
    table, _ = summary(spark, ref, cur)
    got = {r.column: (r.test, r.score) for r in table.collect()}
    for i, col in enumerate(COLS):
        expected = _brute([x[i] for x in ref], [x[i] for x in cur], col, col in NUM)
        assert got[col][0] == expected[0], col
        assert got[col][1] == pytest.approx(expected[1], rel=1e-9, abs=1e-12), col
