"""Calibration, expected live accuracy and the dates of shifts against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from vigil.plans import shifts
from vigil.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def fitted(rows):
    """Least-squares non-decreasing fit by its closed form, for each distinct score."""
    at = sorted({s for s, _ in rows})
    mean = lambda low, high: sum(y for s, y in rows if low <= s <= high) / sum(low <= s <= high for s, _ in rows)
    return {s: max(min(mean(a, b) for b in at if b >= s) for a in at if a <= s) for s in at}


def drawn(seed, n=60):
    draw = random.Random(seed)
    scores = [round(draw.random(), 1 + seed % 3) for _ in range(n)]
    return [(s, int(draw.random() < s)) for s in scores]


def log_of(spark, rows):
    schema = SCHEMAS["inference_log"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def strength(inside, outside, numeric):
    n, m = len(inside), len(outside)
    if numeric:
        gap = max(abs(sum(x <= v for x in inside) / n - sum(x <= v for x in outside) / m) for v in {*inside, *outside})
        return gap * math.sqrt(n * m / (n + m))
    both = Counter(inside + outside)
    return sum(c * math.log(c / len(side) / (both[v] / (n + m))) for side in (inside, outside) for v, c in Counter(side).items())


@pytest.mark.parametrize("size", [3, 4096])
def test_strongest_runs_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(shifts, "SLICE", size)
    draw = random.Random(3)
    first = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    rows = []
    for i in range(150):
        day = draw.choice([0, 1, 2, 3, 5, 6, 8])  # two dates have no traffic
        moved = day in (5, 6)
        rows.append({"id": i, "timestamp": first + dt.timedelta(days=day), "model_version": "1",
                     "age": draw.randrange(20, 40) + 15 * moved, "sex": "Male", "hours_per_week": None,
                     "race": draw.choice("abcdefgh"[:4 if moved else 8]), "workclass": None if day else "only at first"})
    rows += [rows[0], rows[7], rows[3] | {"id": 900, "model_version": "shadow-v2", "age": 99}]
    found = {r.column: r for r in shifts.shifts(log_of(spark, rows)).collect()}
    assert len(found) == 13
    for column in ("hours_per_week", "workclass"):
        assert not any(found[column][1:])
    for column, numeric in (("age", True), ("race", False), ("sex", False)):
        own = [((r["timestamp"] - first).days, r[column]) for r in rows[:150]]
        runs = []
        for start in range(1, 9):
            for end in range(start, 9):
                inside, outside = ([v for d, v in own if (start <= d <= end) == side] for side in (True, False))
                if inside:
                    runs.append((-round(strength(inside, outside, numeric), 9), end - start, start, len(inside)))
        best, length, start, n = min(runs)
        row = found[column]
        assert (row.starts_on, row.ends_on) == tuple(first.date() + dt.timedelta(days=d) for d in (start, start + length))
        assert row.rows_inside == n and row.strength == pytest.approx(-best, abs=1e-8)
    assert found["age"].starts_on == dt.date(2026, 3, 6) and found["age"].distance > 1 and found["sex"].distance == 0


def test_a_log_without_a_second_date_has_no_shifts(spark):
    one = [{"id": 1, "timestamp": dt.datetime(2026, 3, 1, tzinfo=UTC), "model_version": "1", "age": 30, "sex": "Male"}]
    for rows in ([], one):
        found = shifts.shifts(log_of(spark, rows)).collect()
        assert len(found) == 13 and not any(v for r in found for v in r[1:])
