"""Drift within segments: exact p-values against full enumeration, and the laws of the test."""

from __future__ import annotations

import itertools
from fractions import Fraction

import pytest

from vigil.functions.stats import exact_ks_p, kolmogorov_sf
from vigil.plans import segments
from vigil.sources.tables import SCHEMAS


def ks(ref, cur):
    return max(abs(Fraction(sum(v <= at for v in ref), len(ref)) - Fraction(sum(v <= at for v in cur), len(cur)))
               for at in {*ref, *cur})


@pytest.mark.parametrize("n, m", [(1, 1), (1, 6), (4, 4), (5, 3), (6, 4)])
def test_exact_p_equals_enumeration(n, m):
    places = range(n + m)
    found = [ks(own, [p for p in places if p not in own]) for own in itertools.combinations(places, n)]
    for d in {*found, Fraction(0)}:
        assert exact_ks_p(float(d), n, m) == pytest.approx(sum(f >= d for f in found) / len(found), abs=1e-12)


def test_exact_p_nears_the_asymptotic_one():
    assert exact_ks_p(0.04, 4000, 4000) == pytest.approx(kolmogorov_sf(0.04 * 2000 ** 0.5), rel=0.05)
    assert 0 < exact_ks_p(0.9, 200, 300) < 1e-80


def sides(spark):
    """Few rows made up for this test: women's ages shift, men's don't, one segment has no hours."""
    columns = [f.name for f in SCHEMAS["reference_snapshot"].fields if f.name in segments.CENSUS.monitored]
    blank = dict.fromkeys(columns) | {"race": " Black "}
    ref = [blank | {"sex": "Female", "age": 20 + i % 5, "hours_per_week": 40} for i in range(30)]
    cur = [blank | {"sex": "Female", "age": 60 + i % 5} for i in range(25)]
    ref += [blank | {"sex": "Male", "age": 30 + i, "hours_per_week": i} for i in range(12)] + [blank | {"sex": "Other"}]
    cur += [blank | {"sex": "Male ", "age": 30 + i, "hours_per_week": i + 3} for i in range(12)]
    schema = ", ".join(f"{c} {'int' if c in segments.CENSUS.numeric else 'string'}" for c in columns)
    frame = lambda rows: spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)
    return ref, cur, frame(ref), frame(cur)


def test_segments_equal_brute_force_and_sides_may_swap(spark):
    ref, cur, reference, current = sides(spark)
    rows = {(r.feature, r.value, r.column): r for r in segments.segment_drift(reference, current).collect()}
    swapped = {(r.feature, r.value, r.column): r for r in segments.segment_drift(current, reference).collect()}
    assert {v for f, v, _ in rows if f == "sex"} == {"Female", "Male"}
    assert ("race", "Black", "age") in rows and ("workclass", "Unknown", "age") in rows
    assert len(rows) == 9 * len(segments.CENSUS.monitored_numeric)
    tests = sum(r.p_value is not None for r in rows.values())
    for (feature, value, column), row in rows.items():
        own = [[r[column] for r in side if (r[feature] or "Unknown").strip() == value and r[column] is not None]
               for side in (ref, cur)]
        assert (row.n_ref, row.n_cur) == tuple(map(len, own))
        if not all(own):
            assert row.statistic is row.p_value is row.drifted is None
            continue
        p = exact_ks_p(float(ks(*own)), *map(len, own))
        assert row.statistic == pytest.approx(float(ks(*own))) and row.p_value == round(p, 6)
        assert row.drifted == (p * tests <= 0.05)
        assert (row.statistic, row.p_value) == (swapped[feature, value, column].statistic, swapped[feature, value, column].p_value)
    assert rows["sex", "Female", "age"].drifted and rows["sex", "Male", "age"].p_value == 1.0


def test_large_segments_use_the_limit_and_empty_sides_have_no_rows(spark):
    ref, cur, reference, current = sides(spark)
    limit = {(r.feature, r.value, r.column): r for r in segments.segment_drift(reference, current, exact_rows=5).collect()}
    male = limit["sex", "Male", "hours_per_week"]
    assert male.p_value == round(kolmogorov_sf(male.statistic * 6 ** 0.5), 6)
    assert segments.segment_drift(reference, current.limit(0)).count() == 0
