"""Bucketed running totals equal an ordinary ordered cumulative sum, whatever the buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vigil.operators.running import _group_quantile_buckets, rank_by_uniform, running_totals


def _rows(n=500, seed=7):
    rnd = random.Random(seed)
    # Groups of very different sizes, repeated order values and a constant group.
    rows = [("a" if i % 10 else "b", float(rnd.randint(0, 40)), i, rnd.randint(0, 3)) for i in range(n)]
    rows += [("c", 5.0, n + i, 1) for i in range(20)]
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_running_sum_matches_python(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double, id long, w long").repartition(5)
    out = running_totals(df, ["g"], "v", {"cum": F.col("w")}, ties=["id"], next_value="nxt", buckets=buckets)
    got = {r["id"]: (r["cum"], r["nxt"]) for r in out.collect()}
    for g in "abc":
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        total = 0
        for i, r in enumerate(part):
            total += r[3]
            nxt = part[i + 1][1] if i + 1 < len(part) else None
            assert got[r[2]] == (total, nxt)


def test_global_running_sum(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "g string, v double, id long, w long")
    out = running_totals(df, [], "v", {"cum": F.lit(1)}, ties=["id"], buckets=7)
    got = sorted((r["v"], r["id"], r["cum"]) for r in out.collect())
    assert [c for _, _, c in got] == list(range(1, len(rows) + 1))


def test_rank_by_uniform_is_a_permutation(spark):
    df = spark.range(1000).withColumn("u", F.rand(3)).withColumn("g", F.col("id") % 3)
    ranked = rank_by_uniform(df, ["g"], "u", ["id"], rank_col="r", buckets=16)
    per = ranked.groupBy("g").agg(F.min("r").alias("lo"), F.max("r").alias("hi"), F.count("*").alias("n"),
                                  F.count_distinct("r").alias("d")).collect()
    for row in per:
        assert row["lo"] == 1 and row["hi"] == row["n"] == row["d"]


def test_balanced_global_running_sum_with_a_burst(spark):
    # A burst: a third of the rows share one narrow stretch of keys.
    rows = [(float(i), i) for i in range(600)] + [(300.0 + i / 1000.0, 600 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "v double, id long").repartition(4)
    out = running_totals(df, [], "v", {"cum": F.lit(1)}, ties=["id"], buckets=16, balanced=True)
    got = sorted((r["v"], r["id"], r["cum"]) for r in out.collect())
    assert [c for _, _, c in got] == list(range(1, len(rows) + 1))


def test_balanced_groups_spread_crowded_keys(spark):
    """Most keys lie near 0, where ranges of equal width would put them all into one bucket."""
    rows = [(g, (i / 4000) ** 20, i % 3) for g in ("a", "b") for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, x double, n int")
    got = running_totals(df, ["g"], "x", {"upto": F.col("n")}, ties=["n"], buckets=16, balanced=True).collect()
    total, expected = {"a": 0, "b": 0}, {}
    for g, x, n in sorted(rows):
        total[g] += n
        expected[g, x, n] = total[g]
    assert {(r.g, r.x, r.n): r.upto for r in got} == expected
    sizes = _group_quantile_buckets(df, ["g"], "x", 16).groupBy("g", "_rt_bucket").count().collect()
    assert max(r["count"] for r in sizes) < 400
