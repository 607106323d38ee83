"""Exact, seeded splits and samples that do not depend on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vigil.operators import sampling
from vigil.spec import DRIFT_POOLS


def table(spark, n=1003, parts=4):
    return spark.range(n).select(F.col("id").alias("key"), (F.col("id") % 7 < 2).cast("int").alias("label"),
                                 (F.col("id") % 50).cast("int").alias("age")).repartition(parts)


def test_split_sizes_are_exact(spark):
    df = table(spark)
    out = sampling.stratified_split(df, "label", ["key"], seed=1)
    counts = {(r.split, r.label): r["count"] for r in out.groupBy("split", "label").count().collect()}
    n = 1003
    n1 = sum(1 for i in range(n) if i % 7 < 2)
    t = math.ceil(0.2 * n)
    base = {1: t * n1 // n, 0: t * (n - n1) // n}
    rem = {1: t * n1 % n, 0: t * (n - n1) % n}
    extra = t - sum(base.values())
    order = sorted(rem, key=lambda c: (-rem[c], c))
    for c in order[:extra]:
        base[c] += 1
    assert counts[("test", 1)] == base[1] and counts[("test", 0)] == base[0]
    assert counts[("train", 1)] == n1 - base[1]
    ids = out.groupBy("split").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"),
                                   F.count_distinct("id").alias("d")).collect()
    for r in ids:
        assert r.lo == 0 and r.hi == r.n - 1 == r.d - 1


def test_split_ignores_partitioning(spark):
    a = sampling.stratified_split(table(spark, parts=1), "label", ["key"], seed=5)
    b = sampling.stratified_split(table(spark, parts=9), "label", ["key"], seed=5)
    pick = lambda df: sorted((r.key, r.split, r.id) for r in df.collect())
    assert pick(a) == pick(b)


def test_sample_without_replacement(spark):
    df = table(spark)
    s = sampling.sample_without_replacement(df, 100, ["key"], seed=3)
    keys = [r.key for r in s.collect()]
    assert len(keys) == 100 == len(set(keys))
    assert sampling.sample_without_replacement(df, 5000, ["key"]).count() == 1003


def test_bootstrap_draws_exactly_n(spark):
    df = table(spark, n=50)
    s = sampling.bootstrap_sample(df, 500, ["key"], seed=2)
    rows = s.collect()
    assert len(rows) == 500 and sorted(r.draw for r in rows) == list(range(500))
    distinct = len({r.key for r in rows})
    assert 40 <= distinct <= 50


def test_perturbation_laws(spark):
    df = table(spark, n=300).withColumn("draw", F.col("key")).withColumn("workclass", F.lit("Private")) \
        .withColumn("sex", F.lit("Male"))
    same = sampling.perturb_numerics(df, ["age"], ["draw"], factor=0.0)
    assert sorted(r.age for r in same.collect()) == sorted(r.age for r in df.collect())
    noisy = sampling.perturb_numerics(df, ["age"], ["draw"], factor=0.3, clamps={"age": (17, 90)})
    assert all(17 <= r.age <= 90 for r in noisy.collect())
    pools = {"workclass": DRIFT_POOLS["workclass"], "sex": DRIFT_POOLS["sex"]}
    out = sampling.perturb_categoricals(df, pools, ["draw"], factor=0.3).collect()
    chosen = [r for r in out if r.perturbed]
    assert len(chosen) == 90
    assert all(r.workclass in DRIFT_POOLS["workclass"] and r.sex == "Female" for r in chosen)
    assert all(r.workclass == "Private" and r.sex == "Male" for r in out if not r.perturbed)
