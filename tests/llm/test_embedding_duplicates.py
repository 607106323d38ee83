"""Links and groups of vectors against all cosines."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vigil.llm.embedding_duplicates import near_duplicates, signs_and_turns


def brute_force(vectors):
    """Number of links and smallest reachable id by id."""
    ids, x = [], []
    for i, v in vectors.items():
        if v and None not in v and np.isfinite(v).all() and any(v):
            ids.append(i)
            x.append(np.array(v) / np.linalg.norm(v))
    found = {i: (0, i) for i in vectors}
    if ids:
        near = np.stack(x) @ np.stack(x).T >= 0.95
        group = np.array(ids)
        for _ in ids:
            group = np.where(near, group[None, :], np.iinfo(np.int64).max).min(axis=1)
        found |= {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
    return found


def test_links_equal_brute_force(spark, sf0001):
    rng = np.random.default_rng(1)
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    base = rng.normal(size=64)
    made = [None, [], [0.0] * 64, [math.nan] * 64, [None] * 64, [math.inf] + [1.0] * 63, *[base.tolist()] * 5,
            (base * 1e-200).tolist(), (base * 3).tolist(), (-base).tolist()]
    made += [(base + rng.normal(size=64) * s).tolist() for s in np.linspace(0.05, 0.5, 60)]
    vectors |= {10_000_000 + i: v for i, v in enumerate(made)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    expected = brute_force(vectors | {10_000_011: vectors[10_000_012]})  # numpy's norm of tiny vectors underflows
    rows = near_duplicates(table.withColumn("size", F.lit("x"))).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_more_vectors_take_more_signs_and_turns():
    few, many = signs_and_turns(1000), signs_and_turns(10 ** 9)
    assert few[0] < many[0] and few[1] < many[1] < 1000
