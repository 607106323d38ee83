"""Shards by the weighted hash tree: shares, movement, slots and odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.llm import sharding


def placed(spark, tree, n=6000):
    return {r.id: r.s for r in spark.range(n).select("id", sharding.shard_of("id", tree).alias("s")).collect()}


def test_shares_follow_the_weights(spark):
    tree = {"a": {"a/1": {0: 1.0, 1: 3.0}}, "b": {"b/1": {2: 2.0}, "b/2": {3: 2.0, 4: 0.0}}}
    n = Counter(placed(spark, tree).values())
    assert n[4] == 0
    assert [round(n[s] / 6000 * 8) for s in range(4)] == [1, 3, 2, 2]


def test_one_more_shard_only_takes_rows_for_itself(spark):
    tree = sharding.balanced_tree()
    before, after = placed(spark, tree), placed(spark, sharding.with_one_more(tree))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {24}
    assert 0.5 < len(moved) / (6000 / 25) < 1.5


def test_a_changed_rack_moves_rows_only_between_its_subtree_and_the_rest(spark):
    tree = {r: {k: dict(s) for k, s in racks.items()} for r, racks in sharding.balanced_tree().items()}
    before = placed(spark, tree)
    tree["region0"]["region0/rack0"] = {s: 2.0 for s in range(4)}
    after = placed(spark, tree)
    # Between other regions nothing moves; region 0 only gains rows.
    assert all(after[k] < 8 for k in before if before[k] != after[k])


def test_slots_have_no_gaps_with_repeated_and_null_keys(spark):
    keys = [None, None] + [7] * 300 + list(range(500))
    docs = spark.createDataFrame([(k, "x") for k in keys], "doc_id long, slot string")
    rows = sharding.place(docs, sharding.balanced_tree()).collect()
    assert len(rows) == len(keys)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert sharding.place(docs.limit(0), sharding.balanced_tree()).count() == 0


def test_documents(spark, sf0001):
    rows = sharding.shard_documents(spark, sf0001)
    assert rows.where((F.col("grown_shard") != F.col("shard")) & (F.col("grown_shard") != 24)).count() == 0
    assert rows.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_an_empty_subtree_is_refused():
    with pytest.raises(ValueError):
        sharding.shard_of("id", {"a": {"a/1": {0: 0.0}}})
