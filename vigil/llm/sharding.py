"""Placement of documents on storage shards by a weighted hash tree.

The tree has regions, racks and shards, each with a weight. A document descends it:
on every level each child draws ``-ln(u) / weight`` from a hash of the key and the
child's name, and the smallest draw wins, so a child is chosen in proportion to its
weight. A change of weights moves documents only into or out of the subtrees whose
weights changed. A shard added as a region of its own changes no other weight, so it
only takes documents for itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.hashing import uniform
from vigil.llm.storage import numbered
from vigil.sources.tables import read_table

SEED = 20260601
#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def balanced_tree(regions: int = 3, racks: int = 2, shards: int = 4) -> Tree:
    """Equal weights; shards are numbered from 0 across the tree."""
    number = iter(range(regions * racks * shards))
    return {f"region{r}": {f"region{r}/rack{k}": {next(number): 1.0 for _ in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def with_one_more(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, in a region of its own."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{shard}": {f"region-of-{shard}/rack0": {shard: weight}}}


def _draw(key: Column, weights: dict, seed: int) -> Column:
    """The child with the smallest weighted draw; children of weight 0 get nothing."""
    live = {name: w for name, w in weights.items() if w > 0}
    if not live:
        raise ValueError("a subtree needs a child of positive weight")
    if len(live) == 1:
        return F.lit(next(iter(live)))
    draws = [F.struct((-F.ln(uniform(seed, str(name), key)) / F.lit(float(w))).alias("draw"),
                      F.lit(name).alias("child")) for name, w in live.items()]
    return F.least(*draws)["child"]


def _descend(chosen: Column, branches: dict[str, Column]) -> Column:
    return reduce(lambda case, kv: case.when(chosen == kv[0], kv[1]), list(branches.items())[1:],
                  F.when(chosen == next(iter(branches)), next(iter(branches.values()))))


def shard_of(key: Column | str, tree: Tree, seed: int = SEED) -> Column:
    """The shard of ``key``; it depends on the key and the tree alone. A null key is a key too."""
    key = F.col(key) if isinstance(key, str) else key
    key = F.coalesce(key.cast("string"), F.lit("\0"))
    weight = {rack: sum(shards.values()) for racks in tree.values() for rack, shards in racks.items()}
    region = _draw(key, {r: sum(weight[k] for k in racks) for r, racks in tree.items()}, seed)
    return _descend(region, {
        r: _descend(_draw(key, {k: weight[k] for k in racks}, seed),
                    {k: _draw(key, shards, seed) for k, shards in racks.items() if weight[k] > 0})
        for r, racks in tree.items() if sum(weight[k] for k in racks) > 0}).cast("int")


def place(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the document's number within its shard (from 0, no gaps).

    Repeated rows share a shard and get slots of their own; an empty table stays empty. Any
    columns named ``shard`` or ``slot`` before are replaced.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(key, tree))
    return numbered(placed, "shard", [key], "slot")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 24 and slot there, with the shard it would have among 25."""
    tree = balanced_tree()
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return place(docs, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of("doc_id", with_one_more(tree)).alias("grown_shard"))
