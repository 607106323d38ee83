"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Each turn projects all vectors onto a random line, sorted within regions of equal signs of a few
other projections so that a window around a vector holds few strangers. Two vectors collide in a
turn if they share a region and lie within a window of each other. Pairs that collide in enough
turns are verified by their exact cosine. The number of turns and the count are set so that a pair
at the threshold is missed less than once in ten thousand times.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.storage import stored
from vigil.sources.tables import read_table

SIMILAR = 0.95
#: A pair at the threshold is missed this often at most.
MISSED = 1e-4
LEAST_COLLISIONS = 2
#: Half a window, in standard deviations of the distance that a pair at the threshold projects to.
WINDOW = 2.5
#: Signs of 64 further projections; a pair at the threshold differs in more than 19 once in a million times.
DIFFERENT_SIGNS = 19


def signs_and_turns(vectors: int, similar: float = SIMILAR) -> tuple[int, int]:
    """Signs that make a region of about 16 strangers, and the turns that the recall then takes."""
    signs = max(1, math.ceil(math.log2(max(2, vectors) / 16)))
    hit = (1 - math.acos(similar) / math.pi) ** signs * math.erf(WINDOW / math.sqrt(2))
    turns = LEAST_COLLISIONS
    while sum(math.comb(turns, i) * hit ** i * (1 - hit) ** (turns - i) for i in range(LEAST_COLLISIONS)) > MISSED:
        turns += 1
    return signs, turns


def usable(vector) -> np.ndarray | None:
    """The vector in double precision; None if it is null, zero or holds null or non-finite components."""
    if vector is None or any(x is None for x in vector):
        return None
    x = np.array(vector, float) + 0.0  # no negative zeros
    return x if len(x) and np.isfinite(x).all() and x.any() else None


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All ids with a digest of their vector (null if it can't link), and one row for each digest."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [usable(v) for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([None if x is None else hashlib.blake2b(x.tobytes(), digest_size=16).digest()
                                            for x in found], pa.binary()),
                 pa.array([None if x is None else x.tobytes() for x in found], pa.binary())],
                names=["vec_id", "same", "raw"])

    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                  .mapInArrow(digest, "vec_id long, same binary, raw binary"), "vectors")
    one = rows.where("same is not null").groupBy("same").agg(
        F.min(F.struct("vec_id", "raw")).alias("one"), F.count("*").alias("copies"))
    return rows.select("vec_id", "same"), stored(one.select("same", "copies", "one.*"), "distinct-vectors")


def projected(distinct: DataFrame, signs: int, turns: int, similar: float = SIMILAR) -> DataFrame:
    """``vec_id``, ``sketch``, and for each turn the ``region`` and ``place`` on the line, in half windows."""
    half = WINDOW * math.sqrt(2 - 2 * similar)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, raws = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.array([len(r) // 8 for r in raws])
            for size in set(sizes.tolist()):  # vectors of different lengths never meet
                if size not in lines:
                    lines[size] = np.random.default_rng(size).normal(size=(size, 64 + turns * (signs + 1)))
                own = np.flatnonzero(sizes == size)
                x = np.frombuffer(b"".join(raws[i] for i in own)).reshape(-1, size)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True) @ lines[size]
                sketch = np.packbits(x[:, :64] > 0, axis=1).view(np.int64).ravel()
                bits = (x[:, 64:64 + turns * signs] > 0).reshape(len(own), turns, signs)
                region = bits @ (1 << np.arange(signs)) * turns + np.arange(turns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[own], turns)), pa.array(np.repeat(sketch, turns)),
                     pa.array(np.full(len(own) * turns, size, np.int32)), pa.array(region.ravel()),
                     pa.array((x[:, 64 + turns * signs:] / half).ravel())],
                    names=["vec_id", "sketch", "size", "region", "place"])

    return distinct.select("vec_id", "raw").mapInArrow(
        run, "vec_id long, sketch long, size int, region long, place double")


def colliding(rows: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that lie within half a window of each other in enough turns.

    The window around a vector reaches from its own cell of the line into the next one; a crowded
    cell is an ordinary skewed join key, which Spark splits.
    """
    cell = F.floor("place")
    left = rows.select(F.col("vec_id").alias("x"), F.col("sketch").alias("sketch_x"), "size", "region",
                       F.col("place").alias("place_x"), F.explode(F.array(cell, cell + 1)).alias("cell"))
    right = rows.select(F.col("vec_id").alias("y"), F.col("sketch").alias("sketch_y"), "size", "region",
                        F.col("place").alias("place_y"), cell.alias("cell"))
    ahead = F.col("place_y") - F.col("place_x")
    near = (ahead.between(0, 1) & ((ahead > 0) | (F.col("x") < F.col("y")))
            & (F.bit_count(F.col("sketch_x").bitwiseXOR(F.col("sketch_y"))) <= DIFFERENT_SIGNS))
    return (left.join(right, ["size", "region", "cell"]).where(near)
            .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COLLISIONS).select("a", "b"))


def verified(pairs: DataFrame, distinct: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The pairs whose cosine in double precision reaches ``similar``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x), np.frombuffer(y)
                x, y = x / np.abs(x).max(), y / np.abs(y).max()
                keep.append(bool(x @ y / math.sqrt((x @ x) * (y @ y)) >= similar))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda x: distinct.select(F.col("vec_id").alias(x), F.col("raw").alias(f"raw_{x}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "raw_a", "raw_b").mapInArrow(
        run, "a long, b long")


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Takes ``vec_id`` and ``embedding``. Equal vectors are linked and compared with others once.
    Vectors that are null, zero or hold null or non-finite components link with nothing.
    """
    rows, distinct = distinct_vectors(vectors)
    turns = projected(distinct, *signs_and_turns(distinct.count()))
    links = stored(verified(colliding(stored(turns, "projections")), distinct), "links")
    copies = distinct.select(F.col("vec_id").alias("b"), "copies")
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(copies, "b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("copies").alias("others"))
    group = components(links).withColumnRenamed("node", "vec_id")
    of = distinct.join(others, "vec_id", "left").join(group, "vec_id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        F.coalesce("component", "vec_id").alias("group"))
    component = F.coalesce("group", "vec_id")
    return rows.join(of, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicates(read_table(spark, base_dir, "embeddings"))
