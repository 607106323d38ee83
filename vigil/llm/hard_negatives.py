"""Hard negatives for contrastive training, mined by Fagin's threshold algorithm.

For each anchor and each of its positives, the negatives wanted are those that score highest below a
share of the positive's own score. All rows are kept in blocks, and each block sorts its rows by every
dimension. An anchor reads these lists from the end that its sign favours; rows met there are scored in
full, in integers. The values at the depth reached bound the score of every row not yet met, so reading
stops once that bound falls strictly below the last score wanted. Anchors are read in blocks too, which
share their accesses, and what the blocks of rows give is merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored

POSITIVES = 5
NEGATIVES = 3
#: Percent of the positive's score that a hard negative has at least and at most.
LEAST, MOST = 50, 95
#: Components become whole numbers of this fraction.
SCALE = 256
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 512
#: Rows of a list read at first; each further round reads four times as deep.
FIRST_DEPTH = 32
_UNSEEN = -np.inf
#: Scores are exact in double precision up to here, and cut to it beyond.
_LARGEST = float(1 << 53)

_BLOCK = "block long, size int, ids binary, labels binary, vectors binary"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``size`` and ``vector`` of rows that can take part, components as whole numbers.

    Leaves out null labels and vectors, empty vectors, and those with a null or non-finite component.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size(x).alias("size"),
        F.transform(x, lambda c: F.floor(c * SCALE).cast("double")).alias("vector"))


def block_of(vec_id: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(vec_id), F.lit(blocks))


def in_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows of equal size as arrays, some thousands to a block; each id once."""
    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        frame = pd.DataFrame({"id": group["vec_id"].to_numpy(), "label": group["label"].to_numpy()})
        size = key[1].as_py()
        x = group["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        at = frame.sort_values(["id", "label"], kind="stable").drop_duplicates("id").index.to_numpy()
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "size": pa.array([size], pa.int32()),
                         "ids": [frame["id"].to_numpy(np.int64)[at].tobytes()],
                         "labels": [frame["label"].to_numpy(np.int64)[at].tobytes()], "vectors": [x[at].tobytes()]})

    return rows.withColumn("block", block_of("vec_id", blocks)).groupBy("block", "size").applyInArrow(pack, _BLOCK)


class Block:
    """Rows in the order of their ids, with a list of them sorted by each dimension."""

    def __init__(self, size: int, ids: bytes, labels: bytes, vectors: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(-1, size)
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)


def threshold_scores(anchors: np.ndarray, block: Block, needed: Callable[[int, np.ndarray], float]) -> np.ndarray:
    """Scores of anchors (down) with rows of ``block`` (across); -inf for those that needn't be known.

    ``needed(i, scores)`` is the score that unseen rows must reach to matter to anchor ``i``.
    """
    n = len(block.ids)
    scores = np.full((len(anchors), n), _UNSEEN)
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    active, seen, depth = np.arange(len(anchors)), np.zeros(n, bool), 0
    while len(active) and depth < n:
        last, depth = depth, min(n, max(FIRST_DEPTH, 4 * depth))
        met = np.zeros(n, bool)
        met[block.lists[n - depth:n - last, (up[active] > 0).any(axis=0)]] = True
        met[block.lists[last:depth, (down[active] < 0).any(axis=0)]] = True
        new = np.flatnonzero(met & ~seen)
        seen[new] = True
        scores[np.ix_(active, new)] = np.clip(anchors[active] @ block.vectors[new].T, -_LARGEST, _LARGEST)
        bound = up[active] @ block.sorted[n - depth] + down[active] @ block.sorted[depth - 1]
        active = active[[b >= needed(i, scores[i]) for i, b in zip(active, bound)]]
    return scores


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, of equal ones the first; unseen ones left out."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= max(least, np.finfo(float).min))
    else:
        at = np.flatnonzero(scores > _UNSEEN)
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def best_positives(anchors: Block, block: Block) -> Iterator[tuple]:
    """Anchor, row and score of the block's best other rows of each anchor's label."""
    labels, own = anchors.labels[:, None] == block.labels, anchors.ids[:, None] == block.ids
    fits = labels & ~own

    def needed(i: int, scores: np.ndarray) -> float:
        if not fits[i].any():
            return math.inf
        found = scores[fits[i]]
        return np.partition(found, len(found) - POSITIVES)[len(found) - POSITIVES] if len(found) > POSITIVES else _UNSEEN

    scores = np.where(fits, threshold_scores(anchors.vectors, block, needed), _UNSEEN)
    for i, row in enumerate(scores):
        for at in _top(row, POSITIVES):
            yield int(anchors.ids[i]), int(block.ids[at]), int(row[at])


def best_negatives(anchors: Block, block: Block, windows: np.ndarray) -> Iterator[tuple]:
    """Anchor, positive, its score, row and score of the block's best rows of other labels in each window.

    ``windows`` has a row for each positive of an anchor: anchor, positive and score.
    """
    windows = windows[np.isin(windows[:, 0], anchors.ids)]  # those of other lengths stand in other blocks
    least, most = -(-windows[:, 2] * LEAST // 100), windows[:, 2] * MOST // 100
    place = np.searchsorted(anchors.ids, windows[:, 0])
    of = [np.flatnonzero(place == i) for i in range(len(anchors.ids))]
    others = anchors.labels[:, None] != block.labels

    def needed(i: int, scores: np.ndarray) -> float:
        """The lowest of the scores that windows still ask for: their last one found, or their lower end."""
        lowest = math.inf
        found = np.sort(scores[others[i] & (scores >= min(least[of[i]], default=math.inf))])
        for w in of[i]:
            if least[w] <= most[w]:
                inside = found[np.searchsorted(found, least[w]):np.searchsorted(found, most[w], "right")]
                lowest = min(lowest, inside[-NEGATIVES] if len(inside) >= NEGATIVES else least[w])
        return lowest

    scores = threshold_scores(anchors.vectors, block, needed)
    for i, row in enumerate(scores):
        if not len(of[i]):
            continue
        at = np.flatnonzero(others[i] & (row >= least[of[i]].min()) & (row <= most[of[i]].max()))
        at = at[np.argsort(-row[at], kind="stable")]
        for w in of[i]:
            first = np.searchsorted(-row[at], -most[w])
            for x in at[first:first + NEGATIVES]:
                if row[x] >= least[w]:
                    yield *map(int, windows[w]), int(block.ids[x]), int(row[x])


def _by_blocks(pairs: DataFrame, find: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``find`` to every anchor block and block of rows that stand in a row of ``pairs``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                size, at, ids, labels, vectors, *anchor = (column[i].as_py() for column in batch.columns)
                if at != number:
                    number, block = at, Block(size, ids, labels, vectors)
                more = [np.frombuffer(x, np.int64).reshape(-1, 3) for x in anchor[3:]]
                found = list(find(Block(size, *anchor[:3]), block, *more))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names=names)

    return pairs.mapInArrow(run, schema)


def _first(found: DataFrame, group: list[str], of: str, n: int) -> DataFrame:
    """The ``n`` rows of highest ``score`` in each group with their ``rank``, ties by the smaller ``of``."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), of))
    return found.withColumn("rank", rank).where(F.col("rank") <= n)


def mine_negatives(vectors: DataFrame, is_anchor) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on its ids. An
    anchor's positives are its ``POSITIVES`` best other rows of its label; each comes with up to
    ``NEGATIVES`` rows of other labels that score ``LEAST`` to ``MOST`` percent of the positive. Scores are
    inner products of components in whole ``SCALE``-ths. Ties go to smaller ids, an id that repeats counts once,
    and only vectors of the same length meet. Scores beyond 2 ** 53 are cut to it.
    """
    rows = stored(usable_rows(vectors), "vectors")
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    chosen = rows.where(is_anchor)
    anchor_blocks = max(1, math.ceil(chosen.count() / BLOCK_ANCHORS))
    packed = stored(in_blocks(rows, blocks), "blocks")
    anchors = stored(in_blocks(chosen, anchor_blocks), "anchor-blocks").select(
        "size", F.col("block").alias("anchors"), *(F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors")))

    def against_all(anchors: DataFrame) -> DataFrame:
        """Every block of the anchors beside every block of rows; the anchors are copied, not the rows."""
        copied = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return packed.repartition(blocks, "block", "size").join(copied.repartition(blocks, "block", "size"), [
            "block", "size"]).select("size", "block", "ids", "labels", "vectors",
                                     *(c for c in copied.columns if c.startswith("anchor_")))

    found = _by_blocks(against_all(anchors), best_positives, "anchor_id long, positive_id long, score long")
    positives = stored(_first(found, ["anchor_id"], "positive_id", POSITIVES).drop("rank"), "positives")

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        windows = np.column_stack([group[c].to_numpy() for c in ("anchor_id", "positive_id", "score")])
        return pa.table({"anchors": pa.array([key[0].as_py()], pa.int64()),
                         "anchor_windows": [np.ascontiguousarray(windows, np.int64).tobytes()]})

    windows = positives.where("score >= 0").withColumn("anchors", block_of("anchor_id", anchor_blocks)).groupBy(
        "anchors").applyInArrow(pack, "anchors long, anchor_windows binary")
    found = _by_blocks(against_all(anchors.join(windows, "anchors")), best_negatives,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
