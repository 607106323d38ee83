"""Gradient-boosted trees for a 0/1 label, grown by Spark jobs over binned rows.

Every feature is cut into at most 256 bins, so a row takes one byte for each feature and all rows stay
cached in blocks. One job for each level of a tree adds up residuals by node, feature and bin. Only these
sums reach the driver, where they decide the splits; their size depends on bins and nodes, not on rows.
Where rows are too few for two tasks, starting jobs would take most of the time, so one task grows all trees.

A tree is grown to full depth: where nothing is gained, all rows go left. Nodes are numbered from the
root, 1, and node i has the children 2i and 2i + 1.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of the package

NODES = "tree int, node int, feature int, cut double, value double, rows long, gain double"
BLOCK_ROWS = 1 << 16
#: Fewer rows than this aren't worth a task of their own: counting them takes less time than starting a job.
TASK_ROWS = 500_000
#: After so many trees the rows' log-odds are added up anew, which keeps their lineage short.
RESTART = 50
#: Levels with more nodes than this look up each row's node.
COMPARED_NODES = 64
#: Rows scored together. Each node of each tree is compared with all of them at once, which few rows don't repay.
SCORED_ROWS = 1 << 16

Level = tuple[np.ndarray, np.ndarray]  # feature and cut of each node, from the left


def bin_cuts(rows: DataFrame, columns: Sequence[str], bins: int) -> list[np.ndarray]:
    """Upper bounds of each column's bins but the last: every value, or else quantiles of the distinct values."""
    cells = F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)))
    shares = [i / bins for i in range(1, bins)]
    found = rows.select(F.inline(cells)).distinct().groupBy("at").agg(
        F.percentile_approx("value", shares, 10_000).alias("cuts"), F.max("value").alias("top")).collect()
    cuts = {r["at"]: np.unique([c for c in r["cuts"] if c < r["top"]]) for r in found}
    return [cuts.get(i, np.empty(0)) for i in range(len(columns))]


def _goes_right(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, sides: list[np.ndarray]) -> np.ndarray:
    """1 for each row that goes right at its node of a level; ``sides`` are its turns above, from the root."""
    if not sides:
        return (x[feature[0]] > cut[0]).view(np.uint8)
    half = len(feature) // 2
    left, right = (_goes_right(x, feature[part], cut[part], sides[1:]) for part in (slice(half), slice(half, None)))
    right ^= left
    right &= sides[0]
    right ^= left
    return right


def leaf_places(x: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """The place, from the left, that each row of ``x`` (by feature and row) reaches below ``levels``.

    Comparing all rows at each of a few nodes takes less time than looking up every row's own node.
    """
    n = x.shape[1]
    at, sides = np.zeros(n, np.intp), []
    for feature, cut in levels:
        if len(feature) <= COMPARED_NODES:
            sides.append(_goes_right(x, feature, cut, sides))
            right = sides[-1]
        else:
            right = x[feature.take(at), np.arange(n)] > cut.take(at)
        at += at
        at += right
    return at


def _blocks(rows: DataFrame, columns: Sequence[str], label: str, cuts: list[np.ndarray]) -> RDD:
    """Blocks of rows: number, bins by feature and row, label, and log-odds, which start at 0."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            x = np.stack([np.searchsorted(c, table[i].to_numpy()).astype(np.uint8) for i, c in enumerate(cuts)])
            number = TaskContext.get().partitionId() << 20 | made
            return pa.RecordBatch.from_pydict({"number": pa.array([number], pa.int64()), "x": [x.tobytes()],
                                               "y": [table[len(cuts)].to_numpy().astype(np.int8).tobytes()]})

        held, made = [], 0
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield block(held)
                held, made = [], made + 1
        if sum(b.num_rows for b in held):
            yield block(held)

    def unpacked(r) -> tuple:
        y = np.frombuffer(r["y"], np.int8)
        return r["number"], np.frombuffer(r["x"], np.uint8).reshape(-1, len(y)), y, np.zeros(len(y))

    values = rows.select(*(F.col(c).cast("double") for c in columns), F.col(label).cast("int"))
    return values.mapInArrow(binned, "number long, x binary, y binary").rdd.map(unpacked)


def _advanced(block: tuple, trees: list[tuple[list[Level], np.ndarray]]) -> tuple:
    """The block with the leaf values of ``trees`` added to its log-odds."""
    number, x, y, odds = block
    for levels, values in trees:
        odds = odds + values.take(leaf_places(x, levels))
    return number, x, y, odds


def _sums(blocks: Iterator[tuple], levels: list[Level], counted: np.ndarray, features: np.ndarray,
          widths: np.ndarray, share: float, seed: tuple[int, int]) -> Iterator[np.ndarray]:
    """Rows and residuals (first axis) of the sampled rows by node and bin, for the ``counted`` nodes."""
    nodes = int(counted.sum())
    slot = np.cumsum(counted) - 1
    total = np.zeros((2, nodes, widths[features].sum()))
    for number, x, y, odds in blocks:
        place = leaf_places(x, levels)
        drawn = np.random.default_rng((*seed, number)).random(len(y), np.float32) < share
        rows = np.flatnonzero(drawn & counted.take(place))
        place = slot.take(place.take(rows))
        residual = y.take(rows) - 1 / (1 + np.exp(-odds.take(rows)))
        start = 0
        for f in features:
            width = widths[f]
            cell = place * width
            cell += x[f].take(rows)
            for i, weights in enumerate((None, residual)):
                total[i, :, start:start + width] += np.bincount(cell, weights, nodes * width).reshape(nodes, width)
            start += width
    yield total


def _best_splits(sums: np.ndarray, features: np.ndarray, widths: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Feature, bin and gain of each node's best split, and whether fewer rows go right.

    The gain is the log loss that the split removes: with the loss curved by at most 1/4, a group of n rows
    with the mean residual r can lose 2 n r squared. Without a gain, all rows go left.
    """
    nodes = sums.shape[1]
    best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.intp), np.full(nodes, 255, np.uint8)
    fewer_right = np.ones(nodes, bool)
    start = 0
    for f in features:
        n, s = sums[:, :, start:start + widths[f]].cumsum(axis=2)
        start += widths[f]
        rows, total = n[:, -1:], s[:, -1:]
        fits = (n >= least) & (rows - n >= least)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(fits, 2 * (s ** 2 / n + (total - s) ** 2 / (rows - n) - total ** 2 / rows), 0)
        at = gain.argmax(axis=1)
        top = gain[np.arange(nodes), at]
        better = top > np.maximum(best, 1e-9)
        best[better], feature[better], cut[better] = top[better], f, at[better]
        fewer_right[better] = (2 * n[np.arange(nodes), at] >= rows[:, 0])[better]
    return feature, cut, best, fewer_right


class _OneTask:
    """Rows that one task holds while it grows all trees."""

    def __init__(self, blocks: Iterator[tuple]) -> None:
        self.blocks = list(blocks)

    def advance(self, trees: list[tuple[list[Level], np.ndarray]]) -> None:
        self.blocks = [_advanced(block, trees[-1:]) for block in self.blocks]

    def sums(self, *job) -> np.ndarray:
        return sum(_sums(self.blocks, *job))


class _ManyTasks:
    """Rows spread over tasks; each level of a tree is a job."""

    def __init__(self, blocks: RDD) -> None:
        self.first = self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.before = None

    def advance(self, trees: list[tuple[list[Level], np.ndarray]]) -> None:
        if self.before not in (None, self.first):
            self.before.unpersist()
        source, missing = (self.first, trees[:]) if len(trees) % RESTART == 0 else (self.blocks, trees[-1:])
        self.before = self.blocks
        self.blocks = source.map(lambda block: _advanced(block, missing)).persist(StorageLevel.MEMORY_AND_DISK)

    def sums(self, *job) -> np.ndarray:
        return sum(self.blocks.mapPartitions(lambda part: _sums(part, *job)).collect())

    def close(self) -> None:
        for blocks in {self.first, self.before or self.first, self.blocks}:
            blocks.unpersist()


def grow(rows: DataFrame, columns: Sequence[str], label: str, rounds: int, depth: int, rate: float,
         row_share: float, feature_share: float, seed: int, bins: int, least: int) -> list[tuple]:
    """Nodes (see ``NODES``) of ``rounds`` trees; leaf values are in log-odds and add up to a row's score.

    Each tree sees its own share of rows and features; each side of a split keeps ``least`` of these rows.
    The first tree counts in full and the others by ``rate``.
    """
    size = rows.count()
    if not size:
        raise ValueError("there are no rows to fit trees on")
    cuts = bin_cuts(rows, columns, bins)
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, 1 + size // TASK_ROWS)
    blocks = _blocks(rows.repartition(tasks), columns, label, cuts)
    settings = (cuts, rounds, depth, rate, row_share, feature_share, seed, least)
    if tasks == 1:
        return blocks.mapPartitions(lambda part: _trees(_OneTask(part), *settings)).collect()
    held = _ManyTasks(blocks)
    nodes = _trees(held, *settings)
    held.close()
    return nodes


def _trees(held: _OneTask | _ManyTasks, cuts: list[np.ndarray], rounds: int, depth: int, rate: float,
           row_share: float, feature_share: float, seed: int, least: int) -> list[tuple]:
    """The nodes of all trees that ``grow`` asks for."""
    trees, nodes, widths = [], [], np.array([len(c) + 1 for c in cuts])
    for tree in range(rounds):
        if tree:
            held.advance(trees)
        rng = np.random.default_rng((seed, tree))
        features = np.sort(rng.permutation(len(cuts))[:math.ceil(feature_share * len(cuts))])
        levels, gains, sums, counted = [], [], None, np.ones(1, bool)
        for level in range(depth):
            found = held.sums(levels, counted, features, widths, row_share, (seed, tree))
            if level:  # the other child of each node has what is left of its parent
                both = np.empty((2, len(counted), found.shape[2]))
                both[:, counted] = found
                both[:, ~counted] = (sums - found)
                found = both
            sums = found
            feature, cut, gain, fewer_right = _best_splits(sums, features, widths, least)
            levels = [*levels, (feature, cut)]
            gains.append(gain)
            counted = np.stack([~fewer_right, fewer_right], axis=1).ravel()
            if not gain.any():
                break
        made, values = _tree_nodes(tree, levels, gains, sums, features, widths, cuts, 8 * rate if tree else 4.0)
        nodes += made
        trees.append((levels, values))
    return nodes


def _tree_nodes(tree: int, levels: list[Level], gains: list[np.ndarray], sums: np.ndarray, features: np.ndarray,
                widths: np.ndarray, cuts: list[np.ndarray], step: float) -> tuple[list[tuple], np.ndarray]:
    """The nodes of a grown tree, and the values of its lowest places; ``sums`` are those of its last level."""
    starts = dict(zip(features.tolist(), np.cumsum([0, *widths[features]])))
    feature, cut = levels[-1]
    totals = np.zeros((2, 2 * len(feature)))
    for i, gain in enumerate(gains[-1]):
        f, last = (feature[i], int(cut[i]) + 1) if gain else (features[0], None)
        cells = sums[:, i, starts[f]:starts[f] + widths[f]]
        totals[:, 2 * i] = cells[:, :last].sum(axis=1)
        totals[:, 2 * i + 1] = cells.sum(axis=1) - totals[:, 2 * i]
    values = step * np.divide(totals[1], totals[0], out=np.zeros(totals.shape[1]), where=totals[0] > 0)
    by_level = [totals]
    for _ in levels:
        by_level.insert(0, by_level[0].reshape(2, -1, 2).sum(axis=2))
    made = []

    def add(level: int, at: int) -> None:
        n, s = by_level[level][:, at]
        split = level < len(levels) and gains[level][at] > 0
        f, c = (int(levels[level][i][at]) for i in (0, 1)) if split else (None, None)
        made.append((tree, (1 << level) + at, f, float(cuts[f][c]) if split else None,
                     float(step * s / n) if n else 0.0, round(n), float(gains[level][at]) if split else None))
        if split:
            add(level + 1, 2 * at)
            add(level + 1, 2 * at + 1)

    add(0, 0)
    return made, values


def dense_trees(nodes: Sequence[tuple], rounds: int | None = None) -> tuple[list[np.ndarray], list[tuple[list[Level], np.ndarray]]]:
    """The distinct cuts of each feature, and the first ``rounds`` trees (default: all) for ``log_odds``.

    A tree is its levels of splits, with cuts as places among the feature's cuts, and the values below them.
    """
    trees: dict[int, list[tuple]] = {}
    for node in nodes:
        if rounds is None or node[0] < rounds:
            trees.setdefault(node[0], []).append(node)
    splits = {(node[2], node[3]) for members in trees.values() for node in members if node[2] is not None}
    cuts = [np.array(sorted(cut for f, cut in splits if f == feature), float)
            for feature in range(1 + max((f for f, _ in splits), default=-1))]
    dense = []
    for _, members in sorted(trees.items()):
        depth = max(node[1] for node in members).bit_length() - 1
        # No row's bin is above 255, so all rows go left where there is no split.
        levels = [(np.zeros(1 << i, np.intp), np.full(1 << i, 255, np.uint8)) for i in range(depth)]
        values = np.zeros(1 << depth)
        for _, node, feature, cut, value, *_ in members:
            level = node.bit_length() - 1
            at = node - (1 << level)
            if feature is None:
                values[at << (depth - level)] = value
            else:
                levels[level][0][at], levels[level][1][at] = feature, np.searchsorted(cuts[feature], cut)
        dense.append((levels, values))
    return cuts, dense


def in_large_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in the same order, at least ``SCORED_ROWS`` in each batch but the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= SCORED_ROWS:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def log_odds(model: tuple[list[np.ndarray], list[tuple[list[Level], np.ndarray]]], x: np.ndarray) -> Iterator[np.ndarray]:
    """The log-odds of the rows of ``x`` (by feature and row) after each round of ``dense_trees``."""
    cuts, trees = model
    # One byte for each value, as in growing: most of the time goes into comparing them.
    binned = np.zeros(x.shape, np.uint8)
    for feature, bounds in enumerate(cuts):
        binned[feature] = np.searchsorted(bounds, x[feature])
    odds = np.zeros(x.shape[1])
    for levels, values in trees:
        odds = odds + values.take(leaf_places(binned, levels))
        yield odds
