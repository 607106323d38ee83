"""How much each feature raised or lowered a boosted-tree score: exact Shapley values.

A tree's score is a sum over its leaves. With some features known and the others averaged over, a leaf
counts by the product of one factor for each feature on its path: 1 or 0 where the feature is known and the
row does or doesn't follow its splits, else the share of training rows that did. A leaf's Shapley values
therefore depend only on which of its few features the row follows, and are tabled once for each such case.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.modeling import ModelBundle, design_matrix, probability


@dataclass
class LeafTable:
    """One leaf: a row follows feature i if ``low[i] < x <= high[i]``; ``gains`` has a row for each case."""

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gains: np.ndarray
    base: float


def leaf_gains(shares: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf of value 1, by case (bit i: the row follows feature i) and feature."""
    d = len(shares)
    known = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1
    others = np.where(known == 1, 1.0, shares).prod(axis=1)
    weight = np.array([math.factorial(k) * math.factorial(d - 1 - k) / math.factorial(d) for k in range(d)] + [0.0])
    size = known.sum(axis=1)[:, None]
    joined = np.where(known == 1, weight[size - 1], -weight[size])
    cases = np.arange(1 << d)
    reached = (cases[:, None] & cases) == cases  # a leaf counts only if all known features are followed
    return reached.astype(float) @ (others[:, None] * joined)


def leaf_tables(spark: SparkSession, path: str) -> list[LeafTable]:
    """The leaves of the boosted trees saved at ``path``, valued in log-odds.

    Only the model's nodes reach the driver; their number is set by its rounds and depth.
    """
    tree = {(n.tree, n.node): n for n in spark.read.parquet(os.path.join(path, "model")).collect()}
    leaves = []

    def descend(at: tuple[int, int], path: dict[int, tuple[float, float, float]]) -> None:
        node = tree[at]
        if node.feature is None:
            low, high, share = np.array(list(path.values())).reshape(-1, 3).T
            leaves.append(LeafTable(np.array(list(path), int), low, high, node.value * leaf_gains(share),
                                    node.value * share.prod()))
            return
        left, right = (at[0], 2 * at[1]), (at[0], 2 * at[1] + 1)
        low, high, share = path.get(node.feature, (-math.inf, math.inf, 1.0))
        descend(left, path | {node.feature: (low, min(high, node.cut), share * tree[left].rows / node.rows)})
        descend(right, path | {node.feature: (max(low, node.cut), high, share * tree[right].rows / node.rows)})

    for at in sorted(tree):
        if at[1] == 1:
            descend(at, {})
    return leaves


def contributions(leaves: list[LeafTable], x: np.ndarray) -> np.ndarray:
    """Shapley values of every row (first axis) and feature of ``x``."""
    values = np.ascontiguousarray(x.T)
    found = np.zeros(values.shape)
    for leaf in leaves:
        case = np.zeros(len(x), np.intp)
        for i, feature in enumerate(leaf.features):
            case += ((values[feature] > leaf.low[i]) & (values[feature] <= leaf.high[i])) * (1 << i)
        for feature, gains in zip(leaf.features, leaf.gains.T):
            found[feature] += gains.take(case)
    return found.T


def explain(bundle: ModelBundle, path: str, rows: DataFrame) -> DataFrame:
    """``id``, ``feature``, ``contribution``, ``rank``, ``base`` and ``probability``, for each row and feature.

    ``path`` holds the saved ``bundle``. ``base`` plus a row's contributions is the log-odds of its
    probability. Rank 1 has the largest absolute contribution; ties follow the names. Repeated ids are
    explained once for each row.
    """
    leaves = leaf_tables(rows.sparkSession, path)
    base = float(sum(leaf.base for leaf in leaves))
    names = sorted(bundle.spec.features)
    by_name = [bundle.spec.features.index(n) for n in names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                gains = contributions(leaves, np.stack(batch["x"].to_numpy()))[:, by_name]
                rank = np.argsort(np.argsort(-np.abs(gains), axis=1, kind="stable"), axis=1) + 1
                each = batch[["id", "probability"]].loc[batch.index.repeat(len(names))]
                yield each.assign(feature=names * len(batch), contribution=gains.ravel(),
                                  rank=rank.ravel().astype(np.int32), base=base)[
                    ["id", "feature", "contribution", "rank", "base", "probability"]]

    matrix = design_matrix(rows, bundle.codes, bundle.spec, keep=("id",))
    return matrix.select("id", F.array(*(F.col(c).cast("double") for c in bundle.spec.features)).alias("x"),
                         probability(bundle).alias("probability")) \
        .mapInPandas(run, "id long, feature string, contribution double, rank int, base double, probability double")
