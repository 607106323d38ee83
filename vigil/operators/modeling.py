"""The boosted-tree income classifier, with its category codes kept alongside.

A model is a ``ModelBundle``: the nodes of the fitted trees plus the code
table fitted on its training rows. Scoring always goes through the same cleaning
and the saved codes (unseen values code as -1), so a row scores the same alone or
in any batch, and training and serving cannot disagree on encodings.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import boosting, features
from vigil.sources.workspace import new_workspace
from vigil.spec import CENSUS, FeatureSpec

# Boosting parameters of the classifier: rounds, depth, learning rate, row and feature shares, seed.
GBT_PARAMS: dict[str, object] = {
    "maxIter": 200, "maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8", "seed": 42,
}
# 200 rounds overfit a few thousand rows unless leaves are large; fine cuts suit skewed amounts.
TREE_SETTINGS: dict[str, object] = {"minInstancesPerNode": 100, "maxBins": 256}


@dataclass
class ModelBundle:
    nodes: list[tuple]
    codes: DataFrame
    spec: FeatureSpec = CENSUS

    def save(self, path: str) -> None:
        spark = self.codes.sparkSession
        spark.createDataFrame(self.nodes, boosting.NODES).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "model"))
        self.codes.write.mode("overwrite").parquet(os.path.join(path, "codes"))

    @staticmethod
    def load(spark: SparkSession, path: str, spec: FeatureSpec = CENSUS) -> ModelBundle:
        nodes = [tuple(node) for node in spark.read.parquet(os.path.join(path, "model")).collect()]
        return ModelBundle(nodes, spark.read.parquet(os.path.join(path, "codes")), spec)


def design_matrix(rows: DataFrame, codes: DataFrame, spec: FeatureSpec = CENSUS,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and the cleaned model features in model order, categories coded."""
    conformed = features.conform(rows, spec, keep=keep)
    encoded = features.encode_categories(conformed, codes, spec.categorical, keep=(*keep, *spec.numeric))
    return encoded.select(*keep, *spec.features)


def fit(train: DataFrame, spec: FeatureSpec = CENSUS, params: dict | None = None) -> ModelBundle:
    """Fit codes on the train rows, then the boosted trees on the coded design matrix."""
    spark = train.sparkSession
    # Codes read from files have a known size, so joins with them needn't move the rows.
    path = os.path.join(new_workspace(spark, "codes"), "codes")
    features.fit_category_codes(features.conform(train, spec), spec.categorical).write.parquet(path)
    codes = spark.read.parquet(path)
    matrix = design_matrix(train, codes, spec, keep=(spec.label,)).persist()
    p = {"minInstancesPerNode": 1, "maxBins": 256} | TREE_SETTINGS | (params or GBT_PARAMS)
    nodes = boosting.grow(matrix, spec.features, spec.label, p["maxIter"], p["maxDepth"], p["stepSize"], p["subsamplingRate"],
                          float(p["featureSubsetStrategy"]), p["seed"], p["maxBins"], p["minInstancesPerNode"])
    matrix.unpersist()
    return ModelBundle(nodes, codes, spec)


def probability(bundle: ModelBundle) -> Column:
    """The positive probability of a design matrix's rows."""
    trees = boosting.dense_trees(bundle.nodes)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for x in boosting.in_large_batches(batches):
            *_, odds = boosting.log_odds(trees, x.to_numpy(float).T)
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return F.pandas_udf(scored, "double")(F.struct(*bundle.spec.features))


def probabilities(bundle: ModelBundle, rounds: Sequence[int]) -> Column:
    """The positive probability of a design matrix's rows after each number of rounds."""
    trees = boosting.dense_trees(bundle.nodes, max(rounds))
    wanted = [min(n, len(trees[1])) for n in rounds]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for x in boosting.in_large_batches(batches):
            after = {}
            for n, odds in enumerate(boosting.log_odds(trees, x.to_numpy(float).T), 1):
                if n in wanted:
                    after[n] = 1 / (1 + np.exp(-odds))
            yield pd.Series(list(np.stack([after[n] for n in wanted], axis=1)), dtype=object)

    return F.pandas_udf(scored, "array<double>")(F.struct(*bundle.spec.features))


def score(bundle: ModelBundle | None, rows: DataFrame, keep: tuple[str, ...] = ("id",),
          cutoff: float = 0.5) -> DataFrame:
    """Rows with ``probability`` (positive class) and ``prediction`` (probability > cutoff)."""
    if bundle is None:
        raise RuntimeError("no model is loaded; train or load a model before scoring")
    matrix = design_matrix(rows, bundle.codes, bundle.spec, keep=keep)
    scored = matrix.select(*keep, probability(bundle).alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > F.lit(cutoff)).cast("int"))


def score_by_rounds(bundle: ModelBundle, rows: DataFrame, rounds: Sequence[int], keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """``keep``, ``rounds`` and ``probability``: every row scored by the model after each number of rounds.

    A tree's leaf values are added up in boosting order, so each row passes through each tree once.
    """
    matrix = design_matrix(rows, bundle.codes, bundle.spec, keep=keep)
    scored = matrix.select(*keep, F.posexplode(probabilities(bundle, rounds)).alias("_at", "probability"))
    return scored.select(*keep, F.get(F.array(*map(F.lit, rounds)), "_at").alias("rounds"), "probability")


def importance(spark: SparkSession, path: str, spec: FeatureSpec = CENSUS) -> DataFrame:
    """``feature`` and ``importance`` of the model saved at ``path``: mean gain of a feature's splits.

    A split's gain is the loss it removes, summed over the rows it divides. Shares add up to 1;
    a feature without splits has 0.
    """
    nodes = spark.read.parquet(os.path.join(path, "model"))
    gains = nodes.where("feature is not null").groupBy(F.col("feature").alias("at")).agg(F.avg("gain").alias("mean_gain"))
    names = spark.range(1).select(F.posexplode(F.array(*map(F.lit, spec.features))).alias("at", "feature"))
    gain = F.coalesce("mean_gain", F.lit(0.0))
    total = gains.agg(F.sum("mean_gain")).scalar()
    return names.join(gains, "at", "left").select("feature", F.coalesce(F.try_divide(gain, total), F.lit(0.0))
                                                  .alias("importance"))


def log_loss_by_round(bundle: ModelBundle, rows: DataFrame) -> list[tuple[int, float]]:
    """(round, mean log loss) of the model truncated after each boosting round, from one pass over the rows."""
    trees, names, label = boosting.dense_trees(bundle.nodes), list(bundle.spec.features), bundle.spec.label

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, rows = np.zeros(len(trees[1])), 0
        for batch in boosting.in_large_batches(batches):
            x, positive = batch[names].to_numpy(float).T, batch[label].to_numpy() == 1
            rows += len(batch)
            for n, odds in enumerate(boosting.log_odds(trees, x)):
                p = np.clip(1 / (1 + np.exp(-odds)), 1e-15, 1 - 1e-15)
                loss[n] -= np.log(np.where(positive, p, 1 - p)).sum()
        if rows:
            yield pd.DataFrame({"round": np.arange(1, len(loss) + 1), "loss": loss, "rows": rows})

    matrix = design_matrix(rows, bundle.codes, bundle.spec, keep=(label,))
    found = matrix.mapInPandas(losses, "round int, loss double, rows long").groupBy("round").agg(
        (F.sum("loss") / F.sum("rows")).alias("loss")).orderBy("round")
    return [(r["round"], r["loss"]) for r in found.collect()]
