"""Choosing the classifier's depth and number of rounds by cross-validation on the train split."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import evaluation, modeling
from vigil.operators.sampling import stratified_folds
from vigil.plans.modeling import splits
from vigil.spec import CENSUS

DEPTHS = (3, 6)
ROUNDS = (25, 50, 100, 200)
FOLDS = 3
#: Models fitted at the same time; each is a long row of small Spark jobs.
PARALLEL = 6


def cross_validate(rows: DataFrame, depths: Sequence[int], rounds: Sequence[int], folds: int = FOLDS) -> DataFrame:
    """(max_depth, rounds, fold, id, label, probability): every row scored by models not fitted on it.

    ``rows`` carries a unique ``id`` and the label. Each depth is fitted once per fold with the most
    rounds; fewer rounds are the same model cut short. Category codes are fitted with each model.
    """
    spark = rows.sparkSession
    data = stratified_folds(rows, CENSUS.label, ["id"], folds).checkpoint(eager=True)

    def held_out(setting: tuple[int, int]) -> DataFrame:
        depth, fold = setting
        params = modeling.GBT_PARAMS | {"maxDepth": depth, "maxIter": max(rounds)}
        bundle = modeling.fit(data.where(F.col("fold") != fold), params=params)
        scored = modeling.score_by_rounds(bundle, data.where(F.col("fold") == fold), rounds, keep=("id", CENSUS.label))
        return scored.select(F.lit(depth).alias("max_depth"), "rounds", F.lit(fold).alias("fold"), "id",
                             F.col(CENSUS.label).alias("label"), "probability")

    settings = [(depth, fold) for depth in depths for fold in range(folds)]
    with ThreadPool(min(PARALLEL, len(settings))) as pool:
        first, *others = pool.map(inheritable_thread_target(spark)(held_out), settings)
    for scored in others:
        first = first.unionByName(scored)
    return first.checkpoint(eager=True)


def rank_settings(scored: DataFrame) -> DataFrame:
    """One row per depth and number of rounds with the quality over all folds, best first by ``rank``."""
    setting = ["max_depth", "rounds"]
    areas = evaluation.roc_auc(scored, [*setting, "fold"], score="probability").groupBy(*setting).agg(
        F.avg("auc").alias("mean_auc"), F.stddev_samp("auc").alias("std_auc"))
    losses = evaluation.log_loss(scored, setting, score="probability").withColumnRenamed("log_loss", "mean_log_loss")
    best = Window.orderBy(F.desc("mean_auc"), "rounds", "max_depth")  # one row per setting
    return losses.join(areas, setting).select(
        *setting, "rows", "mean_auc", "std_auc", "mean_log_loss", F.row_number().over(best).alias("rank"))


def tune_income_model(spark: SparkSession, base_dir: str, depths: Sequence[int] = DEPTHS,
                      rounds: Sequence[int] = ROUNDS) -> DataFrame:
    """Compare depths and rounds of the income classifier; the test split plays no part."""
    train, _ = splits(spark, base_dir)
    return rank_settings(cross_validate(train, depths, rounds))
