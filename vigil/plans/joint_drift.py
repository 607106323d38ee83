"""Weekly drift of all columns together: can a classifier tell the week's traffic from the training rows?

Tests of single columns miss changes in how columns go together. Here a random forest learns to tell
current rows from reference rows. Each row is scored by the forest that was fitted on the other half,
so an area under the ROC curve of 0.5 means that the sides look alike, however large the forest.
"""

from __future__ import annotations

import datetime as dt
import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.hashing import uniform
from vigil.operators import evaluation, features
from vigil.plans.common import HISTORY_FIRST, HISTORY_LAST, WINDOW_DAYS, production_log
from vigil.plans.monitoring import drift_windows
from vigil.sources.tables import read_table
from vigil.sources.workspace import materialize, new_workspace
from vigil.spec import CENSUS

FOREST = {"numTrees": 40, "maxDepth": 7, "minInstancesPerNode": 10, "subsamplingRate": 0.7, "seed": 42}
#: Rows of each side that a forest is fitted on at most; all rows are scored.
LEARN_ROWS = 20_000
PARALLEL = 4


def coded_rows(rows: DataFrame) -> DataFrame:
    """``as_of``, ``label``, ``id`` and the 13 monitored features as a vector, cleaned as for scoring.

    A category becomes its number by frequency among the reference rows of all weeks; rarer and
    unseen ones share what follows. One row per category and column is all that is joined.
    """
    clean = features.conform(rows, keep=("as_of", "label", "id"))
    categories = [c for c in CENSUS.monitored if c in CENSUS.categorical]
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in categories)))
    counts = clean.where("label = 0").select(cells).groupBy("column", "value").count()
    by_size = Window.partitionBy("column").orderBy(F.desc("count"), "value")  # values of a bounded reference sample
    codes = materialize(counts.select("column", "value", (F.row_number().over(by_size) - 1).alias("code")))
    coded = features.encode_categories(clean, codes, categories, keep=("as_of", "label", "id", *(
        c for c in CENSUS.monitored if c in CENSUS.numeric)))
    return VectorAssembler(inputCols=list(CENSUS.monitored), outputCol="features").transform(coded).select(
        "as_of", "label", "id", "features")


def cross_fitted(rows: DataFrame, path: str) -> DataFrame:
    """(as_of, label, score) of every row, by a forest fitted on the other half of its week.

    Halves are drawn by a hash of the row. They are stored under ``path``, a folder for each week and
    half, so each fit reads its own rows only. Weeks without both labels in a half are left out.
    """
    spark = rows.sparkSession
    half = (uniform(7, "half", "label", "id") < 0.5).cast("int")
    rows.withColumn("half", half).write.partitionBy("as_of", "half").parquet(path)
    schema = rows.withColumn("half", half).schema
    stored = spark.read.schema(schema).parquet(path)
    sizes = {(r["as_of"], r["half"]): r for r in stored.groupBy("as_of", "half").agg(
        F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones")).collect()}

    def other_half(week_half: tuple[dt.datetime, int]) -> DataFrame | None:
        week, own = week_half
        size = sizes.get((week, 1 - own))
        if size is None or not size["zeros"] or not size["ones"]:
            return None
        share = F.when(F.col("label") == 0, LEARN_ROWS / size["zeros"]).otherwise(LEARN_ROWS / size["ones"])
        of_week = stored.where(F.col("as_of") == F.lit(week))
        # Both sides weigh the same, whatever their sizes.
        weight = F.when(F.col("label") == 0, 1 / min(LEARN_ROWS, size["zeros"])).otherwise(
            1 / min(LEARN_ROWS, size["ones"])) * LEARN_ROWS
        learn = of_week.where((F.col("half") != own) & (uniform(7, "learn", "label", "id") < share))
        forest = RandomForestClassifier(weightCol="weight", **FOREST).fit(learn.withColumn("weight", weight))
        return forest.transform(of_week.where(F.col("half") == own)).select(
            "as_of", "label", vector_to_array("probability")[1].alias("score"))

    with ThreadPool(PARALLEL) as pool:
        scored = [x for x in pool.map(inheritable_thread_target(spark)(other_half), sorted(sizes)) if x is not None]
    found = spark.createDataFrame([], "as_of timestamp, label int, score double")
    for part in scored:
        found = found.unionByName(part)
    return found


def joint_drift_check(spark: SparkSession, base_dir: str, first: dt.datetime = HISTORY_FIRST,
                      last: dt.datetime = HISTORY_LAST) -> DataFrame:
    """One row per week with the joint drift as ``auc``, beside the verdict of the column-wise check."""
    weeks = materialize(drift_windows(spark, base_dir, first, last)[1].where(
        F.datediff("as_of", F.lit(first)) % WINDOW_DAYS == 0).select(
        "as_of", "reference_version", "reference_rows", "current_rows", F.col("drift_detected").alias("column_drift")))
    snapshot = read_table(spark, base_dir, "reference_snapshot").withColumn(
        "id", F.row_number().over(Window.partitionBy("model_version").orderBy(*CENSUS.raw_order)).cast("long"))
    reference = snapshot.join(weeks.select("as_of", F.col("reference_version").alias("model_version")), "model_version")
    start = F.lit(first - dt.timedelta(days=WINDOW_DAYS))
    week = F.floor((F.unix_micros("timestamp") - F.unix_micros(start)) / (WINDOW_DAYS * 86_400_000_000))
    current = production_log(spark, base_dir).where((F.col("timestamp") >= start) & (F.col("timestamp") < F.lit(last)))
    current = current.withColumn("as_of", F.timestamp_micros(
        F.unix_micros(F.lit(first)) + week * (WINDOW_DAYS * 86_400_000_000))).join(weeks.select("as_of"), "as_of", "left_semi")
    columns = ["as_of", "label", "id", *CENSUS.monitored]
    rows = reference.withColumn("label", F.lit(0)).select(*columns).unionByName(
        current.withColumn("label", F.lit(1)).select(*columns))
    scored = cross_fitted(coded_rows(rows), os.path.join(new_workspace(spark, "joint-drift"), "halves"))
    areas = evaluation.roc_auc(scored, ["as_of"]).select("as_of", "auc")
    return weeks.join(areas, "as_of", "left").select(
        "as_of", "reference_version", "reference_rows", "current_rows", "auc", "column_drift")
