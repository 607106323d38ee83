"""Model jobs: train and register the classifier, score with it, and explain it.

Training results are kept in the session's shared checkpoint folder under a key of
the input files and parameters, so later jobs in the same deployment load the saved
model and its codes instead of fitting again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import evaluation, explanations, modeling, registry
from vigil.plans.monitoring import drift_windows
from vigil.plans.training import (ROW_KEY, SNAPSHOT_ROWS, next_version, reference_sample,
                                  split_census)
from vigil.sources.tables import read_table, table_path
from vigil.sources.workspace import checkpoint_root, new_workspace
from vigil.spec import CENSUS, MODEL_NAME

# Default time of the retraining job: a day of strong drift in the served traffic.
RETRAIN_AS_OF = dt.datetime(2026, 6, 28, tzinfo=dt.timezone.utc)


def _fingerprint(spark: SparkSession, base_dir: str, table: str, params: dict) -> str:
    """A key of a table's files (path, size, modification time) and the parameters; reads no contents."""
    files = (spark.read.format("binaryFile").load(table_path(base_dir, table))
             .agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
    return hashlib.sha1(json.dumps([*files, params], sort_keys=True).encode()).hexdigest()[:16]


def _model_dir(spark: SparkSession, base_dir: str, table: str = "census_raw", name: str = "census") -> str:
    settings = modeling.TREE_SETTINGS | modeling.GBT_PARAMS
    return os.path.join(checkpoint_root(spark), "vigil", "trees",
                        f"{name}-{_fingerprint(spark, base_dir, table, settings)}")


def splits(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) cleaned census splits with ids, materialised once."""
    split = split_census(spark, base_dir).drop(*ROW_KEY).checkpoint(eager=True)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _saved(spark: SparkSession, path: str) -> bool:
    """Whether a complete model bundle is stored at ``path`` (any Hadoop file system)."""
    try:
        return spark.read.parquet(os.path.join(path, "complete")).count() > 0
    except AnalysisException:
        return False


def _save(spark: SparkSession, bundle: modeling.ModelBundle, path: str) -> None:
    """Save a model; a ``complete`` marker is written last, so one saved half way is never loaded."""
    bundle.save(path)
    spark.range(1).select(F.lit(dt.datetime.now(dt.timezone.utc)).alias("saved_at")).write.mode(
        "overwrite").parquet(os.path.join(path, "complete"))


def _saved_or_fitted(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> modeling.ModelBundle:
    """The model saved at ``path``, fitted on ``rows()`` and saved first where there is none."""
    if not _saved(spark, path):
        _save(spark, modeling.fit(rows()), path)
    return modeling.ModelBundle.load(spark, path)


def trained_model(spark: SparkSession, base_dir: str, train: DataFrame | None = None) -> modeling.ModelBundle:
    """The classifier fitted on the train split, loaded if this input was fitted before.

    The fit is seeded, so refitting the same input with the same parameters gives the
    same model; the saved copy only saves the time. Callers that hold the ``train`` split pass it on.
    """
    return _saved_or_fitted(spark, _model_dir(spark, base_dir),
                            lambda: splits(spark, base_dir)[0] if train is None else train)


def registered_model_path(out_dir: str, version: int) -> str:
    return os.path.join(out_dir, "models", MODEL_NAME, str(version))


def version_model(spark: SparkSession, base_dir: str, version: int, out_dir: str | None = None) -> modeling.ModelBundle:
    """The one model of a registered version, whichever job asks for it.

    It is the model saved under ``out_dir`` when the version was registered there. Versions without a saved
    model have a stand-in: the classifier fitted on the version's training snapshot.
    """
    if out_dir is not None and _saved(spark, registered_model_path(out_dir, version)):
        return modeling.ModelBundle.load(spark, registered_model_path(out_dir, version))

    def snapshot() -> DataFrame:
        rows = read_table(spark, base_dir, "reference_snapshot").where(F.col("model_version") == str(version))
        if rows.isEmpty():
            raise ValueError(f"version {version} has no training snapshot to fit a model on")
        return rows.checkpoint(eager=True)

    return _saved_or_fitted(spark, _model_dir(spark, base_dir, "reference_snapshot", f"version-{version}"), snapshot)


def register_model(spark: SparkSession, base_dir: str, out_dir: str, bundle: modeling.ModelBundle,
                   train: DataFrame, test: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Evaluate a fitted model on the test split and register it as the next Staging version.

    Writes under ``out_dir``: the model with its codes, a run record, the None and
    Staging registry events, the version's reference snapshot and the test log loss
    per boosting round. With ``as_of``, versions registered later aren't known yet.
    """
    version = int(next_version(spark, base_dir, as_of=as_of).first()["version"])
    run_id = uuid.uuid4().hex
    _save(spark, bundle, registered_model_path(out_dir, version))

    scored = modeling.score(bundle, test, keep=("id", CENSUS.label)).withColumnRenamed(CENSUS.label, "label")
    scored = scored.checkpoint(eager=True)
    auc = evaluation.roc_auc(scored, [], score="probability")
    acc = evaluation.accuracy(scored, [], score="probability")
    summary = acc.select(auc.select("auc").scalar().alias("test_auc"), F.col("accuracy").alias("test_accuracy"))
    result = summary.select(
        F.lit(MODEL_NAME).alias("model_name"), F.lit(version).alias("version"), F.lit(run_id).alias("run_id"),
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        test.agg(F.count(F.lit(1))).scalar().alias("test_rows"), "test_auc", "test_accuracy")
    result = result.checkpoint(eager=True)

    params = [(k, str(v)) for k, v in modeling.GBT_PARAMS.items()]
    run_record = result.select("run_id", "model_name", "version", "train_rows", "test_rows", "test_auc",
                               "test_accuracy", F.to_json(F.map_from_arrays(
                                   F.array(*[F.lit(k) for k, _ in params]),
                                   F.array(*[F.lit(v) for _, v in params]))).alias("params"))
    run_record.write.mode("append").parquet(os.path.join(out_dir, "runs"))

    events = read_table(spark, base_dir, "stage_events")
    now = dt.datetime.now(dt.timezone.utc)
    next_id = events.agg(F.coalesce(F.max("event_id"), F.lit(0))).scalar()
    registered = result.select(F.inline(F.array(
        F.struct((next_id + 1).alias("event_id"), F.lit("None").alias("stage"), F.lit(now).alias("event_time")),
        F.struct((next_id + 2).alias("event_id"), F.lit("Staging").alias("stage"),
                 F.lit(now + dt.timedelta(seconds=1)).alias("event_time")))), "model_name", "version", "run_id")
    registered.select("event_id", "model_name", "version", "stage", "run_id", "event_time") \
        .write.mode("append").parquet(os.path.join(out_dir, "stage_events"))

    snapshot = reference_sample(train, ["id"], SNAPSHOT_ROWS).select(
        F.lit(str(version)).alias("model_version"), *CENSUS.raw_order)
    (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_version").parquet(os.path.join(out_dir, "reference_snapshot")))

    losses = modeling.log_loss_by_round(bundle, test)
    spark.createDataFrame(losses, "round int, log_loss double").withColumn("run_id", F.lit(run_id)) \
        .write.mode("append").parquet(os.path.join(out_dir, "round_log_loss"))
    return result


def run_train_income_model(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Fit on the train split, evaluate on the test split, and register the next Staging version."""
    train, test = splits(spark, base_dir)
    return register_model(spark, base_dir, out_dir, trained_model(spark, base_dir, train), train, test)


def train_income_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the classifier, record the run and register it as the next Staging version."""
    return run_train_income_model(spark, base_dir, new_workspace(spark, "train"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain importance of each of the 14 model features, ranked (ties by name)."""
    trained_model(spark, base_dir)
    order = Window.orderBy(F.desc("importance"), "feature")  # one row per model feature
    return modeling.importance(spark, _model_dir(spark, base_dir)).withColumn("rank", F.row_number().over(order))


def score_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and positive probability for every row of the test feature table."""
    train, test = splits(spark, base_dir)
    bundle = trained_model(spark, base_dir, train)
    return modeling.score(bundle, test, keep=("id", CENSUS.label)).select(
        "id", CENSUS.label, "probability", "prediction")


def explain_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each feature raised or lowered the log-odds of every test row's probability."""
    train, test = splits(spark, base_dir)
    return explanations.explain(trained_model(spark, base_dir, train), _model_dir(spark, base_dir), test)


def evaluate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split metrics for each value of every categorical feature, and for the whole split."""
    train, test = splits(spark, base_dir)
    bundle = trained_model(spark, base_dir, train)
    scored = modeling.score(bundle, test).join(test.select("id", CENSUS.label, *CENSUS.categorical), "id")
    return evaluation.by_category(scored, CENSUS.categorical, CENSUS.label)


def log_loss_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split log loss after each boosting round."""
    train, test = splits(spark, base_dir)
    bundle = trained_model(spark, base_dir, train)
    return spark.createDataFrame(modeling.log_loss_by_round(bundle, test), "round int, log_loss double")


def promote_trained(spark: SparkSession, base_dir: str, out_dir: str, version: int, run_id: str,
                    as_of: dt.datetime | None = None) -> None:
    """Archive the Production version and promote ``version``, registered under ``out_dir``, in one write.

    With ``as_of``, the version then in Production is the one that gives way.
    """
    path = os.path.join(out_dir, "stage_events")
    registry_now = registry.current_stages(read_table(spark, base_dir, "stage_events"), as_of)
    decision = spark.createDataFrame([(MODEL_NAME, version, True)],
                                     "model_name string, staging_version int, should_promote boolean")
    runs = registry_now.select("model_name", "version", "run_id").unionByName(spark.createDataFrame(
        [(MODEL_NAME, version, run_id)], "model_name string, version int, run_id string"))
    last = spark.read.parquet(path).agg(F.max("event_id").alias("id"), F.max("event_time").alias("time")).first()
    events = registry.promotion_events(decision, registry_now).join(runs, ["model_name", "version"])
    events = events.select(
        (F.lit(last["id"]) + F.when(F.col("stage") == "Archived", 1).otherwise(2)).cast("long").alias("event_id"),
        "model_name", "version", "stage", "run_id",
        F.greatest(F.lit(dt.datetime.now(dt.timezone.utc)), F.lit(last["time"])).alias("event_time"))
    events.checkpoint(eager=True).coalesce(1).write.mode("append").parquet(path)


def auc_on(bundle: modeling.ModelBundle, rows: DataFrame) -> float | None:
    scored = modeling.score(bundle, rows, keep=("id", CENSUS.label))
    found = evaluation.roc_auc(scored, [], label=CENSUS.label, score="probability").first()
    return found["auc"] if found else None


def run_retrain_on_drift(spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.datetime = RETRAIN_AS_OF,
                         margin: float = 0.005,
                         fit: Callable[[DataFrame], modeling.ModelBundle] = modeling.fit) -> DataFrame:
    """Close the loop at the UTC midnight ``as_of``: on drift retrain, compare with Production, promote.

    Without drift nothing is fitted or written. With drift a new model is fitted on the census
    extract as it stands and registered as the next Staging version. It and the Production
    version's model score the same test split; a gain of at least ``margin`` archives Production
    and promotes the candidate in one write to ``out_dir/stage_events``.
    """
    check = drift_windows(spark, base_dir, as_of, as_of)[1].first()
    found = {"as_of": as_of, "production_version": check["reference_version"], "drift_score": check["drift_score"],
             "drift_detected": check["drift_detected"], "retrained": False, "promoted": False}
    if check["drift_detected"]:
        train, test = splits(spark, base_dir)
        trained = register_model(spark, base_dir, out_dir, fit(train), train, test, as_of).first()
        production = int(check["reference_version"])
        old, new = auc_on(version_model(spark, base_dir, production, out_dir), test), trained["test_auc"]
        gain = None if old is None or new is None else new - old
        found |= {"retrained": True, "candidate_version": trained["version"], "test_rows": trained["test_rows"],
                  "candidate_auc": new, "production_auc": old, "improvement": gain,
                  "promoted": gain is not None and gain >= margin}
        if found["promoted"]:
            promote_trained(spark, base_dir, out_dir, trained["version"], trained["run_id"], as_of)
    schema = ("as_of timestamp, production_version string, drift_score double, drift_detected boolean, "
              "retrained boolean, candidate_version int, test_rows long, candidate_auc double, production_auc double, "
              "improvement double, promoted boolean")
    rounded = {c: F.round(c, 6) for c in ("candidate_auc", "production_auc", "improvement")}
    return spark.createDataFrame([found], schema).withColumns(rounded)


def retrain_on_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the daily drift check fires: retrain, evaluate against Production, promote if better."""
    return run_retrain_on_drift(spark, base_dir, new_workspace(spark, "retrain"))
