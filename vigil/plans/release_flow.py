"""The whole way of a release: from the raw census extract to answered requests."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import features, modeling, quality, sampling
from vigil.operators.repair import repair
from vigil.plans.modeling import auc_on, promote_trained, register_model, version_model
from vigil.plans.scoring import run_score_and_log_requests, stage_version
from vigil.plans.training import ROW_KEY, SEED, TEST_SHARE, ingested_census, run_repair_census, write_splits
from vigil.sources.workspace import new_workspace
from vigil.spec import CENSUS, MODEL_NAME

RESULT = ("raw_rows long, valid_rows long, failed_checks array<string>, train_rows long, test_rows long, "
          "candidate_version int, candidate_auc double, production_version int, production_auc double, "
          "promoted boolean, serving_version int, requests long, positives long")


def run_release_from_raw(spark: SparkSession, base_dir: str, out_dir: str, margin: float = 0.005,
                         fit: Callable[[DataFrame], modeling.ModelBundle] = modeling.fit) -> DataFrame:
    """Repair, check, split, train, compare with Production, promote if better, then answer the requests.

    Everything is written under ``out_dir``: repaired and quarantined rows, feature tables, the candidate with
    its registry events and snapshot, the decision as a dated report, and the inference log. Rows that fail a
    quality check end the run before anything but the repaired and quarantined rows is written.
    """
    repaired = run_repair_census(spark, base_dir, out_dir)
    sizes = repaired.agg(F.count("*").alias("raw_rows"), F.count_if("accepted").alias("valid_rows")).first()
    checked = quality.run_suite(repaired.where("accepted").drop("accepted", "problems")).where("not success")
    failed = sorted(f"{r['check']}/{r['column']}" for r in checked.collect())
    found = sizes.asDict() | {"failed_checks": failed, "promoted": False}
    if failed:
        return spark.createDataFrame([found], RESULT)

    # The split goes by each row's place in the extract, which the repaired files don't keep.
    valid = repair(ingested_census(spark, base_dir, keep_key=True)).where("accepted").drop("accepted", "problems")
    split = sampling.stratified_split(features.clean_features(valid), CENSUS.label, ROW_KEY, SEED, TEST_SHARE)
    written = write_splits(split.drop(*ROW_KEY), out_dir)
    train, test = (written.where(F.col("split") == name) for name in ("train", "test"))
    production = stage_version(spark, base_dir, "Production")
    candidate = register_model(spark, base_dir, out_dir, fit(train), train, test).first()
    old = 0.0 if production is None else auc_on(version_model(spark, base_dir, production, out_dir), test)
    new = candidate["test_auc"]
    better = None not in (old, new) and new - old >= margin
    decision = {"model_name": MODEL_NAME, "candidate_version": candidate["version"], "candidate_auc": new,
                "production_version": production, "production_auc": old, "promoted": better}
    spark.createDataFrame([decision], "model_name string, candidate_version int, candidate_auc double, "
                                      "production_version int, production_auc double, promoted boolean") \
        .write.mode("overwrite").json(os.path.join(
            out_dir, "evaluation", f"report_date={dt.datetime.now(dt.timezone.utc).date()}"))
    if better:
        promote_trained(spark, base_dir, out_dir, candidate["version"], candidate["run_id"])

    answered = run_score_and_log_requests(spark, base_dir, out_dir).agg(
        F.count("*").alias("requests"), F.count_if(F.col("prediction") == 1).alias("positives")).first()
    del decision["model_name"]
    found |= decision | answered.asDict() | {
        "train_rows": candidate["train_rows"], "test_rows": candidate["test_rows"],
        "serving_version": stage_version(spark, base_dir, "Production", out_dir)}
    return spark.createDataFrame([found], RESULT).withColumns(
        {c: F.round(c, 6) for c in ("candidate_auc", "production_auc")})


def release_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw extract to served requests in one run, with a new version if it is better."""
    return run_release_from_raw(spark, base_dir, new_workspace(spark, "release"))
