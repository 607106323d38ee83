"""Scoring raw requests with the registered model and logging them.

Requests count once per request id (the earliest delivery); accepted ones are
scored after the same cleaning and category codes as training, appended to the
inference log, and rejected ones go to a quarantine table with their reasons and
body. Appends skip request ids the log already holds in the same role, so a rerun logs nothing twice.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import utc_date
from vigil.operators import modeling, registry, requests
from vigil.operators.logs import is_shadow
from vigil.operators.running import default_buckets, running_totals
from vigil.operators.shadow import divergence, shadow_pairs
from vigil.plans.common import production_log
from vigil.plans.modeling import version_model
from vigil.sources.tables import read_table
from vigil.sources.workspace import new_workspace
from vigil.spec import CENSUS, MODEL_NAME, REQUEST_FIELDS, SHADOW_PREFIX

logger = logging.getLogger(__name__)

LOG_COLUMNS = ["request_id", "timestamp", *CENSUS.monitored, "prediction", "prediction_proba", "model_version",
               "income_label"]


def stage_version(spark: SparkSession, base_dir: str, stage: str, out_dir: str | None = None) -> int | None:
    """The highest version of the classifier now in ``stage``.

    Events that jobs have written under ``out_dir`` count along with the registry's.
    """
    events = read_table(spark, base_dir, "stage_events")
    written = None if out_dir is None else _stored(spark, os.path.join(out_dir, "stage_events"))
    if written is not None:
        events = events.unionByName(written)
    found = registry.version_in_stage(registry.current_stages(events), MODEL_NAME, stage).first()
    return found and int(found["version"])


def production_model(spark: SparkSession, base_dir: str,
                     out_dir: str | None = None) -> tuple[int, modeling.ModelBundle]:
    """The classifier's version in Production and its model; having none is an error."""
    version = stage_version(spark, base_dir, "Production", out_dir)
    if version is None:
        raise RuntimeError("no Production version to score with")
    return version, version_model(spark, base_dir, version, out_dir)


def accepted_requests(spark: SparkSession, base_dir: str, endpoint: str | None = None) -> DataFrame:
    """Parsed, defaulted requests that pass validation, one per request id."""
    raw = read_table(spark, base_dir, "prediction_requests")
    if endpoint is not None:
        raw = raw.where(F.col("endpoint") == endpoint)
    checked = requests.validate_requests(requests.first_delivery(raw))
    return checked.where("accepted").select("request_id", "received_at", "endpoint", *REQUEST_FIELDS)


def score_requests(bundle: modeling.ModelBundle, rows: DataFrame, version: F.Column) -> DataFrame:
    """Score parsed request rows: probability to 4 places, class at 0.5 unrounded, label text."""
    # The fields as parsed travel beside the cleaned ones, so they needn't be joined again.
    named = rows.where(F.col("request_id").isNotNull()).withColumn("_request", F.struct(*rows.columns))
    scored = modeling.score(bundle, named, keep=("_request",))
    return scored.select("_request.*", "probability", "prediction").select(
        "request_id", F.col("received_at").alias("timestamp"), *CENSUS.monitored, "prediction",
        F.round("probability", 4).alias("prediction_proba"), version.alias("model_version"),
        F.when(F.col("prediction") == 1, ">50K").otherwise("<=50K").alias("income_label"))


def score_and_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted requests scored by the Production model (one row per request id)."""
    version, bundle = production_model(spark, base_dir, out_dir)
    return score_requests(bundle, accepted_requests(spark, base_dir), F.lit(str(version)))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_to_log(scored: DataFrame, log_path: str) -> None:
    """Append scored rows not yet logged, with new ids after the log's maximum, by event date."""
    spark = scored.sparkSession
    stored = _stored(spark, log_path)
    fresh = scored
    start = F.lit(0).cast("long")
    if stored is not None:
        role = is_shadow().alias("_shadow")
        fresh = (scored.withColumn("_shadow", role)
                 .join(stored.select("request_id", role), ["request_id", "_shadow"], "left_anti").drop("_shadow"))
        start = F.coalesce(stored.agg(F.max("id")).scalar(), F.lit(-1)) + 1
    numbered = running_totals(fresh.withColumn("_t", F.unix_micros("timestamp")), [], "_t", {"_n": F.lit(1)},
                              ties=["request_id"], buckets=default_buckets(spark), balanced=True)
    (numbered.withColumn("id", (start + F.col("_n") - 1).cast("long")).drop("_t", "_n")
     .withColumn("event_date", utc_date("timestamp"))
     .write.mode("append").partitionBy("event_date").parquet(log_path))


def quarantine(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write rejected requests with their reasons and original body, once per request id."""
    raw = requests.first_delivery(read_table(spark, base_dir, "prediction_requests"))
    rejected = requests.validate_requests(raw).where(~F.col("accepted")).select(
        "request_id", "received_at", "endpoint", "reasons", "body")
    stored = _stored(spark, path)
    if stored is not None:
        rejected = rejected.join(stored.select("request_id"), "request_id", "left_anti")
    rejected.write.mode("append").parquet(path)


def run_score_and_log_requests(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Score, append to ``out_dir/inference_log`` and quarantine rejects; return the logged rows.

    A version that was registered and promoted under ``out_dir`` serves from its saved model.
    """
    scored = score_and_log(spark, base_dir, out_dir).checkpoint(eager=True)
    log_path = os.path.join(out_dir, "inference_log")
    append_to_log(scored, log_path)
    quarantine(spark, base_dir, os.path.join(out_dir, "quarantine"))
    logged = spark.read.parquet(log_path)
    return logged.join(scored.select("request_id"), "request_id", "left_semi").select(*LOG_COLUMNS)


def score_and_log_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw requests, score accepted ones with Production, log them, quarantine the rest."""
    return run_score_and_log_requests(spark, base_dir, new_workspace(spark, "score-log"))


def run_shadow_score_requests(spark: SparkSession, base_dir: str, out_dir: str, production: modeling.ModelBundle,
                              shadow: modeling.ModelBundle | None) -> DataFrame:
    """Score accepted /shadow requests with both models, log both and update the divergence.

    Production rows are computed and logged first. Whatever then fails in the shadow model is
    logged as a warning and leaves them as they are; without a Staging version or a shadow model
    they are all there is. The divergence so far goes to ``out_dir/shadow_divergence``.
    """
    rows = accepted_requests(spark, base_dir, endpoint="/shadow").checkpoint(eager=True)
    log_path = os.path.join(out_dir, "inference_log")
    columns = ["request_id", "role", "model_version", "prediction", "prediction_proba"]
    serving = stage_version(spark, base_dir, "Production", out_dir)
    if serving is None:
        raise RuntimeError("no Production version to score with")
    served = score_requests(production, rows, F.lit(str(serving))).checkpoint(eager=True)
    append_to_log(served, log_path)
    answer = served.withColumn("role", F.lit("production")).select(*columns)
    staging = stage_version(spark, base_dir, "Staging", out_dir)
    if shadow is None or staging is None:
        return answer
    try:
        version = F.lit(f"{SHADOW_PREFIX}v{staging}")
        compared = score_requests(shadow, rows, version).checkpoint(eager=True)
        append_to_log(compared, log_path)
        counters = divergence(shadow_pairs(spark.read.parquet(log_path)))
        counters.write.mode("overwrite").parquet(os.path.join(out_dir, "shadow_divergence"))
    except Exception:  # any fault of the candidate, which must never hold up Production
        logger.warning("shadow scoring failed; Production rows stand", exc_info=True)
        return answer
    return answer.unionByName(compared.withColumn("role", F.lit("shadow")).select(*columns))


def shadow_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production and shadow scores of each accepted /shadow request, both logged."""
    staging = stage_version(spark, base_dir, "Staging")
    shadow = None
    if staging is not None:
        try:
            shadow = version_model(spark, base_dir, staging)
        except ValueError:
            logger.warning("no shadow model; only Production answers", exc_info=True)
    return run_shadow_score_requests(spark, base_dir, new_workspace(spark, "shadow-score"),
                                     production_model(spark, base_dir)[1], shadow)


def replay(rows: DataFrame, production: modeling.ModelBundle, candidate: modeling.ModelBundle) -> DataFrame:
    """How many rows (unique ``id``) fall in each pair of classes of two models; four rows, empty pairs included."""
    scored = rows.where(F.col("id").isNotNull()).select(F.struct(*rows.columns).alias("_row"), *rows.columns)
    kept = ["_row"]
    for name, model in (("production", production), ("candidate", candidate)):
        # The row travels along with its scores, so the two models' scores needn't be joined.
        scored = modeling.score(model, scored, keep=tuple(kept)).withColumnsRenamed(
            {c: f"{name}_{c}" for c in ("probability", "prediction")})
        kept += [f"{name}_probability", f"{name}_prediction"]
        scored = scored.select("_row.*", *kept)
    pair = ["production_prediction", "candidate_prediction"]
    counts = scored.groupBy(*pair).agg(
        F.count("*").alias("n"), F.avg(F.col("candidate_probability") - F.col("production_probability")).alias("mean_change"))
    counts = counts.checkpoint(eager=True)
    either = F.array(F.lit(0), F.lit(1))
    pairs = rows.sparkSession.range(1).select(F.explode(either).alias(pair[0])).select(
        pair[0], F.explode(either).alias(pair[1]))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return pairs.join(counts, pair, "left").select(
        *pair, n.alias("predictions"), F.try_divide(n, counts.agg(F.sum("n")).scalar()).alias("share"), "mean_change")


def replay_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which logged decisions the newest Staging version would change, before it is promoted."""
    production, candidate = (stage_version(spark, base_dir, stage) for stage in ("Production", "Staging"))
    if production is None or candidate is None:
        raise ValueError("replaying needs a Production and a Staging version")
    compared = replay(production_log(spark, base_dir).select("id", *CENSUS.monitored),
                      version_model(spark, base_dir, production), version_model(spark, base_dir, candidate))
    return compared.select(F.lit(production).alias("production_version"), F.lit(candidate).alias("candidate_version"),
                           *compared.columns)
