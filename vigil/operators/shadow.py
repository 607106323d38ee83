"""Shadow scoring comparisons: Production and shadow predictions of the same request.

A pair is, for one request id, its production row and its shadow row with the
lowest log id each. Pairs come from one aggregate per request id (``min`` of a
struct led by the id), which combines map-side, so a hot request id never lands
whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.logs import is_shadow
from vigil.operators.running import default_buckets, running_totals
from vigil.spec import SHADOW_PREFIX


def shadow_pairs(log: DataFrame) -> DataFrame:
    """(request_id, ts, prod_id, production_version, shadow_version, prod_pred, shadow_pred).

    Only requests with both rows and non-null predictions in both are kept.
    """
    rows = log.where(F.col("request_id").isNotNull())
    shadow = is_shadow()
    first_prod = F.min(F.when(~shadow, F.struct("id", "timestamp", "prediction", "model_version")))
    first_shadow = F.min(F.when(shadow, F.struct("id", "prediction", "model_version")))
    pairs = rows.groupBy("request_id").agg(first_prod.alias("p"), first_shadow.alias("s"))
    pairs = pairs.where(F.col("p").isNotNull() & F.col("s").isNotNull()
                        & F.col("p.prediction").isNotNull() & F.col("s.prediction").isNotNull())
    return pairs.select(
        "request_id", F.col("p.timestamp").alias("ts"), F.col("p.id").alias("prod_id"),
        F.col("p.model_version").alias("production_version"),
        F.regexp_replace(F.col("s.model_version"), "^" + SHADOW_PREFIX + "v", "").alias("shadow_version"),
        F.col("p.prediction").alias("prod_pred"), F.col("s.prediction").alias("shadow_pred"))


def divergence(pairs: DataFrame, group_cols=()) -> DataFrame:
    """(group..., total_requests, divergent, divergence_rate); rate 0.0 when nothing compared."""
    differ = F.col("prod_pred") != F.col("shadow_pred")
    agg = pairs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("total_requests"),
                                         F.count_if(differ).alias("divergent"))
    rate = F.coalesce(F.try_divide(F.col("divergent").cast("double"), F.col("total_requests")), F.lit(0.0))
    return agg.select(*group_cols, "total_requests", "divergent", rate.alias("divergence_rate"))


def running_divergence(pairs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Cumulative divergence as of each pair, ordered by the production row's time, then id.

    Time buckets are quantiles of the pair times, so bursts of traffic spread evenly.
    """
    ordered = pairs.withColumn("_t", F.unix_micros("ts"))
    cum = running_totals(ordered, [], "_t",
                         {"total_requests": F.lit(1),
                          "divergent": (F.col("prod_pred") != F.col("shadow_pred")).cast("long")},
                         ties=["prod_id"], buckets=buckets or default_buckets(pairs.sparkSession),
                         balanced=True)
    return cum.select("request_id", "ts", F.col("total_requests").cast("long"),
                      F.col("divergent").cast("long"),
                      (F.col("divergent") / F.col("total_requests")).alias("divergence_rate"))
