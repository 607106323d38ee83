"""Which groups of people a shift of a numeric column comes from.

Every value of a categorical feature is a segment. Many segments hold few rows, where the asymptotic
Kolmogorov-Smirnov test is off, so their p-values are exact. Both sides are counted per segment, column
and value in one aggregate; the tests read only these counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.stats import p_value, small_sample_ks_p
from vigil.functions.text import clean_category
from vigil.operators import drift, logs
from vigil.operators.running import running_totals
from vigil.plans.common import UTC, WINDOW_DAYS, log_rows, production_snapshot
from vigil.sources.workspace import materialize
from vigil.spec import CENSUS

AS_OF = dt.datetime(2026, 7, 27, tzinfo=UTC)
#: Most values on either side for which the p-value is exact.
EXACT_ROWS = 10_000
KEYS = ["feature", "value", "column"]


def segment_counts(reference: DataFrame, current: DataFrame) -> DataFrame:
    """(feature, value, column, num, n_ref, n_cur); missing numbers are counted under a null ``num``."""
    segments = [F.struct(F.lit(c).alias("feature"), clean_category(F.col(c)).alias("value"))
                for c in CENSUS.monitored_categorical]
    numbers = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("num")) for c in CENSUS.monitored_numeric]
    side = lambda df, is_ref: df.select(F.lit(is_ref).alias("is_ref"), *CENSUS.monitored)
    rows = side(reference, True).unionByName(side(current, False))
    cells = (rows.select("is_ref", F.array(*numbers).alias("_numbers"), F.inline(F.array(*segments)))
             .select("is_ref", "feature", "value", F.inline("_numbers")))
    finite = F.when(~F.isnan("num") & (F.abs("num") != float("inf")), F.col("num"))
    return cells.withColumn("num", finite).groupBy(*KEYS, "num").agg(
        F.count_if("is_ref").alias("n_ref"), F.count_if(~F.col("is_ref")).alias("n_cur"))


def segment_drift(reference: DataFrame, current: DataFrame, exact_rows: int = EXACT_ROWS) -> DataFrame:
    """KS test of every numeric column within every segment that occurs on both sides.

    Verdicts allow for the number of tests (Bonferroni). Where a side has no values, ``statistic``,
    ``p_value`` and ``drifted`` are null.
    """
    counts = materialize(segment_counts(reference, current))
    known = F.col("num").isNotNull()
    sizes = (counts.groupBy(*KEYS).agg(
        F.sum("n_ref").alias("_r"), F.sum("n_cur").alias("_c"),
        F.coalesce(F.sum(F.when(known, F.col("n_ref"))), F.lit(0)).alias("n_ref"),
        F.coalesce(F.sum(F.when(known, F.col("n_cur"))), F.lit(0)).alias("n_cur"))
        .where("_r > 0 and _c > 0").drop("_r", "_c"))
    totals = running_totals(counts.where(known), KEYS, "num", {"_below_ref": "n_ref", "_below_cur": "n_cur"})
    gap = F.abs(F.col("_below_ref") / F.col("n_ref") - F.col("_below_cur") / F.col("n_cur"))
    statistics = (totals.drop("n_ref", "n_cur").join(sizes.where("n_ref > 0 and n_cur > 0"), KEYS)
                  .groupBy(*KEYS).agg(F.max(gap).alias("statistic")))
    # Exact p-values take up to a second each, so the segments are spread over all tasks.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sizes.join(statistics, KEYS, "left").repartition(tasks, *KEYS)
    n, m = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    small = (F.greatest("n_ref", "n_cur") <= exact_rows)
    tested = materialize(
        rows.withColumn("_exact", small_sample_ks_p(F.when(small, F.col("statistic")), n, m))
        .withColumn("_limit", p_value(F.lit(drift.KS), F.when(~small, F.col("statistic")), n, m, F.lit(0.0)))
        .withColumn("p_value", F.coalesce("_exact", "_limit")).drop("_exact", "_limit"))
    tests = tested.agg(F.count("p_value")).scalar()
    return tested.select(*KEYS, "n_ref", "n_cur", "statistic", F.round("p_value", 6).alias("p_value"),
                         (F.col("p_value") * tests <= drift.P_VALUE_THRESHOLD).alias("drifted"))


def drift_by_segment(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                     days: int = WINDOW_DAYS) -> DataFrame:
    """Numeric drift of the week before ``as_of`` within every value of every categorical feature."""
    week = logs.since(log_rows(spark, base_dir), as_of, days, upper=True)
    return segment_drift(production_snapshot(spark, base_dir, as_of), logs.unique_ids(logs.production_rows(week)))
