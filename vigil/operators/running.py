"""Running totals and ranks over an ordered key without a single-task window.

A window ordered over a whole group runs in one task, however large the group.
``running_totals`` instead cuts each group's order key into ranges (buckets),
totals every bucket with a distributed aggregate, turns the small bucket table into
running offsets, and finishes with a window partitioned by (group, bucket). Each
task sees one bucket, so the work spreads across the cluster. Buckets are equal
width over the exact per-group range (deterministic, no sampling), or fixed
intervals of [0, 1) for keys that are already uniform draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_rt_bucket"
_LO = "_rt_lo"
_HI = "_rt_hi"
_BMIN = "_rt_bmin"
_NEXT_B = "_rt_next_bmin"
_G = "_rt_group"
_EDGES = "_rt_edges"


def _bucket_expr(order: Column, buckets: int, uniform: bool) -> Column:
    if uniform:
        return F.least(F.floor(order * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    lo, hi = F.col(_LO), F.col(_HI)
    span = (order.cast("double") - lo.cast("double")) / (hi.cast("double") - lo.cast("double"))
    return F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor(span * F.lit(buckets)), F.lit(buckets - 1))).cast("int")


def default_buckets(spark, minimum: int = 64) -> int:
    """Buckets for row-level inputs: four per shuffle partition, at least ``minimum``."""
    return max(minimum, 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _quantile_buckets(data: DataFrame, order_col: str, buckets: int) -> DataFrame:
    cuts = data.approxQuantile(order_col, [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))
    if not cuts:  # no rows, or no values to order by
        return data.withColumn(_B, F.lit(0))
    splits = [float("-inf"), *sorted({float(c) for c in cuts if c is not None}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol=_B, handleInvalid="keep").transform(
        data.withColumn(order_col, F.col(order_col).cast("double"))).withColumn(_B, F.col(_B).cast("int"))


def _group_quantile_buckets(data: DataFrame, groups: list[str], order_col: str, buckets: int) -> DataFrame:
    """Buckets between approximate quantiles of each group's own keys: one short array per group."""
    shares = F.array(*(F.lit(i / buckets) for i in range(1, buckets)))
    edges = data.groupBy(*groups).agg(F.percentile_approx(F.col(order_col).cast("double"), shares, 20 * buckets).alias(_EDGES))
    below = F.size(F.filter(_EDGES, lambda edge: edge < F.col(order_col)))
    return data.join(edges, groups).withColumn(_B, F.greatest(below, F.lit(0))).drop(_EDGES)


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   sums: dict[str, str | Column], *, ties: Sequence[str] = (),
                   next_value: str | None = None, buckets: int = 64,
                   uniform: bool = False, balanced: bool = False) -> DataFrame:
    """Add inclusive running sums per group, ordered by ``order_col`` then ``ties``.

    ``sums`` maps each output column to the expression it accumulates. ``next_value``,
    if given, names a column holding the order value of the following row in the group
    (null on the last row). ``order_col`` must be numeric. Buckets are equal-width over
    each group's range by default; with ``uniform`` the key is a draw in [0, 1) and
    buckets are fixed intervals; with ``balanced`` bucket edges are approximate quantiles
    of each group's keys, so a burst of equal-ish keys cannot pile onto one task. The
    quantile cut points are one small list of ``buckets`` values per group.
    """
    groups = list(group_cols)
    data = df
    if not groups:
        data = data.withColumn(_G, F.lit(0))
        groups = [_G]
    order = F.col(order_col)
    staged = {f"_rt_v_{name}": expr for name, expr in sums.items()}
    data = data.withColumns({k: (F.col(v) if isinstance(v, str) else v) for k, v in staged.items()})
    if balanced and not group_cols:
        data = _quantile_buckets(data, order_col, buckets)
        uniform = True
    elif balanced:
        data = _group_quantile_buckets(data, groups, order_col, buckets)
        uniform = True
    elif not uniform and not group_cols:
        data = data.withColumns({_LO: data.agg(F.min(order)).scalar(), _HI: data.agg(F.max(order)).scalar()})
    elif not uniform:
        bounds = data.groupBy(*groups).agg(F.min(order).alias(_LO), F.max(order).alias(_HI))
        data = data.join(bounds, groups)
    if _B not in data.columns:
        data = data.withColumn(_B, _bucket_expr(order, buckets, uniform))

    totals = data.groupBy(*groups, _B).agg(
        *[F.sum(k).alias(k) for k in staged], F.min(order).alias(_BMIN))
    before = Window.partitionBy(*groups).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, _B,
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"{k}_off") for k in staged],
        F.lead(_BMIN).over(Window.partitionBy(*groups).orderBy(_B)).alias(_NEXT_B))

    data = data.join(offsets, groups + [_B])
    within = Window.partitionBy(*groups, _B).orderBy(order, *[F.col(t) for t in ties])
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {name: F.col(f"{k}_off") + F.sum(k).over(upto)
             for name, k in zip(sums, staged)}
    if next_value:
        added[next_value] = F.coalesce(F.lead(order).over(within), F.col(_NEXT_B))
    data = data.withColumns(added)
    drop = [_B, _NEXT_B, *staged, *[f"{k}_off" for k in staged]]
    if not uniform:
        drop += [_LO, _HI]
    if _G in data.columns:
        drop.append(_G)
    return data.drop(*drop)


def rank_by_uniform(df: DataFrame, group_cols: Sequence[str], u_col: str,
                    ties: Sequence[str], rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """Row number (from 1) within each group ordered by a uniform draw, then ``ties``.

    Draws are uniform, so fixed-width buckets hold equal shares of each group's rows.
    """
    buckets = buckets or default_buckets(df.sparkSession)
    return running_totals(df, group_cols, u_col, {rank_col: F.lit(1)}, ties=ties,
                          buckets=buckets, uniform=True).withColumn(
        rank_col, F.col(rank_col).cast("long"))


def slices(df: DataFrame, group_cols: Sequence[str], order_col: str, size: int, out: str) -> DataFrame:
    """Add ``out``: each group's rows in order of ``order_col``, cut into slices of ``size`` rows from 0."""
    placed = running_totals(df, group_cols, order_col, {out: F.lit(1)}, balanced=True)
    return placed.withColumn(out, F.floor((F.col(out) - 1) / size))
