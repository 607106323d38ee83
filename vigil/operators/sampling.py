"""Seeded, exact splits and samples that do not depend on partitioning.

Every choice is driven by ``uniform(seed, salt, key)`` of a row's key, so reruns pick
the same rows and a lost task recomputes them identically. Exact sizes come from
ranking rows by their draw with ``rank_by_uniform`` (buckets of [0, 1) spread the
ranking over many tasks) and comparing the rank with a quota.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.hashing import normal, uniform
from vigil.operators.running import rank_by_uniform


def stratum_quotas(df: DataFrame, label: str, share: float = 0.2) -> DataFrame:
    """(label, n, t, test_offset, train_offset): test quota per class by largest remainder.

    T = ceil(share * N); class c gets floor(T n_c / N), and the classes with the largest
    remainders get one more until T is reached (ties to the smaller label). Remainders
    are compared as exact integers. The windows here run over the class-count table,
    one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy()
    total = F.sum("n").over(w_all)
    staged = counts.select(label, "n", total.alias("_rows"),
                           F.ceil(total * F.lit(share)).cast("long").alias("_test_rows"))
    staged = staged.withColumns({
        "_base": F.expr("(cast(_test_rows as decimal(19,0)) * cast(n as decimal(18,0))) div _rows").cast("long"),
        "_rem": F.expr("(cast(_test_rows as decimal(19,0)) * cast(n as decimal(18,0))) % _rows")})
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label))
    staged = staged.withColumn("_pos", F.row_number().over(order))
    left = F.col("_test_rows") - F.sum("_base").over(w_all)
    staged = staged.withColumn("t", F.col("_base") + (F.col("_pos") <= left).cast("long"))
    by_label = Window.partitionBy().orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    return staged.select(label, "n", "t",
                         F.coalesce(F.sum("t").over(by_label), F.lit(0)).alias("test_offset"),
                         F.coalesce(F.sum(F.col("n") - F.col("t")).over(by_label), F.lit(0)).alias("train_offset"))


def stratified_split(df: DataFrame, label: str, key: Sequence[str], seed: int = 42,
                     share: float = 0.2) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``id`` (0 to size - 1 within each split).

    Rows are ranked within their class by a seeded draw of ``key``; the first t_c of
    class c are test rows. Ids follow from the rank and per-class offsets, so no second
    ranking is needed. The quota table has one row per class and is broadcast.
    """
    quotas = F.broadcast(stratum_quotas(df, label, share))
    ranked = rank_by_uniform(df.withColumn("_u", uniform(seed, "split", *key)), [label], "_u", list(key),
                             rank_col="_rank")
    joined = ranked.join(quotas, label)
    test = F.col("_rank") <= F.col("t")
    out = joined.withColumns({
        "split": F.when(test, "test").otherwise("train"),
        "id": F.when(test, F.col("test_offset") + F.col("_rank") - 1)
        .otherwise(F.col("train_offset") + F.col("_rank") - F.col("t") - 1).cast("long")})
    return out.drop("_u", "_rank", "n", "t", "test_offset", "train_offset")


def stratified_folds(df: DataFrame, label: str, key: Sequence[str], folds: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 to folds - 1), seeded; folds differ by at most one row in each value of ``label``."""
    drawn = df.withColumn("_u", uniform(seed, "fold", *key))
    ranked = rank_by_uniform(drawn, [label], "_u", list(key), rank_col="_rank")
    return ranked.withColumn("fold", F.pmod("_rank", F.lit(folds)).cast("int")).drop("_u", "_rank")


def sample_without_replacement(df: DataFrame, n: int, key: Sequence[str], seed: int = 42,
                               salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows, seeded: the n smallest draws of ``key`` (a bounded top-n)."""
    u = uniform(seed, salt, *key)
    return df.withColumn("_u", u).orderBy("_u", *key).limit(n).drop("_u")


def bootstrap_sample(df: DataFrame, n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly n rows drawn uniformly with replacement; adds ``draw`` (0 to n-1) as the row key.

    Source rows get dense positions 0..N-1 from a seeded ranking; draw i takes position
    floor(u_i * N), an equi-join. An empty source is an error.
    """
    spark = df.sparkSession
    ranked = rank_by_uniform(df.withColumn("_u", uniform(seed, "position", *key)), [], "_u", list(key),
                             rank_col="_pos")
    indexed = ranked.withColumn("_pos", F.col("_pos") - 1).drop("_u")
    size = df.agg(F.count(F.lit(1)).alias("N"))
    rows = F.when(size.scalar() == 0, F.raise_error(F.lit("cannot resample an empty table"))) \
        .otherwise(size.scalar())
    draws = spark.range(n).select(F.col("id").alias("draw")).withColumn(
        "_pos", F.floor(uniform(seed, "draw", "draw") * rows).cast("long"))
    return draws.join(indexed, "_pos").drop("_pos")


def perturb_numerics(df: DataFrame, columns: Sequence[str], key: Sequence[str], factor: float = 0.3,
                     seed: int = 42, clamps: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Add Normal(mean * f, sample_std * f) noise per column, floor at 0, truncate to int, clamp.

    Means and deviations are one aggregate over the input. Nulls stay null.
    """
    clamps = clamps or {}
    stats = df.agg(*[F.avg(c).alias(f"_mu_{c}") for c in columns],
                   *[F.stddev_samp(c).alias(f"_sd_{c}") for c in columns])
    out = df
    new = {}
    for c in columns:
        mu = stats.select(f"_mu_{c}").scalar()
        sd = F.coalesce(stats.select(f"_sd_{c}").scalar(), F.lit(0.0))
        noise = mu * factor + sd * factor * normal(seed, f"noise:{c}", *key)
        shifted = F.greatest(F.col(c) + noise, F.lit(0.0)).cast("int")
        if c in clamps:
            lo, hi = clamps[c]
            shifted = F.least(F.greatest(shifted, F.lit(lo)), F.lit(hi))
        new[c] = F.when(F.col(c).isNull(), F.lit(None)).otherwise(shifted).cast("int")
    if factor == 0:
        return out
    return out.withColumns(new)


def perturb_categoricals(df: DataFrame, pools: dict[str, Sequence[str]], key: Sequence[str],
                         factor: float = 0.3, seed: int = 42) -> DataFrame:
    """Replace every pooled column in exactly floor(N * f) seeded rows; adds ``perturbed``.

    The same rows are chosen for every column; each replacement is a uniform draw from
    that column's pool.
    """
    size = df.agg(F.count(F.lit(1)).alias("N")).scalar()
    k = F.floor(size * F.lit(factor))
    ranked = rank_by_uniform(df.withColumn("_u", uniform(seed, "perturb", *key)), [], "_u", list(key),
                             rank_col="_rank")
    chosen = F.col("_rank") <= k
    repl = {}
    for c, pool in pools.items():
        arr = F.array(*[F.lit(v) for v in pool])
        idx = (F.floor(uniform(seed, f"pool:{c}", *key) * len(pool)) + 1).cast("int")
        repl[c] = F.when(chosen, F.element_at(arr, idx)).otherwise(F.col(c))
    return ranked.withColumns(repl).withColumn("perturbed", chosen).drop("_u", "_rank")


