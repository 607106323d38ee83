"""Distribution drift between a reference sample and current traffic.

Every test derives from one **count table** ``(group..., column, value, num, n_ref,
n_cur)``: the count of each distinct non-null value of each monitored column on the
reference side and the current side. Building it is the only pass over row-level
data (an explode feeding a partially aggregated group-by, so hot values are combined
before the shuffle). The tests then work on that much smaller table:

* Jensen-Shannon and chi-square are sums of per-value terms (distributed aggregates);
* Wasserstein and Kolmogorov-Smirnov need CDFs, built with ``running_totals``;
* the z-test compares the share of the first value in ascending order.

``group`` columns (a window's ``as_of``, a model version, ...) let one plan answer
many drift checks at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.stats import normal_two_sided_p, p_value
from vigil.operators.running import running_totals

WASSERSTEIN, JENSEN_SHANNON, KS, CHI_SQUARE, Z_TEST = (
    "wasserstein", "jensen_shannon", "ks", "chi_square", "z_test")
DISTANCE_THRESHOLD = 0.1
P_VALUE_THRESHOLD = 0.05
LARGE_REFERENCE = 1000


def log_bin(c: Column, width: float = 0.01, exact_below: float = 100.0) -> Column:
    """Summarise a number: exact below ``exact_below`` in magnitude, else the centre of its
    log-scale bin of relative width ``width`` (about 1%), so a column has a bounded number of
    distinct summaries whatever its range."""
    mag = F.abs(c.cast("double"))
    centre = F.signum(c) * F.exp(F.round(F.ln(mag) / width) * width)
    return F.when(mag < exact_below, c.cast("double")).otherwise(centre)


def value_counts(df: DataFrame, columns: Sequence[str], numeric: Sequence[str],
                 group_cols: Sequence[str] = (), count: Column | None = None,
                 summarize: bool = False) -> DataFrame:
    """(group..., column, value, num, n): count of each non-null value of each column.

    ``value`` is the value as text (integers in plain decimal); ``num`` its numeric value for
    numeric columns. NaN and infinities are dropped like nulls. ``count`` weights rows
    (default 1), which lets pre-aggregated inputs be recounted. With ``summarize`` numeric
    values are replaced by their ``log_bin`` so the table stays small for any range.
    """
    num_set = set(numeric)
    weight = F.lit(1).cast("long") if count is None else count.cast("long")

    def cell(c: str) -> Column:
        if c in num_set and summarize:
            b = log_bin(F.col(c))
            return F.struct(F.lit(c).alias("column"), b.cast("string").alias("value"), b.alias("num"))
        num = F.col(c).cast("double") if c in num_set else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), num.alias("num"))

    cells = [cell(c) for c in columns]
    exploded = df.select(*group_cols, weight.alias("_w"), F.inline(F.array(*cells)))
    finite = F.col("num").isNull() | (~F.isnan("num") & (F.abs("num") != F.lit(float("inf"))))
    return (exploded.where(F.col("value").isNotNull() & finite)
            .groupBy(*group_cols, "column", "value", "num").agg(F.sum("_w").alias("n")))


def count_table(ref_counts: DataFrame, cur_counts: DataFrame,
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge reference and current value counts: one row per value seen on either side."""
    keys = [*group_cols, "column", "value", "num"]
    zero = F.lit(0).cast("long")
    both = (ref_counts.select(*keys, F.col("n").alias("n_ref"), zero.alias("n_cur"))
            .unionByName(cur_counts.select(*keys, zero.alias("n_ref"), F.col("n").alias("n_cur"))))
    return both.groupBy(*keys).agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))


def two_proportion_z(x: Column, n: Column, y: Column, m: Column) -> Column:
    """Pooled two-proportion z statistic of x/n against y/m; 0 when the pooled share is 0 or 1."""
    pooled = (x + y) / (n + m)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise((x / n - y / m) / se)


def select_tests(ct: DataFrame, numeric: Sequence[str], group_cols: Sequence[str] = (),
                 large_reference: int = LARGE_REFERENCE) -> DataFrame:
    """(group..., column, column_type, n_ref, k, test) for each column in the count table."""
    g = list(group_cols)
    is_num = F.col("column").isin(list(numeric))
    t = ct.groupBy(*g, "column").agg(F.sum("n_ref").alias("n_ref"), F.count(F.lit(1)).alias("k"))
    big = F.col("n_ref") > large_reference
    many = is_num & (F.col("k") > 5)
    test = (F.when(big & many, WASSERSTEIN).when(big, JENSEN_SHANNON).when(many, KS)
            .when(F.col("k") > 2, CHI_SQUARE).otherwise(Z_TEST))
    return t.select(*g, "column",
                    F.when(is_num, "numeric").otherwise("categorical").alias("column_type"),
                    "n_ref", "k", test.alias("test"))


def column_grid(groups: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """Every (group..., column) pair for the groups present in ``groups``."""
    return groups.select(*group_cols).distinct().select(
        *group_cols, F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))


def column_statistics(ct: DataFrame, numeric: Sequence[str], group_cols: Sequence[str] = (),
                      buckets: int = 64) -> DataFrame:
    """Every test's raw statistic per (group..., column), from three passes over the count table.

    Pass 1 totals each column (sizes, distinct count, reference mean, first value, unseen
    values); pass 2 sums per-value terms against those totals (Jensen-Shannon, chi-square,
    reference spread); pass 3 builds CDFs of numeric columns with ``running_totals``
    (Wasserstein, KS). Columns: n_ref, n_cur, k, js, chi_stat, unseen, wasserstein, ks_stat, z.
    """
    g = list(group_cols)
    keys = [*g, "column"]
    is_num = F.col("column").isin(list(numeric))
    pair = F.struct("n_ref", "n_cur")
    totals = ct.groupBy(*keys).agg(
        F.sum("n_ref").alias("N"), F.sum("n_cur").alias("M"), F.count(F.lit(1)).alias("k"),
        F.try_divide(F.sum(F.col("n_ref") * F.col("num")), F.sum("n_ref")).alias("ref_mean"),
        F.when(F.first(is_num), F.min_by(pair, F.col("num"))).otherwise(F.min_by(pair, F.col("value"))).alias("f"),
        F.max((F.col("n_ref") == 0) & (F.col("n_cur") > 0)).alias("unseen"))
    usable = (F.col("N") > 0) & (F.col("M") > 0)
    t = ct.join(totals.select(*keys, "N", "M", "ref_mean"), keys)
    p = F.try_divide("n_ref", "N")
    q = F.try_divide("n_cur", "M")
    a = (p + q) / 2
    js_term = (F.when(F.col("n_ref") > 0, p * F.ln(p / a)).otherwise(0.0)
               + F.when(F.col("n_cur") > 0, q * F.ln(q / a)).otherwise(0.0))
    expected = p * F.col("M")
    chi_term = F.when(F.col("n_ref") > 0, (F.col("n_cur") - expected) ** 2 / expected).otherwise(0.0)
    terms = t.groupBy(*keys).agg(
        F.sum(F.when(usable, js_term)).alias("_js"), F.sum(F.when(usable, chi_term)).alias("chi_stat"),
        F.sum(F.col("n_ref") * (F.col("num") - F.col("ref_mean")) ** 2).alias("_ss"))
    cum = running_totals(ct.where(is_num), keys, "num", {"_cr": F.col("n_ref"), "_cc": F.col("n_cur")},
                         next_value="_next", buckets=buckets)
    cum = cum.join(totals.select(*keys, "N", "M"), keys).where(usable)
    gap = F.abs(F.col("_cr") / F.col("N") - F.col("_cc") / F.col("M"))
    cdf = cum.groupBy(*keys).agg(
        F.sum(F.coalesce(gap * (F.col("_next") - F.col("num")), F.lit(0.0))).alias("_w"),
        F.max(gap).alias("ks_stat"))
    stats = totals.join(terms, keys).join(cdf, keys, "left")
    z = two_proportion_z(F.col("f.n_ref").cast("double"), F.col("N").cast("double"),
                         F.col("f.n_cur").cast("double"), F.col("M").cast("double"))
    std = F.sqrt(F.col("_ss") / F.col("N"))
    return stats.select(
        *keys, F.col("N").alias("n_ref"), F.col("M").alias("n_cur"), "k",
        F.when(usable, F.sqrt(F.greatest(F.col("_js") / 2, F.lit(0.0)))).alias("js"),
        F.when(usable, F.col("chi_stat")).alias("chi_stat"), "unseen",
        F.when(usable, F.col("_w") / F.greatest(std, F.lit(0.001))).alias("wasserstein"),
        F.when(usable, F.col("ks_stat")).alias("ks_stat"), F.when(usable, z).alias("z"))


def scored_tests(stats: DataFrame) -> DataFrame:
    """Add p-values to ``column_statistics`` rows: ks_p, chi_p (0 when a value is unseen) and z_p."""
    n, m = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    dof = (F.col("k") - 1).cast("double")
    return stats.withColumns({
        "ks_p": p_value(F.lit(KS), F.col("ks_stat"), n, m, dof),
        "chi_p": F.when(F.col("unseen") & F.col("chi_stat").isNotNull(), F.lit(0.0)).otherwise(
            p_value(F.lit(CHI_SQUARE), F.col("chi_stat"), n, m, dof)),
        "z_p": p_value(F.lit(Z_TEST), F.col("z"), n, m, dof)})


def drift_table(ct: DataFrame, columns: Sequence[str], numeric: Sequence[str],
                groups: DataFrame | None = None, group_cols: Sequence[str] = (),
                large_reference: int = LARGE_REFERENCE, buckets: int = 64) -> DataFrame:
    """One row per (group..., column): column_type, test, score, threshold, drifted.

    The test follows the column's type, the reference size and the distinct count; the
    score is the distance (Wasserstein, Jensen-Shannon) or the p-value (KS, chi-square,
    z-test). A column with no value on one side gets a null score and verdict. ``groups``
    lists the groups to report (default: those in the count table).
    """
    g = list(group_cols)
    keys = [*g, "column"]
    num_set = set(numeric)
    stats = column_statistics(ct, numeric, g, buckets)
    is_num = F.col("column").isin(list(num_set))
    big = F.col("n_ref") > large_reference
    many = is_num & (F.col("k") > 5)
    test = (F.when(big & many, WASSERSTEIN).when(big, JENSEN_SHANNON).when(many, KS)
            .when(F.col("k") > 2, CHI_SQUARE).otherwise(Z_TEST))
    stats = stats.withColumn("test", test)
    statistic = (F.when(F.col("test") == KS, F.col("ks_stat")).when(F.col("test") == CHI_SQUARE, F.col("chi_stat"))
                 .when(F.col("test") == Z_TEST, F.col("z")))
    pv = p_value(F.col("test"), statistic, F.col("n_ref").cast("double"), F.col("n_cur").cast("double"),
                 (F.col("k") - 1).cast("double"))
    score = (F.when(F.col("test") == WASSERSTEIN, F.col("wasserstein"))
             .when(F.col("test") == JENSEN_SHANNON, F.col("js"))
             .when((F.col("test") == CHI_SQUARE) & F.col("unseen") & F.col("chi_stat").isNotNull(), F.lit(0.0))
             .otherwise(pv))
    is_distance = F.col("test").isin(WASSERSTEIN, JENSEN_SHANNON)
    threshold = F.when(is_distance, F.lit(DISTANCE_THRESHOLD)).otherwise(F.lit(P_VALUE_THRESHOLD))
    scored = stats.select(*keys, "test", score.alias("score"), threshold.alias("threshold"))
    drifted = (F.when(F.col("score").isNull(), F.lit(None).cast("boolean"))
               .when(F.col("test").isin(WASSERSTEIN, JENSEN_SHANNON), F.col("score") >= F.col("threshold"))
               .when(F.col("test") == KS, F.col("score") <= F.col("threshold"))
               .otherwise(F.col("score") < F.col("threshold")))
    scored = scored.withColumn("drifted", drifted)
    base = column_grid(groups if groups is not None else ct, columns, g) if g else \
        ct.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))
    ctype = F.when(F.col("column").isin(list(num_set)), "numeric").otherwise("categorical")
    return (base.join(scored, keys, "left")
            .select(*keys, ctype.alias("column_type"), "test", "score", "threshold", "drifted"))


def drift_summary(table: DataFrame, group_cols: Sequence[str] = (),
                  share_threshold: float = 0.15) -> DataFrame:
    """(group..., total_columns, drifted_columns, drift_score, drift_detected) per group.

    total_columns counts columns with a score; the share of drifted ones is rounded to 6
    places for output, while the verdict uses the unrounded share, strictly above the
    threshold. No scored column gives 0.0 and false.
    """
    agg = table.groupBy(*group_cols).agg(
        F.count("score").cast("int").alias("total_columns"),
        F.count_if(F.col("drifted")).cast("int").alias("drifted_columns"))
    share = F.try_divide(F.col("drifted_columns").cast("double"), F.col("total_columns"))
    return agg.select(*group_cols, "total_columns", "drifted_columns",
                      F.round(F.coalesce(share, F.lit(0.0)), 6).alias("drift_score"),
                      F.coalesce(share > share_threshold, F.lit(False)).alias("drift_detected"))


def distributions(ct: DataFrame, numeric: Sequence[str], group_cols: Sequence[str] = (),
                  bins: int = 10) -> DataFrame:
    """Side-by-side distributions: value counts for strings, equal-width bins for numbers.

    A numeric bin b covers [lo + (b-1) w, lo + b w) over the range of both sides, the last
    bin also taking the maximum; a constant column puts every value in bin 1. All bins
    appear, empty ones with zero counts.
    """
    g = list(group_cols)
    is_num = F.col("column").isin(list(numeric))
    cats = ct.where(~is_num).select(
        *g, "column", F.col("value").alias("bucket"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"), "n_ref", "n_cur")
    nums = ct.where(is_num)
    rng = nums.groupBy(*g, "column").agg(F.min("num").alias("lo"), F.max("num").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    inner = F.sequence(F.lit(1), F.lit(bins - 1))
    bucket = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        1 + F.size(F.filter(inner, lambda b: F.col("num") >= F.col("lo") + b * width)))
    counted = (nums.join(rng, [*g, "column"]).groupBy(*g, "column", bucket.alias("b"))
               .agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur")))
    const = F.col("hi") == F.col("lo")
    grid = rng.select(*g, "column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("b"))
    low = F.when(const, F.col("lo")).otherwise(F.col("lo") + (F.col("b") - 1) * width)
    high = F.when(const, F.col("lo")).otherwise(F.col("lo") + F.col("b") * width)
    numeric_rows = (grid.join(counted, [*g, "column", "b"], "left")
                    .select(*g, "column", F.col("b").cast("string").alias("bucket"),
                            low.alias("low"), high.alias("high"),
                            F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
                            F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur")))
    return cats.unionByName(numeric_rows)
