"""Serving telemetry as aggregates over a request log (ts, endpoint, status_code, latency_s, ...).

Counters, histograms and rates that a metrics scraper would keep in memory are here
grouped aggregates, so any window of history can be recomputed exactly. Histogram
buckets are cumulative and upper-inclusive (a latency exactly on a bound counts in
that bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import utc_date
from vigil.spec import LATENCY_BOUNDS, LATENCY_LABELS

WINDOW = "60 seconds"
SLIDE = "15 seconds"


def bucket_counts(latency: Column, bounds: Sequence[float] = LATENCY_BOUNDS) -> list[Column]:
    """Cumulative counts of latencies at or below each bound (aggregate expressions)."""
    return [F.count_if(latency <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(bounds)]


def bucket_quantile(counts: Sequence[Column], total: Column, q: float = 0.95,
                    bounds: Sequence[float] = LATENCY_BOUNDS) -> Column:
    """Quantile interpolated from cumulative bucket counts.

    Take the first bucket whose cumulative count reaches q * total and interpolate
    linearly from the previous bound (0 for the first). The open bucket returns the
    highest bound; no rows give null.
    """
    cs = F.array(F.lit(0).cast("long"), *[c.cast("long") for c in counts], total.cast("long"))
    bs = F.array(*[F.lit(float(b)) for b in (0.0, *bounds, bounds[-1])])
    r = total.cast("double") * q
    i = (F.array_position(F.transform(cs, lambda c: c >= r), True) - 1).cast("int")
    c_i, c_prev = F.element_at(cs, i + 1), F.element_at(cs, i)
    b_i, b_prev = F.element_at(bs, i + 1), F.element_at(bs, i)
    last = len(bounds) + 1
    interp = b_prev + (b_i - b_prev) * (r - c_prev) / (c_i - c_prev)
    return (F.when(total <= 0, F.lit(None).cast("double"))
            .when(i == last, F.lit(float(bounds[-1]))).otherwise(interp))


def request_counts(calls: DataFrame) -> DataFrame:
    """Calls per (endpoint, status_code) plus a grand-total row with both keys null."""
    per = calls.groupBy("endpoint", "status_code").agg(F.count(F.lit(1)).alias("requests"))
    total = per.agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("requests")).select(
        F.lit(None).cast("string").alias("endpoint"), F.lit(None).cast("int").alias("status_code"),
        "requests")
    return per.unionByName(total)


def latency_histogram(calls: DataFrame) -> DataFrame:
    """Per endpoint: cumulative bucket counts at each bound and +Inf, with latency sum and count."""
    agg = calls.groupBy("endpoint").agg(
        *bucket_counts(F.col("latency_s")), F.sum("latency_s").alias("latency_sum"),
        F.count("latency_s").alias("latency_count"))
    cells = [F.struct(F.lit(lbl).alias("le"), F.col(f"_le{i}").alias("bucket_count"))
             for i, lbl in enumerate(LATENCY_LABELS[:-1])]
    cells.append(F.struct(F.lit(LATENCY_LABELS[-1]).alias("le"), F.col("latency_count").alias("bucket_count")))
    return agg.select("endpoint", F.inline(F.array(*cells)), "latency_sum", "latency_count")


def sliding_window(ts: str = "ts") -> Column:
    """One-minute windows sliding every 15 seconds, aligned to the epoch."""
    return F.window(ts, WINDOW, SLIDE)


def request_rate(calls: DataFrame) -> DataFrame:
    """Requests and requests per second per sliding window, endpoint and status."""
    return (calls.groupBy(sliding_window().alias("w"), "endpoint", "status_code")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "endpoint", "status_code", "requests", (F.col("requests") / 60.0).alias("rate")))


def latency_p95(calls: DataFrame, q: float = 0.95) -> DataFrame:
    """Bucket-interpolated 95th-percentile latency per sliding window and endpoint."""
    agg = calls.groupBy(sliding_window().alias("w"), "endpoint").agg(
        *bucket_counts(F.col("latency_s")), F.count(F.lit(1)).alias("requests"))
    counts = [F.col(f"_le{i}") for i in range(len(LATENCY_BOUNDS))]
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "endpoint", "requests", bucket_quantile(counts, F.col("requests"), q).alias("p95"))


def daily_summary(calls: DataFrame) -> DataFrame:
    """Per UTC day and endpoint: volume, rejections, server errors, latency and positive share."""
    st = F.col("status_code")
    agg = calls.groupBy(utc_date("ts").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if((st >= 200) & (st <= 299)).alias("ok"),
        F.count_if(st == 422).alias("rejected"), F.count_if((st >= 500) & (st <= 599)).alias("server_errors"),
        F.avg("latency_s").alias("mean_latency"), *bucket_counts(F.col("latency_s")),
        F.avg(F.when(F.col("prediction").isNotNull(),
                     (F.col("prediction") == 1).cast("double"))).alias("positive_share"))
    counts = [F.col(f"_le{i}") for i in range(len(LATENCY_BOUNDS))]
    return agg.select("day", "endpoint", "calls", "ok", "rejected", "server_errors", "mean_latency",
                      bucket_quantile(counts, F.col("calls")).alias("p95"), "positive_share")


def severity(value: Column, yellow: float, red: float) -> Column:
    """'green' below ``yellow``, 'yellow' from it, 'red' from ``red`` (inclusive starts)."""
    return (F.when(value >= red, "red").when(value >= yellow, "yellow")
            .when(value.isNotNull(), "green"))
