"""When traffic shifted: the run of dates that differs most from all other dates, for each column.

Rows are counted by date and value once. Every run of dates is then compared with the rest on these
counts, a slice of values at a time, so the work is spread over columns and values. It grows with the
square of the number of dates.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import drift
from vigil.operators.running import slices
from vigil.plans.common import log_rows
from vigil.plans.monitoring import CATEGORICAL, COLUMNS, NUMERIC, daily_counts
from vigil.sources.workspace import materialize
from vigil.spec import CENSUS

#: Distinct values of a column that one task compares.
SLICE = 4096
DAY = 86_400


def run_strengths(values: np.ndarray, totals: np.ndarray, numeric: bool) -> pd.DataFrame:
    """Strength of every run of dates after the first one, judged by some values of a column.

    ``values`` counts rows by value and date, for numbers up to and including the value; ``totals`` counts
    them by date. Numbers give the scaled largest gap between the distributions inside and outside the run,
    categories their part of the likelihood ratio.
    """
    upto = np.concatenate([np.zeros((len(values), 1)), values.cumsum(axis=1)], axis=1)
    rows = np.concatenate([[0], totals.cumsum()])
    all_rows, out = rows[-1], []
    for start in range(1, len(totals)):
        n = rows[start + 1:] - rows[start]
        ends = np.flatnonzero((n > 0) & (n < all_rows))
        n, m = n[ends], all_rows - n[ends]
        inside = upto[:, start + 1 + ends] - upto[:, [start]]
        outside = upto[:, [-1]] - inside
        if numeric:
            strength = np.abs(inside / n - outside / m).max(axis=0) * np.sqrt(n * (m / all_rows))
        else:
            share = upto[:, [-1]] / all_rows
            strength = sum((count * np.log(np.where(count > 0, count / size / share, 1))).sum(axis=0)
                           for count, size in ((inside, n), (outside, m)))
        out.append(pd.DataFrame({"start": start, "end": start + ends, "rows_inside": n.astype(np.int64),
                                 "strength": strength}))
    return pd.concat(out) if out else pd.DataFrame(columns=["start", "end", "rows_inside", "strength"])


def strongest_runs(daily: DataFrame, totals: dict[str, np.ndarray]) -> DataFrame:
    """(column, start, end, rows_inside, strength) of each column's strongest run of days.

    ``daily`` counts values by ``at``, the day's number. Strengths equal to 9 places tie; then the shorter
    run wins, then the earlier.
    """
    key = ["column", "slice"]
    numbers = daily.where(F.col("column").isin(*NUMERIC))
    places = slices(numbers.select("column", "num").distinct(), ["column"], "num", SLICE, "slice")
    numbers = materialize(numbers.join(places, ["column", "num"]).select(*key, "at", "num", "value", "n"))
    # What lies below a slice enters it as one more value under all others.
    ends = numbers.groupBy(*key, "at").agg(F.sum("n").alias("n"))
    later = numbers.select(*key).distinct().withColumnRenamed("slice", "later")
    below = ends.join(later, "column").where("slice < later").groupBy("column", F.col("later").alias("slice"), "at").agg(
        F.lit(float("-inf")).alias("num"), F.lit("").alias("value"), F.sum("n").alias("n"))
    words = daily.where(F.col("column").isin(*CATEGORICAL))
    sizes = words.groupBy("column").agg(F.ceil(F.count_distinct("value") / SLICE).alias("_slices"))
    words = words.join(sizes, "column").withColumn("slice", F.pmod(F.xxhash64("value"), "_slices"))

    def judge(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total, numeric = totals[group[0]], group[0] in NUMERIC
        order = np.unique(rows["num" if numeric else "value"], return_inverse=True)[1]
        values = np.zeros((order.max() + 1, len(total)))
        np.add.at(values, (order, rows["at"].to_numpy()), rows["n"].to_numpy())
        found = run_strengths(values.cumsum(axis=0) if numeric else values, total, numeric)
        return found.assign(column=group[0])[["column", "start", "end", "rows_inside", "strength"]]

    parts = numbers.unionByName(below).unionByName(words.select(*numbers.columns)).groupBy(*key).applyInPandas(
        judge, "column string, start int, end int, rows_inside long, strength double")
    whole = F.when(F.col("column").isin(*NUMERIC), F.max("strength")).otherwise(F.sum("strength"))
    runs = parts.groupBy("column", "start", "end", "rows_inside").agg(whole.alias("strength"))
    best = Window.partitionBy("column").orderBy(F.desc(F.round("strength", 9)), F.col("end") - F.col("start"), "start")
    return runs.withColumn("_nth", F.row_number().over(best)).where("_nth = 1").drop("_nth")


def shifts(log: DataFrame) -> DataFrame:
    """The strongest run of dates of every monitored column, and how far it lies from the other dates.

    Columns without values on two sides, and an empty log, give nulls.
    """
    spark = log.sparkSession
    daily, by_day = daily_counts(log)
    columns = spark.range(1).select(F.explode(F.array(*map(F.lit, COLUMNS))).alias("column"))
    first, last = by_day.agg(F.min(F.unix_seconds("day")), F.max(F.unix_seconds("day"))).first()
    daily = daily.withColumn("at", ((F.unix_seconds("day") - F.lit(first or 0)) / DAY).cast("int"))
    # One number for each column and date.
    totals = {c: np.zeros((last - first) // DAY + 1 if first is not None else 1) for c in COLUMNS}
    for row in daily.groupBy("column", "at").agg(F.sum("n").alias("n")).collect():
        totals[row["column"]][row["at"]] = row["n"]

    best = materialize(strongest_runs(daily, totals))
    inside = F.col("at").between(F.col("start"), F.col("end"))
    sides = daily.join(F.broadcast(best), "column").groupBy("column", "value", "num").agg(  # a row for each column
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("n_ref"),
        F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("n_cur"))
    apart = drift.column_statistics(materialize(sides), NUMERIC).select("column", F.when(
        F.col("column").isin(*CENSUS.monitored_numeric), F.col("wasserstein")).otherwise(F.col("js")).alias("distance"))
    origin = F.lit(dt.date(1970, 1, 1) + dt.timedelta(seconds=first or 0))
    return columns.join(best, "column", "left").join(apart, "column", "left").select(
        "column", F.date_add(origin, F.col("start")).alias("starts_on"), F.date_add(origin, F.col("end")).alias("ends_on"),
        "rows_inside", "strength", "distance")


def locate_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each monitored column, the dates on which production traffic differed most from the rest."""
    return shifts(log_rows(spark, base_dir))
