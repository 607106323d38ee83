"""Data-quality expectations evaluated together in one aggregate over the table.

Each check yields one row (check, column, element_count, missing_count,
unexpected_count, observed, success). All checks of a suite become expressions of a
single ``agg``, so the table is scanned once however many checks run, and the
per-check rows are unfolded from that one result row with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.spec import CENSUS, CLEAN_VALUES

RESULT_COLUMNS = ["check", "column", "element_count", "missing_count", "unexpected_count", "observed",
                  "success"]


@dataclass(frozen=True)
class Check:
    kind: str  # not_null | in_set | between | class_balance
    column: str
    mostly: float | None = None
    values: tuple | None = None
    low: float | None = None
    high: float | None = None


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _check_struct(df: DataFrame, chk: Check, rows: Column) -> Column:
    present = chk.column in df.columns
    if not present:
        return F.struct(F.lit(chk.kind).alias("check"), F.lit(chk.column).alias("column"),
                        rows.alias("element_count"), F.lit(None).cast("long").alias("missing_count"),
                        F.lit(None).cast("long").alias("unexpected_count"),
                        F.lit(None).cast("double").alias("observed"), F.lit(False).alias("success"))
    c = F.col(chk.column)
    missing = F.count_if(_missing(df, chk.column))
    if chk.kind == "not_null":
        unexpected = F.lit(0).cast("long")
        observed = 1 - F.try_divide(missing, rows)
        success = observed >= F.lit(chk.mostly) if chk.mostly is not None else F.lit(None).cast("boolean")
    elif chk.kind in ("in_set", "between"):
        if chk.kind == "in_set":
            fails = ~c.isin(*chk.values)
        else:
            fails = (c < F.lit(chk.low)) | (c > F.lit(chk.high))
        unexpected = F.count_if(~_missing(df, chk.column) & fails)
        observed = F.coalesce(1 - F.try_divide(unexpected, rows - missing), F.lit(1.0))
        success = (observed >= F.lit(chk.mostly)) if chk.kind == "in_set" else (unexpected == 0)
    elif chk.kind == "class_balance":
        unexpected = F.lit(0).cast("long")
        mean = F.avg(F.when(~_missing(df, chk.column), c.cast("double")))
        observed = F.round(mean, 4)
        success = F.coalesce(mean.between(F.lit(chk.low), F.lit(chk.high)), F.lit(False))
    else:
        raise ValueError(f"unknown check kind {chk.kind}")
    return F.struct(F.lit(chk.kind).alias("check"), F.lit(chk.column).alias("column"),
                    rows.alias("element_count"), missing.cast("long").alias("missing_count"),
                    unexpected.cast("long").alias("unexpected_count"),
                    observed.cast("double").alias("observed"), success.alias("success"))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One result row per check, all computed by a single aggregate over ``df``."""
    rows = F.count(F.lit(1))
    structs = [_check_struct(df, chk, rows) for chk in checks]
    return df.agg(F.array(*structs).alias("_r")).select(F.inline("_r"))


def column_order(df: DataFrame, expected: Sequence[str]) -> tuple[str, bool]:
    """The actual column names joined by ',' and whether they equal ``expected`` exactly."""
    return ",".join(df.columns), list(df.columns) == list(expected)


def column_order_row(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """The column-order check as a result row; element_count counts the table's rows."""
    observed, ok = column_order(df, expected)
    mismatched = sum(1 for a, b in zip(df.columns, expected) if a != b) + abs(len(df.columns) - len(expected))
    return df.agg(F.count(F.lit(1)).alias("element_count")).select(
        F.lit("columns_in_order").alias("check"), F.lit("*").alias("column"), "element_count",
        F.lit(0).cast("long").alias("missing_count"), F.lit(mismatched).cast("long").alias("unexpected_count"),
        F.lit(1.0 if ok else 0.0).alias("observed"), F.lit(ok).alias("success"))


# The census suite: 9 not-null, 7 in-set and 3 between checks plus class balance.
NOT_NULL_MOSTLY: dict[str, float] = {
    "age": 1.0, "education": 1.0, "income": 1.0, "hours_per_week": 1.0, "sex": 1.0, "education_num": 1.0,
    "workclass": 0.90, "occupation": 0.90, "native_country": 0.90,
}
IN_SET_MOSTLY: dict[str, float] = {
    "workclass": 0.98, "education": 0.98, "marital_status": 0.98, "relationship": 0.98, "race": 0.98,
    "sex": 1.0,
}
BETWEEN: dict[str, tuple[float, float]] = {"age": (17, 90), "hours_per_week": (1, 99), "education_num": (1, 16)}
CLASS_BALANCE = (0.20, 0.40)


def census_checks(label: str = CENSUS.label) -> list[Check]:
    """The 20 row-level checks of the census suite (the column-order check is separate)."""
    checks = [Check("not_null", c, mostly=m) for c, m in NOT_NULL_MOSTLY.items()]
    checks += [Check("in_set", c, mostly=m, values=CLEAN_VALUES[c]) for c, m in IN_SET_MOSTLY.items()]
    checks.append(Check("in_set", label, mostly=1.0, values=(0, 1)))
    checks += [Check("between", c, low=lo, high=hi) for c, (lo, hi) in BETWEEN.items()]
    checks.append(Check("class_balance", label, low=CLASS_BALANCE[0], high=CLASS_BALANCE[1]))
    return checks


def run_suite(df: DataFrame, expected_columns: Sequence[str] = CENSUS.raw_order) -> DataFrame:
    """All 21 census checks: column order, then the 20 row-level checks in one aggregate."""
    return column_order_row(df, expected_columns).unionByName(run_checks(df, census_checks()))


def gate(results: DataFrame) -> DataFrame:
    """(passed, total, failed, success): counts, sorted failed check names, overall verdict."""
    name = F.concat_ws(":", "check", "column")
    return results.agg(
        F.count_if(F.coalesce("success", F.lit(False))).alias("passed"), F.count(F.lit(1)).alias("total"),
        F.sort_array(F.collect_list(F.when(~F.coalesce("success", F.lit(False)), name))).alias("failed"),
    ).withColumn("success", (F.col("passed") == F.col("total")) & (F.col("total") > 0))


def inference_checks() -> list[Check]:
    """The census checks that apply to logged inferences: 8 not-null, 7 in-set, 3 between."""
    checks = [Check("not_null", c, mostly=m) for c, m in NOT_NULL_MOSTLY.items() if c != "income"]
    checks += [Check("in_set", c, mostly=m, values=CLEAN_VALUES[c]) for c, m in IN_SET_MOSTLY.items()]
    checks.append(Check("in_set", "prediction", mostly=1.0, values=(0, 1)))
    checks += [Check("between", c, low=lo, high=hi) for c, (lo, hi) in BETWEEN.items()]
    return checks
