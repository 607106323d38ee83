"""The census suite on small hand-built tables with one fault each."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.operators import quality

SCHEMA = ("age double, workclass string, fnlwgt double, education string, education_num double, "
          "marital_status string, occupation string, relationship string, race string, sex string, "
          "capital_gain double, capital_loss double, hours_per_week double, native_country string, income int")


def base(i):
    return (30.0, "Private", 200000.0, "Bachelors", 13.0, "Never-married", "Exec-managerial", "Not-in-family",
            "White", "Male", 0.0, 0.0, 40.0, "United-States", 1 if i < 0.3 * 200 else 0)


def verdicts(df):
    return {(r.check, r.column): r.success for r in quality.run_suite(df).collect()}


def test_clean_table_passes_all_21(spark):
    res = quality.run_suite(spark.createDataFrame([base(i) for i in range(200)], SCHEMA))
    rows = res.collect()
    assert len(rows) == 21 and all(r.success for r in rows)
    assert quality.gate(res).first().success


def test_reversed_columns_fail(spark):
    df = spark.createDataFrame([base(i) for i in range(200)], SCHEMA)
    assert verdicts(df.select(*reversed(df.columns)))[("columns_in_order", "*")] is False


def test_out_of_range_age_fails(spark):
    df = spark.createDataFrame([base(i) for i in range(200)], SCHEMA).withColumn(
        "age", F.when(F.monotonically_increasing_id() == 0, 5.0).otherwise(F.col("age")))
    assert verdicts(df)[("between", "age")] is False


def test_nan_is_missing_not_unexpected(spark):
    df = spark.createDataFrame([base(i) for i in range(200)], SCHEMA).withColumn("age", F.lit(float("nan")))
    res = {(r.check, r.column): r for r in quality.run_suite(df).collect()}
    assert res[("between", "age")].success and res[("between", "age")].missing_count == 200
    assert res[("not_null", "age")].success is False


def test_single_class_fails_balance(spark):
    df = spark.createDataFrame([base(i) for i in range(200)], SCHEMA).withColumn("income", F.lit(0))
    assert verdicts(df)[("class_balance", "income")] is False


def test_null_labels_fail_not_null(spark):
    rows = [base(i)[:-1] + (None if i < 11 else (1 if i < 41 else 0),) for i in range(100)]
    v = verdicts(spark.createDataFrame(rows, SCHEMA))
    assert v[("not_null", "income")] is False


def test_padded_values_are_outside_the_set(spark):
    rows = [base(i)[:9] + (" Male",) + base(i)[10:] for i in range(200)]
    assert verdicts(spark.createDataFrame(rows, SCHEMA))[("in_set", "sex")] is False
