"""Label encoding, cleaning, model order and category codes."""

from __future__ import annotations

import pytest

from vigil.operators import features
from vigil.spec import CENSUS


@pytest.mark.parametrize("raw,label", [(">50K", 1), (" >50K", 1), (">50K.", 1), ("\t>50K\n", 1), ("<=50K", 0),
                                       ("<=50K .", 0), (">50k", 0), (">=50K", 0), ("?", 0), ("unknown", 0),
                                       (None, 0)])
def test_label_encoding(spark, raw, label):
    df = spark.createDataFrame([(1.0, raw)], "age double, class string")
    assert features.encode_label(df).first().income == label


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`marital-status` int, `marital status` int")
    with pytest.raises(ValueError):
        features.normalize_columns(df)


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame(
        [(37.5, None, float("nan"), "\t?  ", -1.5, " Never married ", "", "Wife", "White", "Male", None,
          float("inf"), 40.0, "Perú", 1)],
        "age double, workclass string, fnlwgt double, education string, education_num double, "
        "marital_status string, occupation string, relationship string, race string, sex string, "
        "capital_gain double, capital_loss double, hours_per_week double, native_country string, income int")
    once = features.clean_features(df)
    row = once.first()
    assert (row.age, row.workclass, row.fnlwgt, row.education, row.education_num, row.marital_status) == \
        (37, "Unknown", 0, "?", -1, "Never married")
    assert (row.occupation, row.capital_gain, row.capital_loss, row.native_country) == ("", 0, 0, "Perú")
    assert features.clean_features(once).collect() == once.collect()


def test_conform_fills_absent_columns(spark):
    df = spark.createDataFrame([(1, 30, " Private")], "id long, age int, workclass string")
    row = features.conform(df, keep=["id"]).first()
    assert list(row.asDict()) == ["id", *CENSUS.features]
    assert (row.fnlwgt, row.workclass, row.education) == (0, "Private", "Unknown")


def test_codes_in_code_point_order_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("é",), ("b",), (None,)], "workclass string")
    codes = {r.value: r.code for r in features.fit_category_codes(df, ["workclass"]).collect()}
    assert codes == {"B": 0, "a": 1, "b": 2, "é": 3}
    rows = spark.createDataFrame([(1, "a"), (2, "zz"), (3, None)], "id long, workclass string")
    enc = {r.id: r.workclass for r in features.encode_categories(rows, features.fit_category_codes(df, ["workclass"]),
                                                                  ["workclass"]).collect()}
    assert enc == {1: 1, 2: -1, 3: -1}


def test_one_large_vocabulary_is_numbered_by_many_tasks(spark):
    values = [f"https://example.org/{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(v, "same") for v in values], "a string, b string").repartition(5)
    codes = features.fit_category_codes(df, ["a", "b"]).collect()
    assert {r.value: r.code for r in codes if r.column == "a"} == {v: i for i, v in enumerate(values)}
    assert [(r.value, r.code) for r in codes if r.column == "b"] == [("same", 0)]
