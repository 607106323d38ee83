"""Repair of census rows: single cases, laws and the quality suite on what was accepted."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import normalise
from vigil.operators import quality
from vigil.operators.repair import repair
from vigil.plans import training
from vigil.spec import CENSUS

GOOD = dict(age=30.0, workclass="Private", fnlwgt=1.0, education="11th", education_num=7.0, marital_status="Divorced",
            occupation="Sales", relationship="Wife", race="White", sex="Female", capital_gain=0.0, capital_loss=0.0,
            hours_per_week=40.0, native_country="Cuba", income=0)


def test_single_cases(spark):
    cases = [({}, {}, []), ({"sex": " fEMALE\t"}, {"sex": "Female"}, []), ({"workclass": " ? "}, {"workclass": None}, []),
             ({"occupation": " sales "}, {"occupation": "sales"}, []), ({"education": ""}, {"education": None}, ["education"]),
             ({"race": "Whıte"}, {}, ["race"]), ({"age": float("nan"), "sex": None}, {}, ["age", "sex"]),
             ({"age": 17.0, "hours_per_week": 99.0, "education_num": 16.5}, {}, ["education_num"]),
             ({"hours_per_week": None, "income": None, "capital_gain": None}, {}, ["hours_per_week"])]
    schema = ", ".join(f"{c} {'int' if c == 'income' else 'double' if c in CENSUS.numeric else 'string'}" for c in GOOD)
    for change, repaired, problems in cases:
        row = repair(spark.createDataFrame([tuple((GOOD | change).values())], schema)).first()
        assert row.problems == problems and row.accepted == (not problems)
        assert str(row[:-2]) == str(tuple((GOOD | change | repaired).values()))


def test_accepted_rows_pass_the_suite_and_stay_as_they_are(spark, sf001, tmp_path):
    rows = training.run_repair_census(spark, sf001, str(tmp_path))
    assert rows.count() == training.ingested_census(spark, sf001).count()
    usable = spark.read.parquet(str(tmp_path / "census_repaired"))
    barred = spark.read.parquet(str(tmp_path / "census_quarantine"))
    assert 0 < barred.count() == rows.where(~F.col("accepted")).count() == barred.where(F.size("problems") > 0).count()
    failed = {(r.check, r.column) for r in quality.run_suite(usable).where("not success").collect()}
    assert failed <= {("class_balance", "income"), *(("not_null", c) for c in ("workclass", "occupation", "native_country"))}
    again = repair(rows.drop("accepted", "problems"))
    assert normalise(again.collect()) == normalise(rows.collect())
