"""Inputs that jobs must survive: renamed columns, empty sides, empty logs and repeated JSON keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vigil.operators import requests
from vigil.operators.running import running_totals
from vigil.plans import training


def stored_census(spark, sf0001, folder, names):
    raw = spark.read.parquet(os.path.join(sf0001, "census_raw.parquet"))
    raw.select(*[F.col(c).alias(names.get(c, c)) for c in (reversed(raw.columns) if not names else raw.columns)]).write.parquet(
        os.path.join(folder, "census_raw.parquet"))
    return raw


def test_stored_names_are_normalised(spark, sf0001, tmp_path):
    raw = stored_census(spark, sf0001, str(tmp_path), {"marital_status": "Marital-Status"})
    assert training.expect_columns(spark, str(tmp_path)).first().success
    found = training.run_ingest_census(spark, str(tmp_path), str(tmp_path / "out"))
    assert found.where("marital_status is not null").count() == raw.where("marital_status is not null").count() > 0


def test_renamed_and_reversed_columns_fail(spark, sf0001, tmp_path):
    stored_census(spark, sf0001, str(tmp_path / "a"), {"age": "years"})
    stored_census(spark, sf0001, str(tmp_path / "b"), {})
    for folder in ("a", "b"):
        assert not training.expect_columns(spark, str(tmp_path / folder)).first().success


def test_running_totals_without_rows(spark):
    empty = spark.createDataFrame([], "t double, n long")
    assert running_totals(empty, [], "t", {"total": "n"}, balanced=True).count() == 0


def test_repeated_keys_and_line_ends(spark):
    rows = [("a", '{"age": 30, "age": 31}'), ("b", '{"age": "35\\n"}'), ("c", '{"age": "35"}')]
    table = spark.createDataFrame(rows, "request_id string, body string").selectExpr(
        "request_id", "current_timestamp() received_at", "'/predict' endpoint", "body")
    found = {r.request_id: (r.age, r.bad_fields) for r in requests.parse_requests(table).collect()}
    assert found == {"a": (31, []), "b": (None, ["age"]), "c": (35, [])}
