"""Request parsing and validation on hand-made JSON bodies."""

from __future__ import annotations

import datetime as dt

from vigil.operators import requests

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

# Request bodies below are made up for the test; they cover absent, null, typed and broken fields.
BODIES = {
    "full": '{"age": 35, "workclass": " Private", "fnlwgt": "120000", "education": "Bachelors", "education_num": 13.0,'
            ' "marital_status": "Married-civ-spouse", "occupation": "Sales", "relationship": "Husband", "race": "White",'
            ' "sex": "Male", "capital_gain": 0, "capital_loss": 0, "hours_per_week": 45, "native_country": "Perú"}',
    "minimal": '{"age": "41"}',
    "no_age": '{"workclass": "Private"}',
    "null_age": '{"age": null, "sex": null}',
    "fraction": '{"age": 37.5}',
    "junk": '{"age": "abc", "sex": 5, "extra": {"deep": [1, 2]}}',
    "young": '{"age": 5, "hours_per_week": 0, "capital_gain": -1}',
    "array": "[]",
    "truncated": '{"age": 3',
    "json_null": "null",
    "empty": "",
    "missing": None,
}


def frame(spark):
    rows = [(k, T0, "/predict", v) for k, v in BODIES.items()]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, endpoint string, body string")


def test_parse_fills_defaults_and_keeps_values(spark):
    got = {r.request_id: r for r in requests.parse_requests(frame(spark)).collect()}
    assert set(got) == {"full", "minimal", "no_age", "null_age", "fraction", "junk", "young"}
    full = got["full"]
    assert (full.age, full.fnlwgt, full.education_num, full.workclass, full.native_country) == \
        (35, 120000, 13, " Private", "Perú")
    m = got["minimal"]
    assert (m.age, m.workclass, m.education, m.education_num, m.hours_per_week, m.sex) == \
        (41, "Private", "HS-grad", 9, 40, "Male")
    assert got["no_age"].age is None and got["null_age"].sex is None
    assert got["fraction"].age is None and got["fraction"].bad_fields == ["age"]
    assert got["junk"].bad_fields == ["age", "sex"]
    assert full.bad_fields == []


def test_quarantine_reasons(spark):
    got = {r.request_id: (r.accepted, r.reasons) for r in requests.quarantine_requests(frame(spark)).collect()}
    assert got["full"] == (True, [])
    assert got["minimal"] == (True, [])
    assert got["no_age"] == (False, ["age_missing"])
    assert got["null_age"] == (False, ["age_null", "sex_null"])
    assert got["fraction"] == (False, ["age_type"])
    assert got["junk"] == (False, ["age_type", "sex_type"])
    assert got["young"] == (False, ["age_range", "capital_gain_range", "hours_per_week_range"])
    for key in ("array", "truncated", "json_null", "empty", "missing"):
        assert got[key] == (False, ["malformed"]), key


def test_first_delivery_keeps_earliest(spark):
    later = T0 + dt.timedelta(hours=1)
    df = spark.createDataFrame([("r1", later, "/predict", '{"age": 30}'), ("r1", T0, "/predict", '{"age": 30}'),
                                ("r2", T0, "/shadow", '{"age": 50}')],
                               "request_id string, received_at timestamp, endpoint string, body string")
    got = {r.request_id: r.received_at for r in requests.first_delivery(df).collect()}
    assert got["r1"].replace(tzinfo=None) == T0.replace(tzinfo=None)


def test_filters_do_not_parse_bodies_again(spark):
    plan = requests.validate_requests(frame(spark)).where("accepted")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("variant_get" in line for line in filters)
