"""Explicit schemas and readers for the tables the classifier's life produces.

Reading with a declared schema keeps column types stable whatever the files hold
and lets Catalyst prune columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _F, _TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                           T.FloatType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_MONITORED_TYPED = (("age", _I), ("workclass", _S), ("education", _S), ("education_num", _I),
                    ("marital_status", _S), ("occupation", _S), ("relationship", _S),
                    ("race", _S), ("sex", _S), ("capital_gain", _I), ("capital_loss", _I),
                    ("hours_per_week", _I), ("native_country", _S))

SCHEMAS: dict[str, T.StructType] = {
    "census_raw": _schema(
        ("age", _D), ("workclass", _S), ("fnlwgt", _D), ("education", _S), ("education_num", _D),
        ("marital_status", _S), ("occupation", _S), ("relationship", _S), ("race", _S),
        ("sex", _S), ("capital_gain", _D), ("capital_loss", _D), ("hours_per_week", _D),
        ("native_country", _S), ("class", _S)),
    "stage_events": _schema(
        ("event_id", _L), ("model_name", _S), ("version", _I), ("stage", _S), ("run_id", _S),
        ("event_time", _TS)),
    "reference_snapshot": _schema(
        ("model_version", _S), ("age", _I), ("workclass", _S), ("fnlwgt", _I), ("education", _S),
        ("education_num", _I), ("marital_status", _S), ("occupation", _S), ("relationship", _S),
        ("race", _S), ("sex", _S), ("capital_gain", _I), ("capital_loss", _I),
        ("hours_per_week", _I), ("native_country", _S), ("income", _I)),
    "inference_log": _schema(
        ("id", _L), ("timestamp", _TS), *_MONITORED_TYPED, ("prediction", _I),
        ("prediction_proba", _F), ("model_version", _S), ("request_id", _S)),
    "prediction_requests": _schema(
        ("request_id", _S), ("received_at", _TS), ("endpoint", _S), ("body", _S)),
    "api_calls": _schema(
        ("call_id", _L), ("ts", _TS), ("endpoint", _S), ("status_code", _I), ("latency_s", _D),
        ("prediction", _I), ("model_version", _S)),
    "holdout_scores": _schema(
        ("row_id", _L), ("model_name", _S), ("model_version", _I), ("label", _I), ("score", _D)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a single Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
