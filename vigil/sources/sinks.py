"""Idempotent sinks: dated reports that replace only their own day, and alert appends.

Reports are JSON partitioned by ``report_date`` and written with dynamic partition
overwrite, so rerunning a day replaces that day's files and leaves other days alone.
Alerts are appended only when their (detected_at, event_type) is not already stored,
so a rerun never duplicates an alert.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.time import utc_date

ALERT_SCHEMA = T.StructType([
    T.StructField("detected_at", T.TimestampType()), T.StructField("event_type", T.StringType()),
    T.StructField("drift_score", T.DoubleType()), T.StructField("report_path", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def write_daily(df: DataFrame, path: str, time_col: str, fmt: str = "json") -> T.StructType:
    """Write ``df`` partitioned by the UTC date of ``time_col``, replacing only those dates.

    Returns the schema written, for reading the report back with its types.
    """
    (df.withColumn("report_date", utc_date(time_col)).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").format(fmt).save(path))
    return df.schema


def read_daily(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read a dated report back with the schema it was written with."""
    full = T.StructType(list(schema.fields) + [T.StructField("report_date", T.DateType())])
    return spark.read.format(fmt).schema(full).load(path)


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def append_alerts(spark: SparkSession, alerts: DataFrame, path: str) -> None:
    """Append alerts whose (detected_at, event_type) the alerts table does not hold yet."""
    stored = _existing(spark, path, ALERT_SCHEMA)
    fresh = alerts.select(*ALERT_SCHEMA.fieldNames())
    if stored is not None:
        fresh = fresh.join(stored.select("detected_at", "event_type"),
                           ["detected_at", "event_type"], "left_anti")
    fresh.dropDuplicates(["detected_at", "event_type"]).write.mode("append").parquet(path)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    stored = _existing(spark, path, ALERT_SCHEMA)
    return stored if stored is not None else spark.createDataFrame([], ALERT_SCHEMA)
