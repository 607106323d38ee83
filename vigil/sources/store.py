"""The feature store as catalog tables over Parquet folders.

``init_feature_tables`` registers the train and test feature tables and the
inference log as external Parquet tables (created only if absent), so a fresh store
reads as empty tables rather than failing. ``log_inferences`` appends scored rows to
the log: it stamps the model version, fills a missing timestamp with the current
time, keeps the log's columns and numbers the rows after the stored maximum id.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.time import utc_date
from vigil.operators.running import default_buckets, running_totals
from vigil.sources.tables import SCHEMAS
from vigil.spec import CENSUS

_FEATURE_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + [
    T.StructField(c, T.IntegerType() if c in CENSUS.numeric or c == CENSUS.label else T.StringType())
    for c in CENSUS.raw_order])
LOG_SCHEMA = T.StructType([f for f in SCHEMAS["inference_log"].fields])
STORE_TABLES = {"features_train": _FEATURE_SCHEMA, "features_test": _FEATURE_SCHEMA, "inference_log": LOG_SCHEMA}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def init_feature_tables(spark: SparkSession, root: str, database: str = "default") -> DataFrame:
    """Create the store's tables if absent and list them (name, location, rows)."""
    rows = []
    for name, schema in STORE_TABLES.items():
        location = os.path.join(root, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({_ddl(schema)}) USING parquet "
                  f"LOCATION '{location}'")
        rows.append((name, location, spark.table(f"{database}.{name}").count()))
    return spark.createDataFrame(rows, "table string, location string, rows long")


def log_inferences(df: DataFrame, model_version: str, log_path: str) -> None:
    """Append scored rows to the inference log with the version stamped and new ids.

    A missing or null ``timestamp`` becomes the current time; only the log's columns
    are kept; ids continue after the largest stored id; files are partitioned by
    event date.
    """
    spark = df.sparkSession
    now = F.current_timestamp()
    stamped = df.withColumn("timestamp", F.coalesce(F.col("timestamp"), now) if "timestamp" in df.columns else now)
    stamped = stamped.withColumn("model_version", F.lit(model_version))
    cols = [f.name for f in LOG_SCHEMA.fields if f.name != "id"]
    for c in cols:
        if c not in stamped.columns:
            stamped = stamped.withColumn(c, F.lit(None).cast(LOG_SCHEMA[c].dataType))
    stamped = stamped.select(*[F.col(c).cast(LOG_SCHEMA[c].dataType) for c in cols]).checkpoint(eager=True)
    try:
        start = spark.read.parquet(log_path).agg(F.coalesce(F.max("id"), F.lit(-1)) + 1).scalar()
    except AnalysisException:
        start = F.lit(0).cast("long")
    numbered = running_totals(stamped.withColumn("_t", F.unix_micros("timestamp")), [], "_t", {"_n": F.lit(1)},
                              ties=["request_id", "age"], buckets=default_buckets(spark), balanced=True)
    (numbered.withColumn("id", (start + F.col("_n") - 1).cast("long")).drop("_t", "_n")
     .withColumn("event_date", utc_date("timestamp"))
     .write.mode("append").partitionBy("event_date").parquet(log_path))
