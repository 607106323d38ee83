"""Streaming request scoring: validate, score and log each request once, across restarts.

The stream's state keeps the earliest delivery of every request id, as the batch job does, however far
apart its deliveries arrive. A micro-batch scores the requests whose earliest delivery is among its own
rows and replaces its own ``batch_id`` partitions of the log (by event date) and of the quarantine table.
So a failed or replayed batch rewrites exactly its own output, and the checkpoint resumes after the last
committed batch. When an earlier delivery arrives late, its row supersedes the logged one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import utc_date
from vigil.operators import requests
from vigil.operators.running import default_buckets, running_totals
from vigil.plans.scoring import LOG_COLUMNS, production_model, score_requests
from vigil.sources.workspace import new_workspace
from vigil.spec import REQUEST_FIELDS
from vigil.streaming.io import latest, read_stream, run_to_end, write_batch


def earliest_deliveries(stream: DataFrame) -> DataFrame:
    """The earliest delivery of each request id that a micro-batch touches, and whether it is ``new`` there.

    Of equal deliveries the one that arrived first stays, so a plain repeat is not new. State holds one
    delivery per request id.
    """
    arrived = stream.withColumn("arrived", F.current_timestamp())  # one time for each micro-batch
    first = F.min(F.struct("received_at", "endpoint", "body", "arrived"))
    return arrived.groupBy("request_id").agg(first.alias("first"), F.max("arrived").alias("touched")).select(
        "request_id", "first.received_at", "first.endpoint", "first.body",
        (F.col("first.arrived") == F.col("touched")).alias("new"))


def logged_requests(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The log's rows, each request id once, by its earliest delivery."""
    return latest(spark, log_path, ["request_id"], LOG_COLUMNS[1:])


def run_stream_score_and_log(spark: SparkSession, base_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the scoring stream to the end of its input; return the logged rows."""
    number, bundle = production_model(spark, base_dir, out_dir)
    version = F.lit(str(number))
    log_path = os.path.join(out_dir, "inference_log")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        checked = requests.validate_requests(batch.where("new").drop("new")).checkpoint(eager=True)
        accepted = checked.where("accepted").select("request_id", "received_at", "endpoint", *REQUEST_FIELDS)
        rejected = checked.where(~F.col("accepted")).select(
            "request_id", "received_at", "endpoint", "reasons", "body", utc_date("received_at").alias("event_date"))
        scored = score_requests(bundle, accepted, version)
        numbered = running_totals(scored.withColumn("_t", F.unix_micros("timestamp")), [], "_t", {"_n": F.lit(1)},
                                  ties=["request_id"], buckets=default_buckets(spark), balanced=True)
        out = (numbered.withColumn("id", (F.lit(batch_id).cast("long") * (1 << 32) + F.col("_n")).cast("long"))
               .drop("_t", "_n").withColumn("event_date", utc_date("timestamp")))
        write_batch(out, log_path, batch_id, partitions=["event_date"])
        write_batch(rejected, os.path.join(out_dir, "quarantine"), batch_id, partitions=["event_date"])

    run_to_end(earliest_deliveries(read_stream(spark, base_dir, "prediction_requests", max_files)),
               os.path.join(out_dir, "ck"), on_batch)
    return logged_requests(spark, log_path).select(*LOG_COLUMNS)


def stream_score_and_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, score and log each streamed request once; quarantine rejects."""
    return run_stream_score_and_log(spark, base_dir, new_workspace(spark, "stream-score"))
