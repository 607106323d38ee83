"""Model registry history as an append-only table of stage changes.

A version's stage is the stage of its latest event, ordered by event time and then
event id (a promotion writes two events with one time). Replaying the history is
an aggregate per (model, version), so it never needs an ordered window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import utc_day_start
from vigil.spec import STAGES


def unique_events(events: DataFrame) -> DataFrame:
    """Stage events with exported copies (same event id) kept once."""
    return events.dropDuplicates(["event_id"])


def current_stages(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per (model_name, version): stage, since and run_id of its latest event.

    With ``as_of`` only events at or before that instant count.
    """
    ev = unique_events(events)
    if as_of is not None:
        ev = ev.where(F.col("event_time") <= F.lit(as_of))
    order = F.struct("event_time", "event_id")
    latest = F.max_by(F.struct("stage", "event_time", "run_id"), order)
    return (ev.groupBy("model_name", "version").agg(latest.alias("l"))
            .select("model_name", "version", F.col("l.stage").alias("stage"),
                    F.col("l.event_time").alias("since"), F.col("l.run_id").alias("run_id")))


def latest_by_stage(current: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """For each model and stage: highest version now in it (text) or 'none', its run, availability."""
    best = (current.groupBy("model_name", "stage")
            .agg(F.max("version").alias("v"), F.max_by("run_id", "version").alias("run_id")))
    grid = current.select("model_name").distinct().select(
        "model_name", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"))
    return (grid.join(best, ["model_name", "stage"], "left")
            .select("model_name", "stage",
                    F.coalesce(F.col("v").cast("string"), F.lit("none")).alias("version"),
                    "run_id", F.col("v").isNotNull().alias("available")))


def version_in_stage(current: DataFrame, model_name: str, stage: str) -> DataFrame:
    """The highest version of ``model_name`` now in ``stage`` (zero or one row: version, run_id)."""
    return (current.where((F.col("model_name") == model_name) & (F.col("stage") == stage))
            .agg(F.max("version").alias("version"), F.max_by("run_id", "version").alias("run_id"))
            .where(F.col("version").isNotNull()))


def stage_intervals(events: DataFrame) -> DataFrame:
    """Each event as the interval [valid_from, valid_to) during which its stage held.

    Events of one version are few, so the window per version is small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("model_name", "version").orderBy("event_time", "event_id")
    return (unique_events(events)
            .select("model_name", "version", "stage", "run_id",
                    F.col("event_time").alias("valid_from"),
                    F.lead("event_time").over(w).alias("valid_to")))


def stage_by_day(events: DataFrame, model_name: str, stage: str, first_day: dt.datetime,
                 last_day: dt.datetime) -> DataFrame:
    """(as_of, version) for each UTC midnight in [first_day, last_day] at which a version is in ``stage``.

    Each stage interval is expanded to the midnights it covers, so days join by equality.
    When several versions share the stage at a midnight, the highest wins.
    """
    iv = stage_intervals(events).where(
        (F.col("model_name") == model_name) & (F.col("stage") == stage))
    lo = F.greatest(utc_day_start("valid_from"), F.lit(first_day))
    lo = F.when(lo < F.col("valid_from"), lo + F.expr("INTERVAL 1 DAY")).otherwise(lo)
    hi = F.least(F.coalesce(F.col("valid_to"), F.lit(last_day) + F.expr("INTERVAL 1 DAY")),
                 F.lit(last_day) + F.expr("INTERVAL 1 DAY"))
    days = iv.select("version", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") < F.col("hi"))
    days = days.select("version", F.explode(F.sequence("lo", F.col("hi") - F.expr("INTERVAL 1 MICROSECOND"),
                                                       F.expr("INTERVAL 1 DAY"))).alias("as_of"))
    return days.groupBy("as_of").agg(F.max("version").alias("version"))


def promotion_events(decisions: DataFrame, current: DataFrame) -> DataFrame:
    """Registry events that apply promotion decisions.

    ``decisions`` holds model_name, staging_version and should_promote. For each promoted
    model: its Production version (if any) becomes Archived and the staging version
    becomes Production. Other models give no rows.
    """
    promote = decisions.where(F.col("should_promote")).select(
        "model_name", F.col("staging_version").cast("int").alias("staging"))
    prod = (current.where(F.col("stage") == "Production").groupBy("model_name")
            .agg(F.max("version").alias("production")))
    joined = promote.join(prod, "model_name", "left")
    rows = F.array(
        F.struct(F.col("production").alias("version"), F.lit("Archived").alias("stage")),
        F.struct(F.col("staging").alias("version"), F.lit("Production").alias("stage")))
    return (joined.select("model_name", F.inline(rows))
            .where(F.col("version").isNotNull())
            .select("model_name", F.col("version").cast("int"), "stage"))
