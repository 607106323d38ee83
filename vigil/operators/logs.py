"""Views of the inference log: replays removed, shadow rows separated, time windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.spec import SHADOW_PREFIX


def is_shadow(version: Column | str = "model_version") -> Column:
    c = F.col(version) if isinstance(version, str) else version
    return c.startswith(SHADOW_PREFIX)


def unique_ids(log: DataFrame) -> DataFrame:
    """One row per logged id; rows replayed after restarts are identical copies."""
    return log.dropDuplicates(["id"])


def production_rows(log: DataFrame) -> DataFrame:
    """Rows scored by the Production model (shadow copies left out)."""
    return log.where(~is_shadow())


def since(log: DataFrame, as_of: dt.datetime, days: int, upper: bool = False) -> DataFrame:
    """Rows with timestamp >= as_of - days (inclusive); with ``upper`` also < as_of."""
    cond = F.col("timestamp") >= F.lit(as_of - dt.timedelta(days=days))
    if upper:
        cond = cond & (F.col("timestamp") < F.lit(as_of))
    return log.where(cond)
