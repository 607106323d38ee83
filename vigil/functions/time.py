"""UTC calendar expressions that do not depend on the session time zone.

Days, dates and ISO texts are computed from epoch seconds, so a job gives the same
daily windows and partition dates whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_start(ts: Column | str) -> Column:
    """The UTC midnight at or before ``ts`` (a timestamp)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / _DAY) * _DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY).cast("int"))


def utc_iso(ts: Column | str) -> Column:
    """``ts`` as ISO-8601 UTC text to the second, such as 2026-08-31T00:00:00Z."""
    secs = F.unix_seconds(_col(ts))
    sod = F.pmod(secs, F.lit(_DAY))
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sod, F.lit(60)).cast("string"), 2, "0")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("Z"))
