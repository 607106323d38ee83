"""String and number cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing whitespace; inner spaces, case and Unicode stay."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_category(c: Column) -> Column:
    """Null becomes 'Unknown', then the edges are stripped; '?' and '' stay values."""
    return strip_edges(F.coalesce(c.cast("string"), F.lit("Unknown")))


def coerce_int(c: Column) -> Column:
    """Parse a number, truncate toward zero to int; null, NaN, infinite or unparsable give 0."""
    d = c.try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.coalesce(F.when(finite, d.try_cast("int")), F.lit(0))


def is_missing(c: Column, is_double: bool) -> Column:
    """Null, or NaN for double columns."""
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()
