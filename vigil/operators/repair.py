"""Repair of labelled rows before the quality gate, and the reasons that bar the rest."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import strip_edges
from vigil.operators.quality import BETWEEN
from vigil.spec import CENSUS, FeatureSpec

#: Categories without which a row can't be used.
REQUIRED = ("education", "sex")


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def repaired_category(c: Column, allowed: tuple[str, ...] = ()) -> Column:
    """Strip the edges, turn '?' and '' into null, and give allowed values their usual case."""
    text = strip_edges(c)
    known = F.when(~text.isin("?", ""), text)
    if not allowed:
        return known
    usual = F.create_map(*[F.lit(v) for value in allowed for v in (value.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)), value)])
    return F.coalesce(F.try_element_at(usual, _ascii_lower(known)), known)


def repair(df: DataFrame, spec: FeatureSpec = CENSUS) -> DataFrame:
    """``df`` with repaired categories, ``accepted`` and ``problems``, the sorted columns that bar a row.

    Numbers and the label stay as they are. Missing or out-of-range bounded numbers, missing required
    categories and values outside a closed set bar a row. Repairing repaired rows changes nothing.
    """
    fixed = df.withColumns({c: repaired_category(F.col(c), spec.allowed.get(c, ())) for c in spec.categorical})
    bad = {c: F.isnan(c) | ~F.col(c).between(low, high) for c, (low, high) in BETWEEN.items()}
    bad = {c: F.coalesce(wrong, F.lit(True)) for c, wrong in bad.items()}
    bad |= {c: F.coalesce(~F.col(c).isin(*values), F.lit(c in REQUIRED)) for c, values in spec.allowed.items()}
    problems = F.array_compact(F.array(*[F.when(bad[c], F.lit(c)) for c in sorted(bad)]))
    return fixed.withColumn("problems", problems).select(
        *df.columns, (F.size("problems") == 0).alias("accepted"), "problems")
