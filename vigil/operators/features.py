"""Feature preparation: column names, the 0/1 label, cleaning, model order and category codes.

All of it is column expressions in one projection per step, so it stays inside
whole-stage code generation, and the same cleaning serves training and scoring.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.text import clean_category, coerce_int, strip_edges
from vigil.sources.workspace import materialize
from vigil.spec import CENSUS, FeatureSpec


def normalize_name(name: str) -> str:
    """Lower-case; hyphens and spaces become underscores."""
    return re.sub(r"[- ]", "_", name.lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to normalised names; two columns mapping to one name is an error."""
    names = [normalize_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after normalisation: {dupes}")
    return df.toDF(*names)


def encode_label(df: DataFrame, source: str = "class", target: str = "income",
                 positive: str = ">50K") -> DataFrame:
    """Replace the string label by 0/1: strip edges, drop every '.', 1 only for ``positive``.

    Null and any other value give 0.
    """
    cleaned = F.replace(strip_edges(F.col(source)), F.lit("."), F.lit(""))
    label = cleaned.eqNullSafe(F.lit(positive)).cast("int")
    cols = [F.col(c) if c != source else label.alias(target) for c in df.columns]
    return df.select(*cols)


def ingest(raw: DataFrame, spec: FeatureSpec = CENSUS) -> DataFrame:
    """Raw extract to labelled table: normalised names, integer label last, values untouched."""
    labelled = encode_label(normalize_columns(raw), target=spec.label)
    return labelled.select(*[c for c in labelled.columns if c != spec.label], spec.label)


def clean_features(df: DataFrame, spec: FeatureSpec = CENSUS) -> DataFrame:
    """Fill and strip categories, coerce numbers to int, label to int; shape unchanged."""
    cols = {}
    for c in df.columns:
        if c in spec.categorical:
            cols[c] = clean_category(F.col(c))
        elif c in spec.numeric:
            cols[c] = coerce_int(F.col(c))
        elif c == spec.label:
            cols[c] = F.col(c).cast("int")
    return df.withColumns(cols)


def conform(df: DataFrame, spec: FeatureSpec = CENSUS, keep: Sequence[str] = ()) -> DataFrame:
    """Project onto the model's features in model order, cleaned; absent columns become 0 or 'Unknown'."""
    out = [F.col(k) for k in keep]
    for c in spec.features:
        if c in df.columns:
            out.append((clean_category(F.col(c)) if c in spec.categorical else coerce_int(F.col(c))).alias(c))
        else:
            out.append((F.lit("Unknown") if c in spec.categorical else F.lit(0)).alias(c))
    return df.select(*out)


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, code): each column's distinct values numbered from 0 in code-point order.

    Values are cut into ranges by column and value, numbered within their range and moved up by the
    sizes of the ranges before it, so even one column's vocabulary is spread over many tasks.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    vocab = df.select(F.inline(cells)).where(F.col("value").isNotNull()).distinct()
    order = F.col("value").cast("binary")
    # Ranges come from a sample, so they are stored before anything depends on them.
    ranged = materialize(vocab.repartitionByRange("column", order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("column", "_range").agg(F.count("*").alias("_n")).select(
        "column", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("column", "_range").orderBy(order))
    return ranged.withColumn("_place", place).join(starts, ["column", "_range"]).select(
        "column", "value", (F.col("_start") + F.col("_place") - 1).cast("int").alias("code"))


def encode_categories(df: DataFrame, codes: DataFrame, columns: Sequence[str],
                      keep: Sequence[str] = ("id",), unseen: int = -1) -> DataFrame:
    """Replace each listed column by its code; values the codes lack (and nulls) get ``unseen``.

    One equi-join per column against that column's slice of the code table; the planner
    broadcasts slices that are small and shuffles otherwise.
    """
    out = df.select(*keep, *columns)
    for c in columns:
        slice_ = codes.where(F.col("column") == c).select(
            F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        out = out.join(slice_, c, "left").withColumn(c, F.coalesce(f"_code_{c}", F.lit(unseen))).drop(
            f"_code_{c}")
    return out.select(*keep, *[F.col(c).cast("int") for c in columns])
