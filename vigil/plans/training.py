"""Training-flow jobs: ingest, validate, clean, split, feature tables and snapshots.

The census extract has no key, so each row is keyed by its file name and row
position in that file (Parquet's ``_metadata``). The key is stable across reruns
and partitionings and tells repeated rows apart, which makes the seeded split and
samples reproducible.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import features, quality, sampling
from vigil.operators.repair import repair
from vigil.plans.common import MODEL_NAME
from vigil.sources.tables import SCHEMAS, read_table, table_path
from vigil.sources.workspace import new_workspace
from vigil.spec import CENSUS

SEED = 42
TEST_SHARE = 0.2
SNAPSHOT_ROWS = 5000
ROW_KEY = ["_file", "_row"]
FEATURE_TABLES = ("features_train", "features_test")


def census_with_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw extract with its row key columns ``_file`` and ``_row``.

    Columns keep their stored order under normalised names; those that are known get their
    declared types. Names that collide once normalised are an error.
    """
    raw = spark.read.parquet(table_path(base_dir, "census_raw"))
    declared = {f.name: f.dataType for f in SCHEMAS["census_raw"].fields}
    typed = [F.col(f"`{f.name}`").cast(declared.get(name, f.dataType)).alias(name)
             for f, name in zip(raw.schema.fields, features.normalize_columns(raw).columns)]
    return raw.select(*typed, F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))


def ingested_census(spark: SparkSession, base_dir: str, keep_key: bool = False) -> DataFrame:
    """Normalised names, income as 0/1 last, feature values untouched."""
    keyed = census_with_key(spark, base_dir)
    out = features.ingest(keyed.drop(*ROW_KEY))
    if keep_key:
        out = features.ingest(keyed).select(*CENSUS.raw_order, *ROW_KEY)
    return out


def cleaned_census(spark: SparkSession, base_dir: str, keep_key: bool = False) -> DataFrame:
    """Ingested rows cleaned for modelling; shape and order unchanged."""
    return features.clean_features(ingested_census(spark, base_dir, keep_key))


def run_ingest_census(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the labelled table (replacing an earlier one) and return it read back."""
    labelled = ingested_census(spark, base_dir)
    if missing := sorted(set(CENSUS.raw_order) - set(labelled.columns)):
        raise ValueError(f"the census extract lacks columns: {missing}")
    path = os.path.join(out_dir, "census_labelled")
    labelled.write.mode("overwrite").parquet(path)
    return spark.read.schema(labelled.schema).parquet(path)


def ingest_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw extract with normalised names and a 0/1 income label, written and read back."""
    return run_ingest_census(spark, base_dir, new_workspace(spark, "ingest"))


def run_repair_census(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write usable rows to ``census_repaired`` and the rest, with problems, to ``census_quarantine``.

    Both replace earlier ones. Returns the rows of both, read back.
    """
    rows = repair(ingested_census(spark, base_dir))
    usable, barred = os.path.join(out_dir, "census_repaired"), os.path.join(out_dir, "census_quarantine")
    rows.where("accepted").drop("accepted", "problems").write.mode("overwrite").parquet(usable)
    rows.where("not accepted").drop("accepted").write.mode("overwrite").parquet(barred)
    read = lambda path, *absent: spark.read.schema(rows.drop(*absent).schema).parquet(path)
    good = read(usable, "accepted", "problems").withColumns(
        {"accepted": F.lit(True), "problems": F.array().cast("array<string>")})
    return good.unionByName(read(barred, "accepted").withColumn("accepted", F.lit(False))).select(*rows.columns)


def repair_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested rows repaired where possible, and why the others can't be used."""
    return run_repair_census(spark, base_dir, new_workspace(spark, "repair"))


def census_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share (3 places) of each income value in the ingested table."""
    labelled = ingested_census(spark, base_dir)
    per = labelled.groupBy("income").agg(F.count(F.lit(1)).alias("rows"))
    total = labelled.agg(F.count(F.lit(1))).scalar()
    return per.select("income", "rows", F.round(F.col("rows") / total, 3).alias("share"))


def expect_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the ingested table's column names equal the expected list, in order."""
    labelled = ingested_census(spark, base_dir)
    observed, ok = quality.column_order(labelled, CENSUS.raw_order)
    return spark.range(1).select(F.lit(observed).alias("observed"), F.lit(ok).alias("success"))


def expect_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null profile of all 15 columns; nine carry a required non-null share."""
    labelled = ingested_census(spark, base_dir)
    checks = [quality.Check("not_null", c, mostly=quality.NOT_NULL_MOSTLY.get(c)) for c in labelled.columns]
    res = quality.run_checks(labelled, checks)
    return res.select("column", "element_count", "missing_count", F.col("observed").alias("non_null_share"),
                      F.col("column").alias("_c"), "success").join(
        spark.createDataFrame(list(quality.NOT_NULL_MOSTLY.items()), "_c string, mostly double"), "_c", "left"
    ).select("column", "element_count", "missing_count", "non_null_share", "mostly", "success")


def expect_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of non-null values inside the allowed set, per categorical column and the label."""
    labelled = ingested_census(spark, base_dir)
    checks = [c for c in quality.census_checks() if c.kind == "in_set"]
    res = quality.run_checks(labelled, checks)
    mostly = spark.createDataFrame([(c.column, float(c.mostly)) for c in checks], "column string, mostly double")
    return res.join(mostly, "column").select("column", "element_count", "missing_count", "unexpected_count",
                                             F.col("observed").alias("in_share"), "mostly", "success")


def expect_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-missing values outside the inclusive range, for age, hours and education number."""
    labelled = ingested_census(spark, base_dir)
    checks = [c for c in quality.census_checks() if c.kind == "between"]
    res = quality.run_checks(labelled, checks)
    bounds = spark.createDataFrame([(c.column, float(c.low), float(c.high)) for c in checks],
                                   "column string, min_value double, max_value double")
    return res.join(bounds, "column").select("column", "min_value", "max_value", "element_count",
                                             "missing_count", "unexpected_count", "success")


def expect_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive income share (4 places) and whether it lies in [0.20, 0.40]."""
    labelled = ingested_census(spark, base_dir)
    chk = [c for c in quality.census_checks() if c.kind == "class_balance"]
    return quality.run_checks(labelled, chk).select(F.col("observed").alias("positive_rate"), "success")


def validate_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 21 census checks, one row each, evaluated in one scan."""
    return quality.run_suite(ingested_census(spark, base_dir))


def validation_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passed and total counts, sorted failed checks and the verdict; missing input fails."""
    try:
        return quality.gate(validate_census(spark, base_dir))
    except AnalysisException:
        return spark.range(1).select(F.lit(0).cast("long").alias("passed"), F.lit(21).cast("long").alias("total"),
                                     F.array(F.lit("input:missing")).alias("failed"), F.lit(False).alias("success"))


def validate_inference_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The census checks that apply to logged production inferences (18 rows)."""
    from vigil.plans.common import production_log

    return quality.run_checks(production_log(spark, base_dir), quality.inference_checks())


def clean_census_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned census rows: filled, stripped categories and integer numbers."""
    return cleaned_census(spark, base_dir)


def split_census(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Cleaned rows with ``split`` and ``id``, and the row key columns."""
    return sampling.stratified_split(cleaned_census(spark, base_dir, keep_key=True), CENSUS.label, ROW_KEY,
                                     seed, TEST_SHARE)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per split and income class of the seeded, exact 80/20 split."""
    return split_census(spark, base_dir).groupBy("split", "income").agg(F.count(F.lit(1)).alias("rows"))


def write_splits(split: DataFrame, out_dir: str) -> DataFrame:
    """Write features_train and features_test (and both splits without id) and return them read back."""
    spark = split.sparkSession
    staged = os.path.join(out_dir, "splits")
    split.write.mode("overwrite").partitionBy("split").parquet(staged)
    both = spark.read.parquet(staged)
    for name in ("train", "test"):
        part = both.where(F.col("split") == name)
        write_features(part.select("id", *CENSUS.raw_order), out_dir, f"features_{name}")
        part.select(*CENSUS.raw_order).write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
    tables = [read_features(spark, out_dir, f"features_{n}").withColumn("split", F.lit(n)) for n in ("train", "test")]
    out = tables[0].unionByName(tables[1])
    return out.select("split", "id", *CENSUS.raw_order)


def run_featurize_census(spark: SparkSession, base_dir: str, out_dir: str, seed: int = SEED) -> DataFrame:
    """Split the cleaned rows and write both splits as feature tables; return them read back."""
    return write_splits(split_census(spark, base_dir, seed).drop(*ROW_KEY), out_dir)


def featurize_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned census rows split 80/20 by income, numbered per split, as feature tables."""
    return run_featurize_census(spark, base_dir, new_workspace(spark, "featurize"))


def write_features(df: DataFrame, out_dir: str, table: str, overwrite: bool = True) -> None:
    """Overwrite or append a feature table; appends continue ids after the current maximum."""
    if table not in FEATURE_TABLES:
        raise ValueError(f"unknown feature table {table!r}; expected one of {FEATURE_TABLES}")
    path = os.path.join(out_dir, table)
    if overwrite:
        df.write.mode("overwrite").parquet(path)
        return
    spark = df.sparkSession
    try:
        current = spark.read.parquet(path).agg(F.max("id")).scalar()
    except AnalysisException:
        current = F.lit(None)
    offset = F.coalesce(current + 1, F.lit(0))
    df.withColumn("id", (F.col("id") + offset).cast("long")).write.mode("append").parquet(path)


def read_features(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Scan a feature table by name."""
    if table not in FEATURE_TABLES:
        raise ValueError(f"unknown feature table {table!r}; expected one of {FEATURE_TABLES}")
    return spark.read.parquet(os.path.join(out_dir, table))


def run_append_training_features(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Overwrite features_train with the train split, then append the test split after it."""
    split = split_census(spark, base_dir).drop(*ROW_KEY)
    staged = os.path.join(out_dir, "splits")
    split.write.mode("overwrite").partitionBy("split").parquet(staged)
    both = spark.read.parquet(staged)
    cols = ["id", *CENSUS.raw_order]
    write_features(both.where(F.col("split") == "train").select(*cols), out_dir, "features_train")
    write_features(both.where(F.col("split") == "test").select(*cols), out_dir, "features_train", overwrite=False)
    return read_features(spark, out_dir, "features_train").select(*cols)


def append_training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The train split written to a feature table with the test split appended after it."""
    return run_append_training_features(spark, base_dir, new_workspace(spark, "append-features"))


def next_version(spark: SparkSession, base_dir: str, model_name: str = MODEL_NAME,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """One row: 1 + the highest version of ``model_name`` registered by ``as_of`` (1 when none)."""
    events = read_table(spark, base_dir, "stage_events").where(F.col("model_name") == model_name)
    if as_of is not None:
        events = events.where(F.col("event_time") <= F.lit(as_of))
    return events.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).cast("int").alias("version"))


def reference_sample(train: DataFrame, key: list[str], n: int = SNAPSHOT_ROWS, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) train rows without replacement, seeded."""
    return sampling.sample_without_replacement(train, n, key, seed, salt="snapshot")


def build_reference_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded sample of min(5000, N) cleaned train rows, labelled with the next version."""
    train = split_census(spark, base_dir).where(F.col("split") == "train")
    sample = reference_sample(train, ["id"])
    version = next_version(spark, base_dir).select(F.col("version").cast("string")).scalar()
    return sample.select(version.alias("model_version"), *CENSUS.raw_order)


def run_build_reference_snapshot(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the snapshot under its version's own partition, never replacing another version."""
    snap = build_reference_snapshot(spark, base_dir)
    path = os.path.join(out_dir, "reference_snapshot")
    (snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_version").parquet(path))
    return spark.read.parquet(path).select(*snap.columns)


def run_init_feature_store(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Create the store's absent tables under ``root``, load them and list columns and rows.

    The training splits replace the feature tables' rows; logged inferences are added once per id,
    so a second run changes nothing.
    """
    features = ["id bigint", *(f"{c} {'int' if c in CENSUS.numeric else 'string'}" for c in (c for c in CENSUS.raw_order if c != CENSUS.label))]
    inference = ["id bigint", "timestamp timestamp", *(c for c in features[1:] if not c.startswith("fnlwgt ")),
                 "prediction int", "prediction_proba float", "model_version string"]
    tables = {"features_train": [*features, "income int"], "features_test": [*features, "income int"],
              "features_inference": inference}
    for name, columns in tables.items():
        # "ignore" leaves a table that exists as it is.
        spark.createDataFrame([], ", ".join(columns)).write.mode("ignore").parquet(os.path.join(root, name))
    split = split_census(spark, base_dir).drop(*ROW_KEY).checkpoint(eager=True)
    for part in ("train", "test"):
        write_features(split.where(F.col("split") == part).select("id", *CENSUS.raw_order), root, f"features_{part}")
    path = os.path.join(root, "features_inference")
    held = spark.read.parquet(path).select("id")
    logged = read_table(spark, base_dir, "inference_log").dropDuplicates(["id"]).join(held, "id", "left_anti")
    (logged.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in inference])
     .write.mode("append").parquet(path))
    rows = {name: spark.read.parquet(os.path.join(root, name)).count() for name in tables}
    listing = [(name, at, *column.split(), rows[name])
               for name, columns in tables.items() for at, column in enumerate(columns, 1)]
    return spark.createDataFrame(listing, "table_name string, position int, column_name string, data_type string, "
                                          "rows bigint")


def init_feature_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature store's tables, created, loaded and listed column by column."""
    return run_init_feature_store(spark, base_dir, new_workspace(spark, "feature-store"))
