"""The stages from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(rows.columns)
    left = {r.doc_id for r in rows.select("doc_id").distinct().collect()}
    assert 20 < len(left) < docs.count()


def test_every_stage_takes_no_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns and found.count() == 0, name
    assert corpus_pipeline.pack_sequences(spark, docs, sf0001).count() == 0


def test_one_of_repeated_rows_stays_and_missing_ids_are_made(spark, sf0001):
    one, two = ("the quick brown fox jumps over one lazy dog", "entirely other words that no one else has written here")
    rows = spark.createDataFrame([(7, one), (7, one), (8, two), (None, two), (None, "a text of its own"), (None, None)],
                                 "doc_id long, text string").withColumn("_g", F.lit("kept"))
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, rows, sf0001)
    assert found.columns == rows.columns
    left = [(r.doc_id, r.text) for r in found.collect()]
    assert len(left) == 4 and sorted(t for _, t in left if t) == sorted([one, two, "a text of its own"])
    assert (7, one) in left and all(i is not None for i, _ in left)
