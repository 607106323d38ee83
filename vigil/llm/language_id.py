"""Language identification by multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labelled text by language and hash bucket. The matrix of
log probabilities (languages x buckets) has a fixed height and goes to every task, which sums
the rows of a text's n-grams in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
UNKNOWN = "und"
#: Added to every count, so that an n-gram new to a language doesn't rule it out.
SMOOTHING = 0.5
#: Characters hashed at a time.
_CHUNK = 1 << 18


def learning_rows(key: str = "doc_id") -> Column:
    """True for the three quarters of rows, by a checksum of their key, that models may learn from."""
    return F.crc32(F.col(key).cast("string")) % 4 != 2


def is_held_out(key: str = "doc_id") -> Column:
    return F.coalesce(~learning_rows(key), F.lit(False))


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of a lower-cased text, in blocks."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    for at in range(0, len(chars), _CHUNK):
        block = chars[at:at + _CHUNK + max(ORDERS) - 1]
        hashed = np.zeros(len(block), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            own = min(_CHUNK, len(block) - n + 1)
            if own <= 0:
                break
            hashed = (hashed[:len(block) - n + 1] + block[n - 1:]) * np.uint32(2654435761)
            hashed ^= hashed >> np.uint32(15)
            if n in ORDERS:
                yield hashed[:own] % np.uint32(BUCKETS)


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``lang``, ``bucket``, ``n``: n-gram counts over all rows whose text and lang aren't null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in ngram_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                names=["lang", "bucket", "n"])

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    return (rows.mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log probabilities, one row per bucket.

    All languages are equally likely beforehand. Without labelled rows there is no language.
    """
    counts = count_ngrams(labelled).toPandas()  # at most languages x BUCKETS rows
    langs = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(langs)), SMOOTHING)
    table[counts["bucket"], np.searchsorted(langs, counts["lang"])] += counts["n"] if len(counts) else 0
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row from its whole text alone.

    Texts that are null or hold no letter are ``und`` with score 0, as is everything under a model
    without languages. Of equally likely languages the first by name is taken. The score is the
    probability of the language with the evidence per n-gram scaled to a text of 50 n-grams at most.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x languages floats

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, table = shared.value
        for batch in batches:
            named, scores = [], []
            for text in batch.column(1).to_pylist():
                if not langs or not text or not any(map(str.isalpha, text)):
                    named.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total, n = np.zeros(len(langs)), 0
                for buckets in ngram_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS) @ table
                    n += len(buckets)
                chance = np.exp((total - total.max()) * min(1.0, 50 / n))
                best = int(total.argmax())
                named.append(langs[best])
                scores.append(float(chance[best] / chance.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model of the documents that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    return identify(docs, fit(docs.where(learning_rows()))).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
