"""Quality counts against plain Python, the binomial bound, and certified cutoffs."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from vigil.llm import quality_rules as rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ODD = [None, "", " \n\n ", "a b", "a b c", "a b c a b c", "x " * 5000, "a a a a\na a a a\n\n\x0b\nb", "é|# 漢字 x <a>\r\n", "a b c d\n" * 60]


def test_counts_equal_plain_python(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.unionAll(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(ODD)], docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: tuple(r[n] for n in NAMES) for r in rules.text_counts(docs).collect()}
    assert found == {d: plain_counts(t) for d, t in texts.items()}


def test_binomial_tail(spark):
    cases = [(k, n) for n in (1, 20, 900, 3000) for k in (0, 1, 5, 30) if k <= n]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", rules.binomial_tail(F.col("k"), F.col("n"), 0.0125).alias("p")).collect()
    for r in rows:
        exact = sum(math.comb(r.n, i) * 0.0125 ** i * 0.9875 ** (r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.p, exact if r.k < r.n * 0.0125 else 1.0, rel_tol=1e-9), r


def made_up(spark, n):
    """Made-up texts: good ones, and bad ones full of signs, in one language."""
    good = " ".join(f"word{i}" for i in range(60))
    docs = [(i, good if i % 4 else good.replace(" ", "### "), "en", True) for i in range(n)]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, kept boolean"),
            spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)], "doc_id long, quality int"))


def test_rules_reject_bad_and_keep_good(spark):
    rows = rules.judge(*made_up(spark, 1600)).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in rows)


def test_too_few_labels_certify_nothing(spark):
    docs, labels = made_up(spark, 80)
    assert all(r.kept for r in rules.judge(docs, labels).collect())
    assert all(r.kept for r in rules.judge(docs, labels.limit(0)).collect())
    assert rules.judge(docs.limit(0), labels).count() == 0
