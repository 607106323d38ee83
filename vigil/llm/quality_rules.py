"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule compares one number of a text with a cutoff. Labelled documents decide the cutoffs,
for each language apart: a cutoff may be used only if the exact binomial upper bound on the share
of good documents it rejects lies within the rule's part of the allowed risk, at a confidence
corrected for all cutoffs, rules and languages tried. Of the certified cutoffs the one that best
tells bad from good is taken. Languages with too few labels to certify anything have no rules
beyond the base.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
REPEATED_PERCENT = 50
#: Share of good documents of a language that all rules together may reject, and the chance of more.
RISK = 0.05
ERROR = 0.05
#: A good document rejected weighs as much as so many bad ones kept.
COST = 5
CUTOFFS = (0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.45, 0.65, 0.9)
#: Numbers a text is judged by, all higher for worse texts.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "shouts": "n_shouts / n_words",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and counts over each whole text; a null text has no words.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the words
    in three-word windows that the text holds twice or more: windows are sorted with their places,
    so equal ones are neighbours, and overlapping places count once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id", "lang", F.filter(F.split(text, SPACE, -1), lambda w: w != "").alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"))
    hashes = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    window = lambda h, i: F.struct(F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("i"))
    windows = hashes.select("*", F.slice(F.transform("hashes", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))
                            .alias("windows"))
    ordered = windows.select("*", F.when(
        F.size(F.array_distinct(F.transform("windows", lambda w: w["h"]))) < F.size("windows"),
        F.sort_array("windows")).alias("ordered"))
    twice = lambda w, k: ((w["h"] == F.get("ordered", k - 1)["h"]) | (w["h"] == F.get("ordered", k + 1)["h"]))
    places = ordered.select("*", F.sort_array(F.transform(
        F.filter("ordered", lambda w, k: F.coalesce(twice(w, k), F.lit(False))), lambda w: w["i"])).alias("places"))
    covered = F.aggregate(F.transform("places", lambda p, k: F.least(
        F.lit(3), F.coalesce(F.get("places", k + 1) - p, F.lit(3)))), F.lit(0), lambda total, n: total + n)
    return places.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_shouts", F.size("lines").alias("n_lines"))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def _log_factorial(x: Column) -> Column:
    """ln(x!) by Stirling's series ten steps further up, where it is exact to rounding."""
    y = x.cast("double") + 10
    series = y * F.ln(y) - y + 0.5 * F.ln(2 * math.pi * y) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - sum(F.ln(x + j) for j in range(1, 11))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n p; 1 from there on.

    Terms are added from the k-th down; they shrink so fast that those left out don't count.
    """
    k, n = k.cast("long"), n.cast("long")
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    steps = F.least(k, (100 + 12 * F.sqrt(n * p)).cast("long"))
    state = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(s: Column, j: Column) -> Column:
        term = s["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    series = F.aggregate(F.when(steps > 0, F.sequence(F.lit(1).cast("long"), steps)).otherwise(
        F.array().cast("array<bigint>")), state, add, lambda s: s["total"])
    return F.when(k < n * p, F.exp(top) * series).otherwise(1.0)


def certified_cutoffs(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang`` and ``cutoffs``, a map of rule to cutoff, from labelled documents that pass the base.

    Languages are told apart as they are written; null is one of them.
    """
    judged = counts.where(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id")
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    exceeded = lambda value: F.filter(cutoffs, lambda cut: cut < F.expr(value))
    # Documents by language, rule and the cutoffs that they exceed: a small table.
    table = stored(judged.select("lang", "quality", F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), exceeded(value).alias("over")) for rule, value in RULES.items()])))
        .groupBy("lang", "rule", "over").agg(F.count_if(F.col("quality") == 1).alias("lost"),
                                             F.count_if(F.col("quality") == 0).alias("caught")), "exceeded-cutoffs")
    tests = max(1, table.select("lang").distinct().count()) * len(RULES) * len(CUTOFFS)
    table = table.withColumn("good", F.sum("lost").over(Window.partitionBy("lang", "rule")))
    gain = F.col("caught") - COST * F.col("lost")
    best = (table.select("lang", "rule", "good", F.explode("over").alias("cut"), "lost", "caught")
            .groupBy("lang", "rule", "good", "cut").agg(F.sum("lost").alias("lost"), F.sum("caught").alias("caught"))
            .where((binomial_tail(F.col("lost"), F.col("good"), RISK / len(RULES)) <= ERROR / tests) & (gain > 0))
            .groupBy("lang", "rule").agg(F.max_by("cut", F.struct(gain, "cut")).alias("cut")))
    return best.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut"))).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every row of ``docs`` with ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Repeated rows are judged alike, and
    columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    counts = stored(text_counts(docs), "text-counts")
    cutoffs = stored(certified_cutoffs(counts, labels).withColumnRenamed("lang", "of"), "cutoffs")
    over = F.lit(False)
    for rule, value in RULES.items():
        over = over | F.coalesce(F.expr(value) > F.col("cutoffs")[rule], F.lit(False))
    failed = base_failed()
    return counts.join(cutoffs, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        *counts.columns, failed.alias("base_failed"),
        F.when(failed, False).otherwise(~over).alias("kept"))


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
