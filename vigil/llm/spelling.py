"""Spelling variants of frequent words, found by PartEnum signatures of their letters.

A word is treated as the multiset of its letters, a binary vector with one dimension for each letter
and repetition. One inserted, deleted or replaced letter changes at most two dimensions. So if the
letters are partitioned into four parts, any two near words agree on some pair of parts, and each word
gets one signature for each of the six pairs. Anagrams agree on all of them; so a signature is joined
together with the half of the word that the edit leaves as it was. Pairs that meet are verified by
their edit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored

#: Runs of Latin letters; lower case is taken of A to Z only.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 7
FEWEST = 2
#: A word is a variant of a near one that is this many times as frequent.
TIMES = 10
#: Parts of the alphabet, and those that one edit can change.
PARTS = 4
CHANGED = 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run``, each maximal run of letters of the whole texts, in lower case.

    Null and empty texts have none. Repeated rows give their runs again.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", run.alias("run")).select("doc_id", F.translate("run", _UPPER, _LOWER).alias("run"))


def count_words(words: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words long and frequent enough to be grouped."""
    long = words.select("word").where(F.char_length("word") >= SHORTEST)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST)


def alphabet_parts(words: DataFrame) -> list[str]:
    """The letters of all words in ``PARTS`` parts of about equal frequency."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    parts, sizes = [""] * PARTS, [0] * PARTS
    for letter, n in letters.orderBy(F.desc("count"), "letter").collect():  # at most some tens of thousands
        least = sizes.index(min(sizes))
        parts[least] += letter
        sizes[least] += n
    return parts


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` one edit apart, both ways, with ``near_n``, the frequency of the latter.

    A word of m letters meets others of m and of m + 1: whatever the edit, either their first m // 2
    letters or their last m - m // 2 are equal. Pairs that meet more than once are listed once.
    """
    parts = alphabet_parts(words)
    letters = F.array_join(F.sort_array(F.split("word", "")), "")
    signatures = F.array(*(F.translate(letters, "".join(changed), "") for changed in combinations(parts, CHANGED)))
    size = F.char_length("word")
    sides = F.array(F.expr("substring(word, 1, shorter div 2)"),
                    F.expr("substring(word, -(shorter - shorter div 2), shorter - shorter div 2)"))
    keyed = (words.select("word", "n", signatures.alias("signatures"),
                          F.explode(F.array(size, size - 1)).alias("shorter"))
             .select("word", "n", "shorter", "signatures", F.posexplode(sides).alias("side", "kept"))
             .select("word", "n", "shorter", "side", "kept", F.posexplode("signatures").alias("parts", "signature"))
             .select(F.xxhash64("shorter", "side", "kept", "parts", "signature").alias("key"), "word", "n",
                     (size == F.col("shorter")).alias("is_shorter")))
    a, b = keyed.alias("a"), keyed.alias("b")  # without renaming, both sides share one shuffle
    met = (F.col("a.word") < F.col("b.word")) & (F.col("a.is_shorter") | F.col("b.is_shorter"))
    pair = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"),
                                 F.col(f"{y}.n").alias("near_n"))
    return (a.join(b, F.col("a.key") == F.col("b.key")).where(met & (F.levenshtein("a.word", "b.word", 1) == 1))
            .select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("pair")).select("pair.*").distinct())


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at each word of ``forms``.

    Every step leads to a far more frequent word, so chains are short and have no loops. Each round
    doubles the steps taken; only whether something changed reaches the driver.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of ``words`` (word, n).

    Words must be distinct. The form of a word is its most frequent near word (of equally frequent ones
    the first in code-point order) if that is at least ``TIMES`` as frequent, else null. The root is the
    last word that forms lead to; a word without a form is its own.
    """
    words = stored(words.select("word", F.col("n").cast("long")), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("form"),
        (-F.col("best.col1")).alias("form_n")), "near-words")
    is_variant = F.col("form_n") >= TIMES * F.col("n")
    named = near.select("word", "n", "n_near", *(F.when(is_variant, F.col(c)).alias(c) for c in ("form", "form_n")))
    roots = follow(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
