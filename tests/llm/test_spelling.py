"""Near words against all edit distances, and chains of forms."""

from __future__ import annotations

import random

from vigil.llm import spelling


def distance_is_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def test_near_words_equal_all_distances(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abñ", k=rng.randint(7, 9))): rng.randint(1, 9) for _ in range(500)}  # many anagrams
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    expected = {(a, b, words[b]) for a in words for b in words if distance_is_one(a, b)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_forms_lead_to_the_root(spark):
    words = [("remember", 5000), ("remembe", 400), ("remmbe", 3), ("separate", 30), ("separete", 3),
             ("seperate", 30), ("seperete", 3), ("alonewolf", 7)]
    table = spark.createDataFrame(words, "word string, n long")
    rows = {r.word: r for r in spelling.group_variants(table).collect()}
    assert rows["remmbe"].root == "remember" and rows["remmbe"].form == "remembe"
    assert rows["remember"].form is None and rows["remember"].root == "remember"
    assert rows["seperete"].form == "seperate" and rows["seperete"].n_near == 2
    assert rows["separete"].form == "separate" and rows["separete"].form_n == 30
    assert rows["alonewolf"].n_near == 0 and len(rows) == len(words)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 ÷÷÷", "Straßen-Ähre Don't", "same words", "same words", "x" * 100_000]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, word string")
    runs = sorted(r.run for r in spelling.letter_runs(docs).collect())
    assert runs == sorted(["÷÷÷", "straßen", "Ähre", "don", "t", "same", "same", "words", "words", "x" * 100_000])
    counted = spelling.count_words(spark.createDataFrame([(w,) for w in ["shorter"] * 2 + ["single words"] + [None]], "word string"))
    assert [tuple(r) for r in counted.collect()] == [("shorter", 2)]
