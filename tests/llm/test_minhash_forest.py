"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from vigil.llm.components import components
from vigil.llm.minhash_forest import ORDERS, candidates, near_duplicates, perhaps_in, signatures


def word_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {d: word_shingles(t) for d, t in texts.items()}
    group = {d: d for d in texts}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(sets[d]), root(d)) for d in texts}


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \n ", "Two words", "two  WORDS", "é É", "É é", "x " * 3000, "x " * 5]
    for _ in range(25):  # originals that share a passage, and copies with more and more changes
        own = rng.choices(words, k=rng.choice([8, 60, 200])) + passage
        texts.append(" ".join(own))
        for changes in range(rng.choice([0, 1, 5, 9])):
            own = list(own)
            own[rng.randrange(len(own))] = rng.choice(words)
            texts += [" ".join(own)] * rng.choice([1, 1, 3])
    return dict(enumerate(texts))


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(d, t, b"z") for d, t in texts.items()], "doc_id long, text string, signature binary")
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_documents_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(
        {r.doc_id: r.text for r in docs.collect()})


def test_separately_edited_copies_join_their_original(spark):
    """Each copy resembles only the original (0.80), not the other copies (0.66)."""
    rng = random.Random(5)
    original = [f"w{rng.randrange(10_000)}" for _ in range(500)]
    texts = [original]
    for copy in range(1000):
        texts.append(list(original))
        for i in range(11):
            texts[-1][45 * i + rng.randrange(5, 40)] = f"edit{copy}-{i}"
    rows = [(5000 - i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {4000}
    assert [r.doc_id for r in found if r.kept] == [4000]


def test_few_pairs_join_a_large_group(spark):
    rng = random.Random(7)
    passage = [f"w{i}" for i in range(300)]
    rows = [(d, " ".join([*passage, *(f"own{d}-{i}" for i in range(rng.choice([1, 40])))])) for d in range(600)]
    pairs = candidates(signatures(spark.createDataFrame(rows, "doc_id long, text string"))).cache()
    joining = pairs.where("joins")
    assert joining.count() <= ORDERS * len(rows) and joining.count() < 0.6 * pairs.count()
    assert sorted(components(joining).collect()) == sorted(components(pairs).collect())


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 99)] + [(200, 150), (150, 150), (7, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(100)} | {150: 150, 200: 150}


def test_filter_keeps_every_listed_document_and_few_others(spark):
    docs = spark.range(-5000, 5000).withColumnRenamed("id", "doc_id")
    listed = docs.where("doc_id % 10 = 0")
    kept = perhaps_in(docs, listed)
    assert kept.columns == ["doc_id"]
    assert kept.join(listed, "doc_id").count() == 1000
    assert kept.count() < 1050


def test_rows_without_an_id_join_known_documents(spark):
    rows = [(3, "a b c d e f"), (None, "a b c d e f"), (None, "g h i j k l"), (None, None), (4, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == sorted(
        [(3, 3, True), (None, 3, False), (None, None, True), (None, None, True), (4, 4, True)], key=str)
