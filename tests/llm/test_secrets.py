"""Secret scans over made-up credentials: findings, verdicts and redaction."""

from __future__ import annotations

import random

from vigil.llm import secrets


def made_up(spark, n=300):
    """Texts with keys, tokens and harmless numbers, all invented for this test."""
    rng = random.Random(2)
    pick = lambda chars, k: "".join(rng.choices(chars, k=k))
    docs = [(-1, None, "a", 1), (-2, "", None, 1), (-3, "no candidate at all", "a/b", 1), (-4, "x" * 50_000, "a", 1)]
    for i in range(n):
        kind = i % 3
        value = [pick("0123456789abcdef", 40), "AKIA" + pick("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", 15) + "7",
                 pick("123456789", 16)][kind]
        docs.append((i, ["so token = \"%s\" here", "then %s again and %s", "card %s was used"][kind].replace("%s", value),
                     "src/app", 1))
    return spark.createDataFrame(docs, "doc_id long, text string, path string, score int")


def test_forest_tells_secrets_from_numbers(spark):
    docs = made_up(spark)
    rows = secrets.scan(docs).collect()
    assert len(rows) == 400
    assert all(r.is_secret == (r.doc_id % 3 < 2) for r in rows)
    clean = {r.doc_id: r.text for r in secrets.redact(docs, secrets.scan(docs)).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert clean.keys() == before.keys()
    assert clean[0] == 'so token = "[secret]" here' and clean[1] == "then [secret] again and [secret]"
    assert all(clean[d] == before[d] for d in before if d < 0 or d % 3 == 2)


def test_without_labels_of_both_kinds(spark):
    docs = made_up(spark, 2)
    assert all(r.is_secret for r in secrets.scan(docs).collect())
    assert secrets.scan(docs.limit(0)).count() == 0
    assert secrets.redact(docs.limit(0), secrets.scan(docs.limit(0))).count() == 0


def test_named_values_of_any_length_and_signs(spark):
    """All credentials are made up for this test."""
    rng = random.Random(5)
    pick = lambda chars, k: "".join(rng.choices(chars, k=k))
    secret = lambda: pick("abcdefghijkmnpqrstuvwxyzABCDEFGH", rng.randint(5, 20)) + pick("23456789", 1) + pick("&!#%", 1)
    docs = [f'{name} = "{secret()}"\nnext' for name in ("password", "api_key", "client_secret") for _ in range(60)]
    docs += [f"{name}: {value} more" for name in ("password", "secret", "token") for value in
             ("always", "null", "required", "being", "kept", "True", "your_password", "getpass()", "${TOKEN}")] * 3
    caught = ['password = "Tr0ub4dor&3"', 'secret = "correcthorsebatterystaple"', "{'db_password': 'it is 4 words'}"]
    left = ["The secret: always be kind.", "password = getpass.getpass()", "author: Someone Else", "password = null",
            "token == 2026-01-01", 'password = ""', "the passwords:", "Tr0ub4dor&3 alone"]
    rows = [(None if i % 7 == 0 else i, text, "src") for i, text in enumerate(docs + caught + left)]
    table = spark.createDataFrame(rows, "doc_id long, text string, path string")
    clean = {r.text for r in secrets.redact(table, secrets.scan(table)).collect()}
    assert {'password = "[secret]"', 'secret = "[secret]"', "{'db_password': '[secret]'}"} <= clean
    assert set(left) <= clean and not set(caught) & clean
    assert not set(docs[:180]) & clean and set(docs[180:]) <= clean
