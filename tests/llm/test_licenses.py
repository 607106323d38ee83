"""Licenses from notices and from directories above."""

from __future__ import annotations

import hashlib
import math
import re
import textwrap
from collections import Counter

from vigil.llm.licenses import TEMPLATES, TEXTS, licenses, match_notices


def test_notices_and_inheritance(spark):
    docs = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x", "text without any"),
            (3, "a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), (4, "a/b2/x", None),
            (5, "a/x", "long text " * 50 + "\nLicensed under CC BY-NC 4.0.\nmore"), (6, "q/x", ""),
            (7, None, "nothing"), (8, "q/y", "the driving licence of a cat"), (9, "a/b/c/x", "repeated"),
            (9, "a/b/c/x", "repeated"), (10, "x", "at the root")]
    table = spark.createDataFrame([(*d, "?") for d in docs], "doc_id long, path string, text string, license string")
    rows = licenses(table).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.license, r.source, r.directory) for r in rows} == {
        1: ("MIT", "notice", None), 2: ("Apache-2.0", "directory", "a/b"), 3: ("Apache-2.0", "notice", None),
        4: ("MIT", "directory", "a"), 5: ("CC-BY-NC-4.0", "notice", None), 6: (None, None, None),
        7: (None, None, None), 8: (None, None, None), 9: ("Apache-2.0", "directory", "a/b"), 10: (None, None, None)}
    assert licenses(table.limit(0)).count() == 0


def wrapped(text, sign, width=70):
    return "\n".join(f"{sign} {line}" for line in textwrap.wrap(text, width))


def test_headers_license_files_and_spdx_lines(spark):
    texts = dict(TEXTS)
    code = "\n\n" + "def run(values):\n    return [value + 1 for value in values]\n" * 30
    mit, bsd = texts["MIT"].split(" The above"), texts["BSD-3-Clause"].split(" 3. ")
    docs = [("MIT", "// SPDX-License-Identifier: MIT" + code), ("GPL-3.0", "# SPDX-License-Identifier: GPL-3.0-or-later" + code),
            ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */" + code),
            ("GPL-3.0", wrapped(texts["GPL-3.0"], "#") + code), ("AGPL-3.0", wrapped(texts["AGPL-3.0"], " *") + code),
            ("Apache-2.0", "# Copyright 2020 Someone\n#\n" + wrapped(texts["Apache-2.0"], "#") + code),
            ("MIT", f"MIT License\n\nCopyright (c) 2020 Someone\n\n{wrapped(mit[0], '')}\n\n{wrapped('The above' + mit[1], '')}"),
            ("BSD-3-Clause", f"Copyright 2020 Someone\n\n{wrapped(bsd[0], '')}\n3. {wrapped(bsd[1], '')}"),
            ("BSD-2-Clause", wrapped(texts["BSD-2-Clause"], "//") + code),
            (None, "All rights reserved. Copyright 2020 Someone" + code), (None, "She had no licence to drive, and no permission.")]
    table = spark.createDataFrame([(i, None, text) for i, (_, text) in enumerate(docs)], "doc_id long, path string, text string")
    found = {r.doc_id: r.license for r in licenses(table).collect()}
    assert [found[i] for i in range(len(docs))] == [license for license, _ in docs]


def test_cosine_equals_brute_force(spark):
    notices = ["Licensed under the Apache License", "released under the MIT License, not the BSD License", "MIT mit MIT", ""]
    terms = lambda text: Counter(re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower()))
    known = [(license, terms(text)) for license, text in TEMPLATES]
    idf = lambda term: 1 + math.log((len(known) + 1) / (sum(term in t for _, t in known) + 1))
    vector = lambda counts: {term: n * idf(term) for term, n in counts.items()}
    dot = lambda a, b: sum(w * b.get(term, 0) for term, w in a.items())
    cosine = lambda a, b: dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) if a and b else 0.0
    by_key = {hashlib.md5(n.encode()).digest(): n for n in notices}
    found = {by_key[bytes(r.notice_key)]: r for r in match_notices(spark.createDataFrame([(n,) for n in notices], "notice string"), 0.01).collect()}
    assert found.keys() == set(notices) - {""}
    for notice, row in found.items():
        best = max(cosine(vector(terms(notice)), vector(t)) for _, t in known)
        assert math.isclose(row.cosine, best, rel_tol=1e-9)


def test_every_template_matches_its_own_license(spark):
    notices = spark.createDataFrame([(f"{text}.",) for _, text in TEMPLATES], "notice string")
    found = {bytes(r.notice_key): r.license for r in match_notices(notices).collect()}
    assert found == {hashlib.md5(f"{text}.".encode()).digest(): license for license, text in TEMPLATES}
