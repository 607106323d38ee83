"""Licenses of documents, from their own notices or from the nearest directory above.

Notices are compared with templates by the cosine of sparse TF-IDF vectors: single lines that speak of
a license, whole paragraphs, and all such paragraphs of a document together, as in a license file. A
document that is mostly notice, or named like a license file, speaks for its directory; documents
without a notice of their own take the license of the nearest directory above them that has one. All
of it runs as DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.sources.tables import read_table

SIMILAR = 0.5
#: Identifiers that files name in an SPDX line; those of one license share its name here.
SPDX = {name: (name,) for name in (
    "Apache-2.0", "MIT", "BSD-3-Clause", "BSD-2-Clause", "ISC", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
    "CC0-1.0", "Unlicense")} | {name: (name, f"{name}-only", f"{name}-or-later") for name in (
        "GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0")}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General "
        "Public License as published by the Free Software Foundation, either version {1} of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        "GNU {0}General Public License for more details.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
#: Standard headers and license texts, by SPDX identifier.
TEXTS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("GPL-3.0", _GNU.format("", "3")), ("GPL-2.0", _GNU.format("", "2")), ("AGPL-3.0", _GNU.format("Affero ", "3")),
    ("LGPL-3.0", _GNU.format("Lesser ", "3")), ("LGPL-2.1", _GNU.format("Lesser ", "2.1")),
    ("BSD-2-Clause", _BSD), ("BSD-3-Clause", f"{_BSD} 3. {_BSD_NAMES}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
#: Notices as projects write them, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is free software under the terms of the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 Creative Commons Attribution"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0 Creative Commons Attribution ShareAlike"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
TEMPLATES = NOTICES + TEXTS + tuple(
    (name, f"SPDX-License-Identifier: {written}") for name, all_written in SPDX.items() for written in all_written)
_NOTICE = (r"(?i)licen[cs]e|copyright|spdx|public domain|permission is hereby|permission to use, copy|redistributions? (and use|of|in)\b"
           r"|neither the name of")

_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def _terms(c: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)


def _key(notice: Column | str) -> Column:
    return F.unhex(F.md5(notice))


def _weights(rows: DataFrame, key: str, idf: DataFrame, unseen: float) -> DataFrame:
    """``key``, ``term`` and the TF-IDF weight, scaled so that each key's vector has length 1."""
    terms = rows.select(key, F.explode(_terms("notice")).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
    raw = terms.join(idf, "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(unseen)))
    norm = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norm, key).select(key, "term", (F.col("w") / F.col("norm")).alias("w"))


def match_notices(notices: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``notice_key``, ``license`` and ``cosine`` of each distinct ``notice`` that resembles a template.

    Terms carry the notice's short key, never its text, which may be as long as a document. Of equally
    similar templates the first identifier by name is taken.
    """
    spark = notices.sparkSession
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, license string, notice string")
    n = len(TEMPLATES)
    idf = templates.select("template", F.explode(F.array_distinct(_terms("notice"))).alias("term")).groupBy("term").agg(
        (F.log((F.lit(n) + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    unseen = 1 + math.log(n + 1)
    known = _weights(templates, "template", idf, unseen).withColumnRenamed("w", "v")
    own = _weights(notices.select("notice").distinct().withColumn("notice_key", _key("notice")), "notice_key", idf, unseen)
    cosine = (own.join(F.broadcast(known), "term").groupBy("notice_key", "template")  # the templates: a few hundred terms
              .agg(F.sum(F.col("w") * F.col("v")).alias("cosine")).where(F.col("cosine") >= similar)
              .join(F.broadcast(templates.select("template", "license")), "template"))
    return cosine.groupBy("notice_key").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best")).select(
        "notice_key", "best.license", (-F.col("best.c")).alias("cosine"))


def _above(path: Column) -> Column:
    """All directories above a path, the nearest last; the root is the empty path."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``source`` (``notice``, ``directory`` or null), ``cosine`` and ``directory``.

    Reads ``doc_id``, ``path`` and ``text``. A document's most similar notice decides; a directory's
    license is the commonest among its license files, ties by name. Null paths and texts have
    neither; rows that repeat an id are one document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    speaking = lambda parts: F.filter(parts, lambda part: part.rlike(_NOTICE))
    size = lambda c: F.regexp_count(c, F.lit(r"\S+"))
    # A paragraph ends at a line without letters or digits, so comment signs don't join paragraphs.
    said = docs.where(F.col("text").rlike(_NOTICE)).select(
        "doc_id", "path", size(text).alias("words"), speaking(F.split(text, r"\r?\n")).alias("lines"),
        speaking(F.split(text, r"\n(?:[^\p{L}\p{N}\n]*\n)+")).alias("paragraphs"))
    whole = F.array_join("paragraphs", "\n")
    spoken = stored(said.select("doc_id", "path", "words", F.explode(F.array_distinct(
        F.concat("lines", "paragraphs", F.array(whole)))).alias("notice")), "notices")
    keyed = spoken.select("doc_id", "path", "words", _key("notice").alias("notice_key"), size(F.col("notice")).alias("said"))
    own = (keyed.join(match_notices(spoken), "notice_key").groupBy("doc_id").agg(
        F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best"), F.min("path").alias("path"),
        F.max("said").alias("said"), F.min("words").alias("words")))
    own = stored(own.select(F.col("doc_id").alias("of"), "path", "best.license", (-F.col("best.c")).alias("cosine"),
                            ((2 * F.col("said") >= F.col("words")) | F.coalesce(F.col("path").rlike(_FILE), F.lit(False))
                             ).alias("is_file")), "own-licenses")
    votes = own.where("is_file and path is not null").groupBy(
        F.element_at(_above(F.col("path")), -1).alias("directory"), F.col("license").alias("theirs")).count()
    directories = votes.groupBy("directory").agg(
        F.min(F.struct((-F.col("count")).alias("n"), "theirs")).alias("most")).select("directory", "most.theirs")
    # Paths of documents share few directories: licenses are looked up for these, then joined once.
    parents = docs.where("path is not null").select(F.element_at(_above(F.col("path")), -1).alias("parent")).distinct()
    nearest = (parents.select("parent", F.posexplode(F.concat(_above(F.col("parent")), F.array("parent"))).alias("depth", "directory"))
               .join(directories, "directory").groupBy("parent").agg(
        F.max(F.struct("depth", "directory", "theirs")).alias("up")).select("parent", "up.directory", "up.theirs"))
    parent = F.element_at(_above(F.coalesce("path", F.lit(""))), -1)
    return (docs.select("doc_id", "path").withColumn("at", F.when(F.col("path").isNotNull(), parent)).drop("path")
            .join(own.select("of", "license", "cosine"), F.col("doc_id") == F.col("of"), "left")
            .join(nearest, F.col("at") == F.col("parent"), "left")
            .select("doc_id", F.coalesce("license", "theirs").alias("license"),
                    F.when(F.col("license").isNotNull(), "notice").when(F.col("theirs").isNotNull(), "directory").alias("source"),
                    "cosine", F.when(F.col("license").isNull(), F.col("directory")).alias("directory")))


def license_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license of every document, with its source and language as directories."""
    docs = read_table(spark, base_dir, "documents")
    return licenses(docs.select("doc_id", F.concat_ws("/", "source", "lang", "doc_id").alias("path"), "text"))
