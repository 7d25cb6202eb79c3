"""Which licence each file is under, by its own text or its nearest licence file.

A file's lines, paragraphs and leading comments, and licence files as a whole,
are compared with licence statements, headers and full licence texts by the
cosine of their TF-IDF vectors.  Titles and SPDX tags are read word for word:
in texts so short, one other word makes another licence.  Files without a
statement of their own inherit the licence of the closest directory above them
that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import stored

#: The full texts, one file for each licence.
TEXTS = Path(__file__).with_name("licences")
#: GNU licences: (licence, name, version).
GNU = [
    ("AGPL-3.0", "Affero General", "3"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
]
_GNU_TERMS = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License"
_GNU_GRANT = _GNU_TERMS + " as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
_GNU_NOTICE = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details. You should have received"
    " a copy of the GNU {0} Public License along with this program. If not, see <https://www.gnu.org/licenses/>."
)
GNU_STATEMENTS = [
    "This work is licensed under the GNU {0} Public License, version {1}",
    _GNU_TERMS + " version {1} as published by the Free Software Foundation.",
    _GNU_GRANT,
    _GNU_GRANT + _GNU_NOTICE,
]
#: Creative Commons licences: (short name, long name).
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-SA", "Attribution-ShareAlike"),
]
_APACHE = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
_APACHE_COPY = _APACHE + " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
#: Statements and headers by which the licences are recognised: (licence, statement).
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE_COPY),
    (
        "Apache-2.0",
        _APACHE_COPY + " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
        " \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
        " governing permissions and limitations under the License.",
    ),
    ("BSD-3-Clause", _BSD),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Released under the MIT License"),
    ("MIT", _MIT),
    (
        "MIT",
        _MIT + " and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", _MPL + ". If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((licence, text.format(name, version)) for licence, name, version in GNU for text in GNU_STATEMENTS),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0") for short, _ in CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {long} 4.0 International License.") for short, long in CREATIVE_COMMONS),
]
#: Titles that name one licence: (licence, title).
TITLES = [
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "ISC License"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *((f"CC-{short}-4.0", f"{before}{long} 4.0 International") for short, long in CREATIVE_COMMONS for before in ("", "Creative Commons ")),
]
#: Titles that leave the version open; anything more exact in the file comes first.
OPEN_TITLES = [("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License")]
#: Names of licence files, without their extension.
LICENCE_FILES = ["license", "licence", "copying", "unlicense"]
LEAST_COSINE = 0.8

_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Lines without words, which end a paragraph.
_GAP = r"\n(?:[^A-Za-z0-9\n]*+\n)++"
#: The comments that a file begins with, one after another.
_COMMENT = r'\G\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|"""(?s:.*?)"""|(?:[ \t]*+(?:#|//|;|--|%|\*)[^\n]*+(?:\n|\z))++)'
_SPDX_ID = r"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
_SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_ID}(?: +(?:AND|OR|WITH) +{_SPDX_ID})*)"
#: What decides first: exact words, then the longest kind of passage.
_OPEN, _LINE, _PARAGRAPH, _COMMENTS, _WHOLE, _EXACT = range(6)


def _terms(line: Column) -> Column:
    """Words and version numbers in lower case."""
    return F.regexp_extract_all(F.lower(line), F.lit(_TERM), 0)


def _words(text: str) -> list[str]:
    """Like ``_terms``, for one text."""
    return re.findall(_TERM, text.lower())


def _file_name(path: Column) -> Column:
    """The name without directories and extension, in lower case."""
    return F.regexp_extract(F.lower(path), r"([^/.]*)[^/]*$", 1)


def _weights(files: DataFrame, terms: list[str]) -> tuple[dict[str, float], float]:
    """The inverse document frequency of each statement term over all lines, and that of other words."""
    wanted = F.broadcast(files.sparkSession.createDataFrame([(t,) for t in terms], "term string"))
    lines = files.select(F.explode(F.split("text", "\n")).alias("line"))
    seen = lines.select(F.explode(F.array_distinct(_terms(F.col("line")))).alias("term")).join(wanted, "term")
    counts = {r.term: r["count"] for r in seen.groupBy("term").count().collect()}
    # The commonest term bounds the weights from below; no further pass for the number of lines.
    most = max(counts.values(), default=1)
    weights = {t: 1 + math.log((most + 1) / (counts.get(t, 0) + 1)) for t in terms}
    return weights, sorted(weights.values())[len(weights) // 2]


def _deciding(vectors: list[dict[str, float]], weights: dict[str, float], least: float) -> set[str]:
    """Terms of which a passage needs at least one to come near any statement.

    Without so much of a statement's vector, the cosine cannot reach ``least``.
    Terms that give much of a vector and occur in few texts are taken first.
    """
    out = set()
    for vector in vectors:
        rest = total = sum(w * w for w in vector.values())
        for term, weight in sorted(vector.items(), key=lambda x: (-x[1] * x[1] * math.exp(weights[x[0]]), x[0])):
            if rest < least * least * total:
                break
            out.add(term)
            rest -= weight * weight
    return out


def _passages(files: DataFrame, deciding: set[str]) -> DataFrame:
    """``(path, kind, at, text)`` of the passages that hold a deciding term."""
    near = lambda text: F.arrays_overlap(_terms(text), F.array(*map(F.lit, sorted(deciding))))
    kinds = [
        (_LINE, F.split("text", "\n")),
        (_PARAGRAPH, F.split("text", _GAP)),
        (_COMMENTS, F.regexp_extract_all("text", F.lit(_COMMENT), 0)),
        (_WHOLE, F.when(_file_name(F.col("path")).isin(LICENCE_FILES), F.array("text")).otherwise(F.array().cast("array<string>"))),
    ]
    each = F.array(*(F.struct(F.lit(kind).alias("kind"), texts.alias("texts")) for kind, texts in kinds))
    passages = files.where(near(F.col("text"))).select("path", F.explode(each).alias("k")).select("path", "k.kind", F.explode("k.texts").alias("text"))
    return passages.where(near(F.col("text"))).distinct().withColumn("at", F.xxhash64("kind", "text"))


def stated_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(path, licence, cosine)`` of the best statement in each file that has one."""
    spark = files.sparkSession
    statements = STATEMENTS + [(f.stem, f.read_text(encoding="utf-8")) for f in sorted(TEXTS.glob("*.txt"))]
    counts = [Counter(_words(text)) for _, text in statements]
    titles = [(" ".join(_words(t)), licence, kind) for kind, named in ((_EXACT, TITLES), (_OPEN, OPEN_TITLES)) for licence, t in named]
    weights, other = _weights(files, sorted(set().union(*counts, *(t.split() for t, _, _ in titles))))
    vectors = [{t: n * weights[t] for t, n in c.items()} for c in counts]
    entries = []
    for i, vector in enumerate(vectors):
        norm = math.sqrt(sum(w * w for w in vector.values()))
        entries += [(i, statements[i][0], t, w / norm) for t, w in vector.items()]
    statement_terms = F.broadcast(spark.createDataFrame(entries, "statement int, licence string, term string, share double"))
    idf = F.broadcast(spark.createDataFrame(list(weights.items()), "term string, idf double"))

    deciding = _deciding(vectors, weights, least) | {max(t.split(), key=weights.get) for t, _, _ in titles} | {"spdx"}
    passages = stored(_passages(files, deciding))
    counted = passages.select("path", "kind", "at", F.explode(_terms(F.col("text"))).alias("term")).groupBy("path", "kind", "at", "term").agg(F.count("*").alias("tf"))
    weighed = counted.join(idf, "term", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(other)))
    square = F.col("weight") * F.col("weight")
    lengths = weighed.groupBy("path", "kind", "at").agg(F.sqrt(F.sum(square)).alias("length"), F.sqrt(F.sum(F.when(F.col("idf").isNotNull(), square))).alias("known"))
    # No cosine is above the share of the passage that is in words of the statements.
    lengths = lengths.where(F.col("known") >= (least - 1e-6) * F.col("length"))
    products = weighed.join(lengths, ["path", "kind", "at"]).join(statement_terms, "term").groupBy("path", "kind", "at", "length", "statement", "licence")
    cosines = products.agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    cosines = cosines.select("path", "kind", "licence", F.round(F.col("product") / F.col("length"), 9).alias("cosine")).where(F.col("cosine") >= least)

    named = F.broadcast(spark.createDataFrame(titles, "words string, licence string, kind int"))
    titled = passages.select("path", F.col("kind").alias("of"), F.array_join(_terms(F.col("text")), " ").alias("words")).join(named, "words")
    # A line alone may be the middle of a sentence.
    titled = titled.withColumn("kind", F.when(F.col("of") == _LINE, F.least("kind", "of")).otherwise(F.col("kind")))
    tags = passages.where(F.col("kind") == _LINE).select("path", F.explode(F.regexp_extract_all("text", F.lit(_SPDX), 1)).alias("tag"))
    tags = tags.where(~F.upper("tag").isin("NONE", "NOASSERTION")).select("path", F.lit(_EXACT).alias("kind"), F.regexp_replace("tag", r"-only\b|-or-later\b|\+", "").alias("licence"))
    exact = titled.select("path", "kind", "licence").union(tags).withColumn("cosine", F.lit(1.0))
    best = F.min(F.struct((-F.col("kind")).alias("order"), (-F.col("cosine")).alias("far"), "licence"))
    return cosines.unionByName(exact).groupBy("path").agg(best.alias("b")).select("path", "b.licence", (-F.col("b.far")).alias("cosine"))


def file_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``files(path, text)`` as ``(path, licence, cosine, licence_file)``, one row for each row.

    ``licence_file`` is the directory whose licence file the licence comes
    from; it is null where the file states its own.  Directories are separated
    by ``/``.  Of several licence files in a directory the closest to a
    statement counts, then the first name.  Files without any licence, with
    null texts and no licence above them, or without a path have null.  Of
    texts with the same path, any statement counts for all.  Other columns
    are ignored.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    stated = stored(stated_licences(files.where("path IS NOT NULL"), least))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    best = F.min(F.struct((-F.col("cosine")).alias("far"), "licence"))
    given = stated.where(_file_name(F.col("path")).isin(LICENCE_FILES)).groupBy(folder.alias("above")).agg(best.alias("b")).select("above", "b.licence")

    paths = files.select("path", folder.alias("folder"))
    # Once for each directory, however many files it has.
    folders = paths.where("path IS NOT NULL").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "licence")).alias("n"))
        .select("folder", F.col("n.above").alias("above"), F.col("n.licence").alias("inherited"))
    )
    out = paths.join(stated, "path", "left").join(nearest, "folder", "left")
    return out.select(
        "path",
        F.coalesce("licence", "inherited").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNull(), F.col("above")).alias("licence_file"),
    )
