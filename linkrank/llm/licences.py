"""Find licence texts and notices by their sentences.

Known licence sentences have identifiers; a rule is an ordered list of identifiers. Sentences of
a text are normalised to lower-case words and looked up, and a rule matches where its identifiers
follow each other without another known sentence between them. All of it is DataFrame code.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Known sentences by identifier, as they stand in licence texts and notices.
SENTENCES = {
    "apache2-notice": "Licensed under the Apache License, Version 2.0",
    "apache2-notice-file": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache2-comply": "you may not use this file except in compliance with the License",
    "apache2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache2-as-is": (
        'Unless required by applicable law or agreed to in writing, software distributed under the License is '
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'
    ),
    "apache2-see": "See the License for the specific language governing permissions and limitations under the License",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-include": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software"
    ),
    "mit-as-is": (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"
    ),
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by4-notice": "Licensed under CC BY 4.0",
    "cc-by-sa4-notice": "Licensed under CC BY-SA 4.0",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-advertising": (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement"
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    ),
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "cc0-dedicated": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide"
    ),
    "spdx": "SPDX-License-Identifier",
}

# (rule, SPDX identifier, sentence identifiers in order)
RULES = [
    ("apache-2.0 notice", "Apache-2.0", ["apache2-notice"]),
    ("apache-2.0 header", "Apache-2.0",
     ["apache2-notice-file", "apache2-comply", "apache2-copy", "apache2-as-is", "apache2-see"]),
    ("mit notice", "MIT", ["mit-notice"]),
    ("mit licensed notice", "MIT", ["mit-notice-licensed"]),
    ("mit text", "MIT", ["mit-grant", "mit-include", "mit-as-is"]),
    ("gpl-3.0 notice", "GPL-3.0-only", ["gpl3-notice"]),
    ("cc-by-nc-4.0 notice", "CC-BY-NC-4.0", ["cc-by-nc4-notice"]),
    ("cc-by-4.0 notice", "CC-BY-4.0", ["cc-by4-notice"]),
    ("cc-by-sa-4.0 notice", "CC-BY-SA-4.0", ["cc-by-sa4-notice"]),
    ("bsd-2-clause text", "BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("bsd-3-clause text", "BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("bsd-4-clause text", "BSD-4-Clause",
     ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("isc text", "ISC", ["isc-grant"]),
    ("isc text with and", "ISC", ["isc-grant-and"]),
    ("0bsd text", "0BSD", ["0bsd-grant"]),
    ("mpl-2.0 header", "MPL-2.0", ["mpl2-form"]),
    ("unlicense text", "Unlicense", ["unlicense-free"]),
    ("cc0-1.0 dedication", "CC0-1.0", ["cc0-dedicated"]),
    ("spdx line", "", ["spdx"]),  # names its licence itself
]

# GNU headers differ in the licence's name and version, and in the punctuation before the version.
_GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
for _short, (_name, _versions) in _GNU.items():
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _fsf = "as published by the Free Software Foundation"
    SENTENCES[f"{_short}-terms"] = f"{_terms} {_fsf}"
    for _version in _versions:
        _spdx, _of = f"{_short}-{_version if '.' in _version else _version + '.0'}", f"version {_version} of the License"
        SENTENCES |= {
            f"{_spdx}-or-later": f"{_terms} {_fsf}, either {_of}, or (at your option) any later version",
            f"{_spdx}-only": f"{_terms} {_fsf}, {_of}",
            f"{_spdx}-only-short": f"{_terms} version {_version} {_fsf}",
            f"later-{_version}": f"either {_of}, or (at your option) any later version",
            f"only-{_version}": _of,
        }
        RULES += [
            (f"{_spdx.lower()} header", f"{_spdx}-or-later", [f"{_spdx}-or-later"]),
            (f"{_spdx.lower()} header in parts", f"{_spdx}-or-later", [f"{_short}-terms", f"later-{_version}"]),
            (f"{_spdx.lower()} only header", f"{_spdx}-only", [f"{_spdx}-only"]),
            (f"{_spdx.lower()} only header in parts", f"{_spdx}-only", [f"{_short}-terms", f"only-{_version}"]),
            (f"{_spdx.lower()} only short header", f"{_spdx}-only", [f"{_spdx}-only-short"]),
        ]

# One-line notices: every way to begin with every name.
_BEGINNINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under",
               *(f"This {_thing} is licensed under" for _thing in ("project", "software", "file", "library", "package", "program"))]
_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU GPL, version 2", "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU GPL, version 3", "the GPLv3"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "Unlicense": ["the Unlicense"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
}
for _spdx, _names in _NAMES.items():
    for _notice in (f"{_begin} {_name}" for _begin in _BEGINNINGS for _name in _names):
        if _notice not in SENTENCES.values():
            SENTENCES[_notice] = _notice
            RULES.append((_notice.lower(), _spdx, [_notice]))

# Sentences end at .!?;: before white space or a comma, at blank lines unless an address follows,
# and before a remark such as "- see the LICENSE file for details".
_SENTENCE_END = r"""(?<=[.!?;:])["')]*[\s,]+|(?:\n[ \t\r]*+){2,}+(?!https?:)|,? [-–—(]{0,3} ?(?=[Ss]ee\b)"""
# What source files put before each line of a comment.
_COMMENT_MARK = r"(?m)^[ \t]*+(?:/\*+|\*+/?|#+|//+|;+|--+|%+|<!--|>+|dnl\b|(?i:rem)\b)"
# An identifier line becomes a sentence of its own that keeps its expression.
_SPDX = "SPDX-License-Identifier"
# Possessive quantifiers keep Java's matcher from calling itself once for every term.
_TERM = r"\(*+[A-Za-z0-9.+:-]++\)*+"
_EXPRESSION = rf"{_TERM}(?: ++(?:AND|OR|WITH) ++{_TERM})*+"
# The BSD clause on endorsements names the holders in many ways.
_ENDORSE = r"^.*?\bmay (?:not )?(be used to endorse or promote products derived)\b.*"
_SHORT = 14  # words of a notice that may stand on a line without a full stop


def normalised(sentence: Column) -> Column:
    """Lower-case ASCII words and numbers with one space between them."""
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, _ENDORSE, "$1")


def _sentences(text: Column, known: Iterable[str]) -> Column:
    """The sentences of a text without comment marks, with wrapped lines joined.

    A known sentence also begins where it opens a line, and a short one ends with its line, so
    notices are found between lines without punctuation.
    """
    words = [re.findall("[A-Za-z0-9]+", re.split(_SENTENCE_END, sentence)[0]) for sentence in known]
    phrases = lambda found: "|".join(sorted({"[^A-Za-z0-9\\n]+".join(w) for w in found if w}, key=lambda p: (-len(p), p)))
    bare = F.regexp_replace(text, _COMMENT_MARK, "")
    bare = F.regexp_replace(bare, rf"(?i)\n(?=[^A-Za-z0-9\n]*+(?:{phrases(w[:4] for w in words)})\b)", "\n\n")
    if short := phrases(w for w in words if len(w) <= _SHORT):
        bare = F.regexp_replace(bare, rf"(?im)^([^A-Za-z0-9\n]*+(?:{short})[^A-Za-z0-9\n]*+)$", "$1\n\n")
    bare = F.regexp_replace(bare, rf"{_SPDX}:[ \t]*({_EXPRESSION})", f"\n\n{_SPDX}=$1\n\n")
    return F.split(bare, _SENTENCE_END)


def _known(spark: SparkSession, sentences: dict[str, str]) -> DataFrame:
    """``(sentence_id, words)``: what each known sentence looks like after splitting and normalising."""
    rows = spark.createDataFrame(list(sentences.items()), "sentence_id string, sentence string")
    parts = F.transform(F.split("sentence", _SENTENCE_END), normalised)
    return rows.select("sentence_id", F.element_at(F.filter(parts, lambda p: p != ""), 1).alias("words"))


def licence_matches(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    sentences: dict[str, str] | None = None, rules: list[tuple[str, str, list[str]]] | None = None,
) -> DataFrame:
    """``(id, licence, rule, first_sentence, last_sentence)`` of every rule found in a whole text.

    Sentence positions count from 0. A match inside a longer match of the same text is left out.
    Null and empty texts match nothing. Rows that repeat an id are read as separate texts only if
    their texts differ; exact repeats give one set of matches.
    """
    spark = docs.sparkSession
    sentences = sentences or SENTENCES
    known = _known(spark, sentences)
    steps = spark.createDataFrame(
        [(rule, licence, i, len(ids), s) for rule, licence, ids in rules or RULES for i, s in enumerate(ids)],
        "rule string, licence string, step int, steps int, sentence_id string",
    )
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(_sentences(F.col(text_col), sentences.values())).alias("position", "sentence"))
    # Both tables are as large as the rule book, whatever the input.
    hits = (
        rows.withColumn("named", F.when(F.col("sentence").startswith(f"{_SPDX}="), F.substring("sentence", len(_SPDX) + 2, 1 << 30)))
        .select("id", "text_hash", "position", "named", normalised(F.when(F.col("named").isNull(), F.col("sentence")).otherwise(_SPDX)).alias("words"))
        .join(F.broadcast(known), "words").select("id", "text_hash", "position", "sentence_id", "named").distinct()
    )
    in_text = Window.partitionBy("id", "text_hash").orderBy("position")
    ordered = hits.withColumn("nth", F.row_number().over(in_text))
    # Steps of one match keep the same distance between their place in the rule and in the text.
    matches = (
        ordered.join(F.broadcast(steps), "sentence_id")
        .withColumn("licence", F.when(F.col("licence") == "", F.col("named")).otherwise(F.col("licence"))).where("licence is not null")
        .groupBy("id", "text_hash", "licence", "rule", "steps", (F.col("nth") - F.col("step")).alias("begin"))
        .agg(F.count("*").alias("found"), F.min("position").alias("first_sentence"), F.max("position").alias("last_sentence"))
        .where("found = steps")
    )
    earlier = Window.partitionBy("id", "text_hash").orderBy("first_sentence", F.desc("last_sentence"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("last_sentence").over(earlier)
    return (
        matches.withColumn("covered", F.coalesce(covered, F.lit(-1))).where("last_sentence > covered")
        .select(F.col("id").alias(id_col), "licence", "rule", "first_sentence", "last_sentence")
    )
