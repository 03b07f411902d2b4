"""Licence notices within sentences, and strings that only look like secrets."""

import random
import string

from linkrank.llm import credentials, language, licences


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {(r.doc_id, r.licence) for r in licences.licence_matches(docs).collect()}


def test_notices_within_sentences(spark):
    texts = [
        "This project is licensed under the MIT License - see the LICENSE file for details.",
        "This file is licensed under the MIT License.",
        "Released under the MIT License (see LICENSE).",
        "We see the MIT License as long.",
    ]
    assert found(spark, texts) == {(0, "MIT"), (1, "MIT"), (2, "MIT")}


def test_very_long_identifier_line(spark):
    expression = "MIT" + " OR (MIT)" * 20_000
    assert found(spark, [f"SPDX-License-Identifier: {expression}\nmore", "\n" * 300_000]) == {(0, expression)}


def test_addresses_and_paths_are_no_secrets():
    plain = [
        "https://example.org/2024/03/how-to-build-things-quickly", "/usr/local/lib/python3/site-packages/numpy_core_multiarray",
        "docs/v2/getting-started_with_spark4/index", "COVID19-vaccination-centre-opening-hours", "20240301-120000-0001-22-33-44",
    ]
    assert [credentials.entropy_spans(text) for text in plain] == [[]] * len(plain)
    draw = random.Random(1)  # made-up keys
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(30, 60))) for _ in range(500)]
    assert sum(bool(credentials.entropy_spans(key)) for key in keys) >= 495


def test_numbers_are_no_letters():
    assert [bool(language._HAS_LETTER.search(t)) for t in ["½", "² ①", "Ⅷ", "12_", "字", "é1"]] == [False] * 4 + [True] * 2
