"""Fingerprints, near-duplicates, secrets, licences, languages and web pages on small texts."""

import base64
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm import credentials, fingerprints, language, licences, simhash, webpages


def invented(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) + draw.choice(["", "", "", "."]) for _ in range(words))


def clashing(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, fp int, place int")


def test_differences_are_recovered_whatever_their_number():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64)) for n in (0, 1, 5, 60, 3000)]
    left, right = [s for s in sets for _ in sets], [s for _ in sets for s in sets]
    left.append(sets[4]), right.append(sets[4][7:])
    wanted = [len(set(a.tolist()) ^ set(b.tolist())) for a, b in zip(left, right)]
    assert fingerprints.differences(left, right).tolist() == wanted
    pair, digest, side = fingerprints.recovered(left, right)
    found = set(zip(pair.tolist(), digest.tolist(), side.tolist()))
    assert found == {(i, d, s) for i, (a, b) in enumerate(zip(left, right)) for s, x, y in ((1, a, b), (-1, b, a)) for d in set(x.tolist()) - set(y.tolist())}


def test_differing_passages_of_two_versions():
    assert fingerprints.differing_passages("One. Two. Three.", "One. 2. Three. Four.") == ([" Two."], [" 2.", " Four."])
    assert fingerprints.differing_passages(None, "One.") == ([], ["One."]) and fingerprints.differing_passages("", None) == ([], [])


def test_edits_follow_the_id_order(spark):
    texts = [(40, invented(1)), (3, None), (7, invented(2)), (8, invented(2)), (-5, "é" * 33), (90, ""), (91, "One. Two."), (12, invented(4, 9000))]
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(clashing(spark, texts)).collect()}
    ordered = sorted((i, t or "") for i, t in texts)
    assert len(rows) == len(texts)
    for (i, text), (j, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = rows[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b, c = (set(fingerprints.passage_digests(t).tolist()) for t in (text, edited, after))
        assert np.isclose(r["near_edited"], len(a & b) / len(a | b) if a | b else 1)
        assert np.isclose(r["near_next"], len(a & c) / len(a | c) if a | c else 1)
        assert len(base64.b64decode(r["fingerprint"])) == 14 * fingerprints.BASE_CELLS
    assert rows[7]["fingerprint"] == rows[8]["fingerprint"] and rows[7]["near_next"] == 1


def test_edit_of_one_and_of_no_document(spark):
    one = fingerprints.compare_with_edits(clashing(spark, [(None, "Lone text.")])).collect()
    assert [(r["doc_id"], r["near_next"]) for r in one] == [(None, 1.0)]
    assert fingerprints.compare_with_edits(clashing(spark, [])).count() == 0


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_the_definition():
    for text in [None, "", " \n", "One", "Two W ords", "ÀB c D e f", invented(3, 700)]:
        assert simhash.simhash(text) == simhash_by_hand(text)


def test_close_fingerprints_lose_no_pair(spark):
    draw = random.Random(9)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for bits in range(1, 6):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp bigint"))
    assert {(r["a"], r["b"]) for r in found.collect()} == wanted and found.count() == len(wanted)


def test_near_duplicate_groups(spark):
    base = invented(11, 1500)
    texts = [(5, base), (2, base + " more"), (9, base.upper()), (4, invented(12)), (7, None), (6, " "), (None, base), (8, invented(13))]
    rows = simhash.near_duplicate_groups(clashing(spark, texts)).collect()
    assert {(r["id"], r["component"]) for r in rows} == {(5, 2), (2, 2), (9, 2), (None, 2), (4, 4), (7, 6), (6, 6), (8, 8)}


# The credentials below are made up for these tests.
def test_near_duplicates_send_no_table_through_the_driver(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (3, None)], "doc_id bigint, text string")
    rows = simhash.near_duplicate_groups(docs)
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_secrets_of_fixed_patterns():
    text = "é token = \"abc\" PASSWORD:'hunter2hunter2' api_key=12345 AKIA" + "Q7" * 8 + " AKIA12 " + "ab12" * 6 + " " + "f" * 23
    found = [(s.kind, text[s.start : s.end]) for s in credentials.find_secrets(text)]
    assert found == [("assign", "PASSWORD:'hunter2hunter2"), ("access", "AKIA" + "Q7" * 8), ("hex", "ab12" * 6)]
    assert credentials.redact(text).count("[SECRET]") == 3


def test_case_is_ascii_only_and_overlaps_count_per_kind():
    assert credentials.find_secrets("toKen=abcdefgh1") == []
    token = "secret=" + "0a" * 12
    assert [s.kind for s in credentials.find_secrets(token)] == ["assign", "hex"]
    assert credentials.redact(token) == "[SECRET]"


def test_entropy_spans_give_way_to_fixed_patterns_only_where_they_overlap():
    draw = random.Random(3)
    # Made-up keys of random characters, some of them assigned to a name.
    key = lambda: "".join(draw.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789", k=draw.randint(8, 60)))
    text = "".join(draw.choice(["token=", "secret: ", "", "", "AKIA"]) + key() + draw.choice([" ", ".", "="]) for _ in range(3000))
    base, more = credentials.base_spans(text), credentials.entropy_spans(text)
    free = [s for s in more if all(b.end <= s.start or s.end <= b.start for b in base)]
    assert 0 < len(free) < len(more)
    found = credentials.find_secrets(text)
    assert found == sorted(found, key=lambda s: s.start)
    assert [s for s in found if not s.kind.endswith("_entropy")] == base
    assert set(free) <= set(found)
    fixed, reported = ({i for s in spans for i in range(s.start, s.end)} for spans in (base, set(found) - set(base)))
    assert not fixed & reported
    # Only short pieces, such as the start of a name, may go unreported.
    missed = "".join("x" if i in wanted else " " for wanted in [{i for s in more for i in range(s.start, s.end)} - fixed - reported] for i in range(len(text)))
    assert max(map(len, missed.split()), default=0) < credentials.WINDOW


def test_the_rest_of_a_secret_beside_a_fixed_pattern_or_a_sample_word():
    key = "x8Kq2LmZ9vTr4WsYb7NcQe1Uf6Hd3Jg5Pa0RtVwX"
    for text in ("AKIA" + "Q7" * 8 + "/" + key, "0a1b2c3d" * 4 + "_" + key, "example/" + key, key + "-EXAMPLE"):
        assert key[:20] not in credentials.redact(text) and key[-20:] not in credentials.redact(text)
    assert credentials.redact("DB_ADMIN_token=" + key) == "DB_ADMIN_[SECRET]"
    for text in ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"):
        assert credentials.find_secrets(text) == []


def test_entropy_windows_equal_a_direct_count():
    draw = random.Random(2)
    run = "aaaaaaaaaaaaaaaaaaaaaaaa" + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789ABCDEF", k=40)) + "b" * 30
    covered = set()
    for i in range(len(run) - 19):
        counts = np.unique(list(run[i : i + 20]), return_counts=True)[1] / 20
        if -(counts * np.log2(counts)).sum() >= 3.7:
            covered |= set(range(i, i + 20))
    assert {i for a, b in credentials.random_windows(run, 3.7) for i in range(a, b)} == covered


def test_allow_list_and_columns(spark):
    odd = [None, "", "id 123e4567-e89b-12d3-a456-426614174000", "some-long/path/of/ordinary-words", "x" * 50_000, "key x8Kq2LmZ9vTr4WsYb7NcQe1Uf6"]
    frame = clashing(spark, enumerate(odd)).select("doc_id", credentials.secrets_column(F.col("text")).alias("s"), credentials.redacted_column(F.col("text")).alias("r"))
    rows = {r["doc_id"]: r for r in frame.collect()}
    assert [len(rows[i]["s"]) for i in range(6)] == [0, 0, 0, 0, 0, 1]
    assert rows[0]["r"] is None and rows[5]["r"] == "key [SECRET]"


def test_licences(spark):
    s = licences.SENTENCES
    header = "\n".join(["Copyright 2020 Somebody", s["apache2-notice-file"] + ";", s["apache2-comply"] + ".", s["apache2-copy"].replace(" http", "\n\n    http"), "", s["apache2-as-is"].replace("software distributed", "software\ndistributed") + ".", s["apache2-see"] + "."])
    mit = " ".join([s["mit-grant"] + ":", s["mit-include"] + ".", s["mit-as-is"] + "."])
    shuffled = " ".join([s["mit-as-is"] + ".", s["mit-include"] + ".", s["mit-grant"] + ":"])
    texts = [(1, header), (2, "Intro.\n" + mit), (3, shuffled), (4, "Text. Released under the MIT License.\nEnd."), (5, None), (6, ""), (7, "The MIT License is long."), (None, "RELEASED under the  MIT licence. Licensed under CC BY-NC 4.0.")]
    found = {(r["doc_id"], r["licence"], r["rule"]) for r in licences.licence_matches(clashing(spark, texts + [texts[3]])).collect()}
    assert found == {(1, "Apache-2.0", "apache-2.0 header"), (2, "MIT", "mit text"), (4, "MIT", "mit notice"), (None, "CC-BY-NC-4.0", "cc-by-nc-4.0 notice")}


APACHE = """Copyright 2020 Somebody
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def test_licences_as_they_are_published(spark):
    marked = lambda mark, text: "".join(f"{mark} {line}".rstrip() + "\n" for line in text.splitlines())
    texts = [APACHE, marked("#", APACHE), "/*\n" + marked(" *", APACHE) + " */\nint x;", MIT, GPL, marked("//", GPL), "no stop\nReleased under the MIT License\nMore text"]
    found = {(r["doc_id"], r["licence"]) for r in licences.licence_matches(clashing(spark, enumerate(texts))).collect()}
    assert found == set(enumerate(["Apache-2.0"] * 3 + ["MIT"] + ["GPL-3.0-or-later"] * 2 + ["MIT"]))


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of Some Company, Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE AUTHOR AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT
"""


def test_further_licences(spark):
    gpl2 = GPL.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
    texts = {
        BSD: "BSD-3-Clause", BSD[: BSD.index("3. ")] + BSD[BSD.index("THIS") :]: "BSD-2-Clause",
        gpl2: "GPL-2.0-or-later", gpl2.replace("General", "Lesser General").replace("version 2", "version 2.1"): "LGPL-2.1-or-later",
        GPL.replace("General", "Affero General"): "AGPL-3.0-or-later",
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x": "(GPL-2.0-only WITH Linux-syscall-note) OR MIT",
        "/* SPDX-License-Identifier: MPL-2.0 */": "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "Released under CC0 1.0": "CC0-1.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
    }
    found = {(r["doc_id"], r["licence"]) for r in licences.licence_matches(clashing(spark, enumerate(texts))).collect()}
    assert found == set(enumerate(texts.values()))


def test_codewords_keep_their_distance():
    for n in (2, 3, 4, 6, 7, 12, 40):
        codes = language.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= codes.shape[1] // 2


def test_languages_of_held_out_texts(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    train = docs.where("doc_id % 4 <> 2")
    model = language.train(train)
    held = docs.where("doc_id % 4 = 2").withColumn("r", language.language_column(spark, model, F.col("text")))
    rows = held.select("lang", "r.*").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert [model.predict(t) for t in (None, "", "12 !? \n")] == [("und", 0.0)] * 3


def test_languages_without_and_with_few_labels(spark):
    none = spark.createDataFrame([(None, "en"), ("text", None)], "text string, lang string")
    assert language.train(none).predict("text") == ("und", 0.0)
    one = spark.createDataFrame([("text", "en")] * 3, "text string, lang string")
    assert language.train(one).predict("anything") == ("en", 1.0)


def test_page_text():
    page = """<html><head><title>x &lt;p&gt;</title></head><body class="has-sidebar"><header>top</header><nav><a href=/>home</a></nav>
    <div class="main-12"><h1>A  title</h1><script>var t="</p>";</script><p>One <b>bo</b>ld&nbsp;&amp; 3 < 4<br>two<!-- no --><p>three
    <div class="cookie-notice">cookies<p>more</div><form>name</form><p class="ad">buy</p>four<div id="comments"><p>me too</div></div><footer>&copy;</footer>"""
    blocks = webpages.read_blocks(page)
    assert webpages.main_container(blocks) == "html/body.has-sidebar/div.main-#"
    assert webpages.main_text(page, None) == "A title One bold & 3 < 4 two three four"
    assert webpages.main_text(None, "body") == webpages.main_text("", None) == ""


def test_hosts_vote_on_the_container(spark):
    def page(story, side):
        return f"<body><div class=story>{story}</div><div class=links7>{side}</div></body>"

    pages = [(i, f"http://Example.org:80/{i}", page("Long enough story. " * 5, "few"), 1) for i in range(3)]
    pages += [(3, "http://example.org:80/x?y", page("Short.", "many other words " * 9), 1), (4, None, None, 1), (5, "odd url", "", 1)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string, container int")
    found = {r["page_id"]: r["text"] for r in webpages.extract_pages(frame).collect()}
    assert found[3] == "Short." and found[4] == found[5] == "" and len(found) == 6


def test_headline_and_lead_beside_the_body_are_kept(spark):
    story = "<p>A sentence of the story.</p>" * 12
    whole = f"<body><article><h1><a href=/1>Headline</a></h1><p>Lead.</p><div class=body>{story}</div></article><div><a href=/>home</a></div></body>"
    plain = f"<body><article><div class=body>{story}</div></article></body>"
    odd = f"<body><article><div class=body>Updated.</div><div class=text>{story}</div></article></body>"
    pages = [(i, f"http://example.org/{i}", html) for i, html in enumerate([whole, plain, plain, plain, odd])]
    found = {r["page_id"]: r for r in webpages.extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    text = " ".join(["A sentence of the story."] * 12)
    assert found[0]["container"] == "body/article/div.body"
    assert [found[i]["text"] for i in (0, 1, 4)] == [f"Headline Lead. {text}", text, f"Updated. {text}"]


def test_articles_in_containers_named_like_boilerplate():
    story = "<h2>Title</h2><p>A sentence of the story.</p><p>One more sentence.</p>"
    text = "Title A sentence of the story. One more sentence."
    for start, end in [("<div class=page-with-sidebar>", "</div>"), ("<div class='layout-sidebar'>", "</div>"), ("<form action=/x>", "</form>")]:
        page = f"<body>{start}<nav>menu</nav><div class=ad>buy</div>{story}{end}<footer>end</footer></body>"
        assert webpages.main_text(page, None) == webpages.main_text(page, webpages.main_container(webpages.read_blocks(page))) == text
    widgets = "".join(f"<div class='elementor-widget elementor-widget-{kind}'>{part}</div>" for kind, part in [("heading", "<h2>Title</h2>"), ("text", story[14:]), ("nav-menu", "home")])
    assert webpages.main_text(f"<body>{widgets}</body>", None) == text
    talk = "<p>Short.</p><div id=comments>" + "<p>Many replies.</p>" * 9 + "</div>"
    assert webpages.main_text(talk, None) == "Short."


def test_the_vote_leaves_out_an_unmarked_side_column(spark):
    story = "<p>A sentence of the story.</p>" * 6
    pages = [f"<body><article>{story}</article></body>"] * 5
    pages.append(f"<body><article>{story}</article><div class=col-right><p>Rain is likely today.</p></div></body>")
    frame = spark.createDataFrame([(i, "http://example.org/", page) for i, page in enumerate(pages)], "page_id bigint, url string, html string")
    texts = [r["text"] for r in webpages.extract_pages(frame).collect()]
    assert texts == [" ".join(["A sentence of the story."] * 6)] * 6
    assert webpages.extract_pages(frame.limit(0)).collect() == []


def test_reader_comments_and_headline_names():
    for name in ("user-comments-list", "post-comments-wrapper", "commentList"):
        page = f"<article><h1 class=page-header>Title</h1><p>The story.</p></article><div class={name}><p>Me too.</p></div>"
        assert webpages.main_text(page, None) == "Title The story."
    page = "<div class=article-with-comments><p>The story.</p><div class=comments>Me too.</div></div><footer>end</footer>"
    assert webpages.main_text(page, None) == "The story."


def test_very_deep_and_very_long_pages():
    assert webpages.main_text("<div class=a>" * 50_000 + "The story.", None) == "The story."
    assert webpages.main_text("<p>word</p>" * 100_000, None) == " ".join(["word"] * 100_000)
