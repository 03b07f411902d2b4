"""Benchmark passages in documents, compared with a search by sets of windows."""

import random
import re

import pytest

from linkrank.llm import benchmarks

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain(text, items, window):
    words = _WORD.findall((text or "").translate(_LOWER))
    ids, hit = set(), set()
    for item, question in items:
        own = _WORD.findall((question or "").translate(_LOWER))
        for i in range(max(1, len(own) - window + 1)):
            part = own[i : i + window]
            for at in range(len(words) - len(part) + 1):
                if part and words[at : at + len(part)] == part:
                    ids.add(item)
                    hit.update(range(at, at + len(part)))
    return words, sorted(str(i) for i in ids if i is not None), hit


@pytest.mark.parametrize("per_pass", [100_000, 3])
def test_passages_equal_a_plain_search(spark, per_pass):
    draw = random.Random(5)
    some = lambda n: "".join(draw.choice(["Ab", "b", "É", "é", "7", "x"]) + draw.choice([" ", ", ", "\n", "`"]) for _ in range(n))
    items = [(i, some(draw.randint(0, 9))) for i in range(12)] + [(3, some(6)), (None, some(5)), (99, None), (10, "b")]
    texts = [None, "", " . "] + [some(draw.randint(1, 80)) for _ in range(40)]
    docs = spark.createDataFrame([(i % 30, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, items string")
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, id int")
    found = benchmarks.find_passages(docs, table, window=4, passages_per_pass=per_pass).collect()
    want = []
    for i, text in enumerate(texts):
        words, ids, hit = plain(text, items, 4)
        want.append((i % 30, len(words), ids, sorted(hit)))
    got = [(r.id, r.n_words, r["items"], [w for s in r.spans for w in range(s.first_word, s.end_word)]) for r in found]
    assert sorted(got) == sorted(want)


def test_spans_are_offsets_of_the_original_text(spark):
    text = "Ünrelated. —WHAT is, the «answer»?— " + "filler " * 50_000 + "what is the answer"
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    items = spark.createDataFrame([("q", "What is the answer")], "item_id string, text string")
    row = benchmarks.find_passages(docs, items, window=3).first()
    assert [text[s.start : s.end] for s in row.spans] == ["what is the answer"]
    items = spark.createDataFrame([("q", "—what is the")], "item_id string, text string")
    row = benchmarks.find_passages(docs, items, window=3).first()
    assert [text[s.start : s.end] for s in row.spans] == ["—WHAT is, the"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in benchmarks.find_passages(docs, items).collect()] == [(1, 2, [], [])]
    assert benchmarks.find_passages(docs.limit(0), items).count() == 0
