"""Repeats within a text, compared with a search that tries every period."""

import random

import numpy as np
import pytest

from linkrank.llm import repeats


def plain_runs(words, min_repeats=4, min_words=6):
    n, found = len(words), []
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(all(words[x] == words[x + d] for x in range(start, start + length - d)) for d in range(1, q))
            if i > start and length >= max(min_words, min_repeats * q) and not smaller:
                found.append((start, start + length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [3, 4])
def test_runs_equal_a_plain_search(least):
    draw = random.Random(least)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(0, 60):
            words += draw.choices(range(draw.choice([2, 3, 20])), k=draw.randint(1, 7)) * draw.randint(1, 6)
        got = repeats.find_runs(np.array(words, np.int64), least, 5)
        assert [tuple(r) for r in got.tolist()] == plain_runs(words, least, 5)


def test_too_few_repeats_are_refused():
    with pytest.raises(ValueError):
        repeats.find_runs(np.zeros(9, np.int64), min_repeats=2)


def test_column(spark):
    # Made-up texts; equal neighbours must not run into each other.
    texts = [None, "", " \t", "a b c", "x x x x x x", "x x x x x x", "say no no no no no no more", "p q " * 50_000, "é ü " * 6]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, runs int").coalesce(1)
    rows = docs.select("id", repeats.repeats_column(docs.text).alias("r")).orderBy("id").collect()
    got = [(r.r.n_words, [tuple(x) for x in r.r.runs], r.r.collapsed) for r in rows]
    assert got == [
        (0, [], ""), (0, [], ""), (0, [], ""), (3, [], "a b c"), (6, [(0, 6, 1)], "x"), (6, [(0, 6, 1)], "x"),
        (8, [(1, 6, 1)], "say no more"), (100_000, [(0, 100_000, 2)], "p q"), (6, [(0, 6, 1)], "é ü"),
    ]
    assert docs.limit(0).select(repeats.repeats_column(docs.text)).count() == 0
