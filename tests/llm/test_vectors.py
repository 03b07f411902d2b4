"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from linkrank.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, links int, cell int"


def by_hand(rows, cosine):
    good = [(i, np.array(v, np.float32).astype(float), label) for i, v, label, *_ in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links = {i: set() for i, *_ in rows}
    for n, (i, a, label) in enumerate(good):
        for j, b, other in good[:n]:
            if label == other and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i].add(j), links[j].add(i)
    lowest = {}
    for start in sorted(links):
        stack = [start] if start not in lowest else []
        while stack:
            i = stack.pop()
            if i not in lowest:
                lowest[i] = start
                stack += links[i]
    return {i: (len(links[i]), lowest[i], lowest[i] == i) for i in links}


def check(spark, rows, cosine=0.93):
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), cosine).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == by_hand(rows, cosine) and len(found) == len(rows)


@pytest.mark.parametrize("residents", [2000, 40])
def test_groups_chains_and_noise(spark, monkeypatch, residents):
    monkeypatch.setattr(vectors, "_RESIDENTS", residents)
    draw = np.random.default_rng(4)
    rows, i = [], 1000
    for label in (0, 1):
        centre = draw.normal(size=8)
        for spread, n in ((0.01, 60), (0.25, 120), (3.0, 120)):  # tight, about the threshold, noise
            for v in centre + spread * draw.normal(size=(n, 8)):
                rows.append((i, v.tolist(), label, 0, 0))
                i += 7 if i % 2 else -3
    check(spark, list({r[0]: r for r in rows}.values()))


def test_vectors_that_link_with_nothing(spark):
    good = [1.0, 2.0]
    rows = [(1, good, 0), (2, good, 0), (3, None, 0), (4, [0.0, 0.0], 0), (5, [float("nan"), 1.0], 0), (6, [float("inf"), 1.0], 0),
            (7, [None, 1.0], 0), (8, good, None), (9, [2.0, 4.0], 0), (10, [], 0), (11, [1.0, 2.0, 0.0], 0), (12, good, 1), (13, [1e-38, 2e-38], 1)]
    check(spark, [(*r, 0, 0) for r in rows])


def test_no_vectors(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
