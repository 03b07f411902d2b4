"""Randomised properties of PageRank on small generated graphs, compared with a NumPy loop."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import as_dict, edge_graph
from linkrank.operators import pagerank as PR

edge_lists = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=25)


def numpy_conserving(pairs, rounds):
    names = sorted({str(v) for p in pairs for v in p})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    src = np.array([idx[str(a)] for a, _ in pairs])
    dst = np.array([idx[str(b)] for _, b in pairs])
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        s = np.bincount(dst, weights=share[src], minlength=n)
        r = 0.85 * (s + r[out == 0].sum() / n) + 0.15 / n
    return {name: r[i] for name, i in idx.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=edge_lists, rounds=st.integers(1, 4))
def test_conserving_rank_matches_numpy_and_sums_to_one(spark, pairs, rounds):
    got = as_dict(PR.pagerank(edge_graph(spark, pairs), iterations=rounds).ranks)
    want = numpy_conserving(pairs, rounds)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-12
    assert abs(sum(got.values()) - 1.0) < 1e-12
    assert min(got.values()) >= 0.15 / len(got) - 1e-15


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(perm=st.permutations(list(range(6))), extra=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=8))
def test_drop_equals_conserving_when_every_page_has_both_links(spark, perm, extra):
    # A cycle through all pages gives every page an in-link and an out-link.
    pairs = [(perm[i], perm[(i + 1) % 6]) for i in range(6)] + extra
    g = edge_graph(spark, pairs)
    a = as_dict(PR.pagerank(g, iterations=3).ranks)
    b = as_dict(PR.pagerank_drop(g, iterations=3).ranks)
    assert a.keys() == b.keys() and max(abs(a[k] - b[k]) for k in a) < 1e-15
