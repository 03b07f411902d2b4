"""Rounds over numbered pages give what rounds over page names give."""

import random

import pytest

from helpers import EDGE_CASES, as_dict, edge_graph, inlink_graph
from linkrank.operators import pagerank as PR


def both(g, **kw):
    """The same run over page numbers, and over names with a snapshot of every round."""
    return PR.pagerank(g, **kw), PR.pagerank(g, keep_snapshots=True, **kw)


def same(blocks, single):
    assert blocks.rounds == single.rounds and len(blocks.trace) == blocks.rounds
    assert as_dict(blocks.ranks) == pytest.approx(as_dict(single.ranks), abs=1e-14)
    assert [k for k, _ in blocks.trace] == [k for k, _ in single.trace]
    assert [x for _, x in blocks.trace] == pytest.approx([x for _, x in single.trace], abs=1e-13)
    assert blocks.total == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize("rounds", [1, 5, 13])
def test_edge_cases(spark, rounds):
    same(*both(inlink_graph(spark, EDGE_CASES), iterations=rounds))


def test_hub_whose_links_lie_in_parts(spark):
    draw = random.Random(4)
    pairs = [("hub", f"p{i}") for i in range(300)] + [(f"p{draw.randrange(300)}", draw.choice(["hub", "p1", "end"])) for _ in range(200)]
    same(*both(edge_graph(spark, pairs), iterations=7))


def test_stops_after_the_same_round(spark):
    g = inlink_graph(spark, EDGE_CASES)
    blocks = PR.pagerank_converged(g, tol=1e-4)
    single = PR.pagerank_converged(g, tol=1e-4, keep_snapshots=True)
    assert blocks.last_l1 < 1e-4 and blocks.rounds < 100
    same(blocks, single)
