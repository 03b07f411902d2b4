"""Graphs that grow crawl by crawl, and ranks that follow new links."""

import pytest

from helpers import inlink_frame, inlink_graph
from linkrank.operators import stored_graph
from linkrank.plans import ranking

FIRST = ["A B C", "B A A", "", "lone"]
SECOND = ["D A new", "B lone", "new new"]


def exact(lines):
    """Ranks by a plain loop over the links."""
    links = [(src, line.split()[0]) for line in lines for src in line.split()[1:]]
    pages = {page for line in lines for page in line.split()}
    out = {page: 0 for page in pages}
    for src, _ in links:
        out[src] += 1
    ranks = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(200):
        lost = sum(rank for page, rank in ranks.items() if not out[page])
        new = dict.fromkeys(pages, (0.85 * lost + 0.15) / len(pages))
        for src, dst in links:
            new[dst] += 0.85 * ranks[src] / out[src]
        ranks = new
    return ranks


def test_pages_keep_their_ids(spark, tmp_path):
    path = str(tmp_path / "graph")
    assert stored_graph.crawls(spark, path) == []
    assert stored_graph.add_crawl(inlink_graph(spark, FIRST), path) == 1
    before = {r.page: r.id for r in stored_graph.read_pages(spark, path).collect()}
    assert before == {"A": 0, "B": 1, "C": 2, "lone": 3}
    assert stored_graph.add_crawl(inlink_graph(spark, SECOND), path) == 2
    assert stored_graph.add_crawl(inlink_graph(spark, [" "]), path) == 3
    rows = {r.page: tuple(r)[0:1] + tuple(r)[2:] for r in stored_graph.page_degrees(spark, path).collect()}
    assert rows == {
        "A": (0, 1, 2, 3), "B": (1, 1, 3, 1), "C": (2, 1, 0, 1), "lone": (3, 1, 0, 1),
        "D": (4, 2, 2, 0), "new": (5, 2, 1, 2),
    }


def test_job_reports_pages_of_both_states(spark):
    rows = ranking.rank_refresh(inlink_frame(spark, ["A B", "B A"]), inlink_frame(spark, ["C A"])).collect()
    assert {r.page: r.old_rank for r in rows} == {"A": pytest.approx(0.5), "B": pytest.approx(0.5), "C": None}
    assert sum(r["rank"] for r in rows) == pytest.approx(1)
