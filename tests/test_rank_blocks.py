"""Rounds over blocks of pages: what moves, and ranks equal to those of rounds over page names."""

import time

import pytest

from helpers import EDGE_CASES, as_dict, edge_graph, inlink_graph
from linkrank.operators import pagerank as PR
from linkrank.operators import rank_blocks
from linkrank.operators.graph import Graph
from linkrank.session import fresh_dir


def test_a_round_sends_one_row_of_bare_sums_to_each_block(spark):
    pairs = [(f"p{i}", f"p{i * k % 500}") for i in range(500) for k in (2, 3, 7)]
    with PR.rank_blocks(edge_graph(spark, pairs)) as links:
        blocks = links.blocks.count()
        sums = links.links.join(links.constant(1.0), "block").mapInArrow(rank_blocks._send, rank_blocks._SUMS)
        sent = sums.collect()
    assert len(sent) <= blocks**2 < 500
    assert sum(len(row["sums"]) for row in sent) <= 8 * len(pairs)


@pytest.mark.parametrize("run", [PR.pagerank, PR.pagerank_drop, PR.pagerank_boosted])
def test_links_of_a_large_page_in_several_rows(spark, monkeypatch, run):
    monkeypatch.setattr(rank_blocks, "_ROW_LINKS", 1)
    g = inlink_graph(spark, EDGE_CASES + [f"{page} C" for page in "BDEHIJKLM"])
    g = Graph(g.vertices.repartition(4, "id"), g.edges)  # pages of different partitions lie in different blocks
    with PR.rank_blocks(g) as links:
        assert links.links.count() > links.links.select("block").distinct().count()
    assert as_dict(run(g, iterations=3).ranks) == pytest.approx(as_dict(run(g, iterations=3, keep_snapshots=True).ranks), abs=1e-15)


def test_changes_move_only_from_blocks_that_pass_them_on(spark):
    g = edge_graph(spark, [("A", "B"), ("B", "C"), ("B", "D"), ("X", "Y")])
    g = Graph(g.vertices.repartition(4, "id"), g.edges)  # several blocks
    start = spark.createDataFrame([("A", 2.0, 1.0), ("X", 2.0, 1e-9)], "id string, weight double, change double")
    with PR.rank_blocks(g) as links:
        state = links.changes(start)
        for followed in (1, 2, 0):
            state = links.pass_on(state, 0.5, 1e-6).localCheckpoint()
            rows = state.collect()
            assert sum(r["followed"] for r in rows) == followed
            assert sum(r["followed"] > 0 for r in rows) == min(followed, 1)
        assert as_dict(links.named(state.select("block", state["weight"].alias("rank")))) == {"A": 3, "B": 0.5, "C": 0.125, "D": 0.125, "X": 2, "Y": 0}
        assert sum(sum(r["held"]) for r in rows) == 1e-9


def test_links_of_pages_without_in_links_are_followed_once(spark):
    g = inlink_graph(spark, ["A B L1 L2", "B A L1", "C L1 L3 A", "D", "E L2"])
    with PR.rank_blocks(g) as links:
        assert links.links.where("linked").count() < links.links.count()
        for run in (PR.pagerank, PR.pagerank_drop):
            ranks = as_dict(run(g, iterations=4, links=links).ranks)
            assert ranks == pytest.approx(as_dict(run(g, iterations=4, keep_snapshots=True).ranks), abs=1e-15)


def test_rounds_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: sum("shuffle_" in name for name in files.getAllFiles().mkString("\n").split("\n"))
    g = inlink_graph(spark, ["A B C", "B A", "C A"])
    g.vertices.write.parquet(path := fresh_dir(spark, "vertices"))
    g, before = Graph(spark.read.parquet(path), g.edges), shuffled()
    PR.pagerank(g, iterations=3)
    end = time.time() + 20
    while (left := shuffled() - before) > 8 and time.time() < end:
        time.sleep(0.5)
    assert left <= 8  # those of the counts around the rounds
