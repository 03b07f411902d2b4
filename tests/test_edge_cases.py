"""Inputs on which a naive implementation divides by zero or drops rows."""

import numpy as np
import pytest

from helpers import EDGE_CASES, as_dict, edge_graph, inlink_frame, inlink_graph
from linkrank.operators import pagerank as PR
from linkrank.operators.graph import Graph, dangling_mass, in_adjacency, initial_ranks, out_adjacency
from linkrank.operators.matrix import matrix_faults, pagerank_matrices
from linkrank.sources import tables
from linkrank.sources.inlinks import line_audit


def test_empty_graph_gives_empty_results(spark):
    g = inlink_graph(spark, ["", "   ", "\t"])
    assert PR.pagerank(g).ranks.count() == 0
    assert PR.pagerank_drop(g).ranks.count() == 0
    with PR.edge_tables(g) as links:
        assert PR.pagerank(g, links=links).ranks.count() == 0
    assert initial_ranks(g).count() == 0
    row = dangling_mass(g).collect()[0]
    assert (row["dangling"], row["mass"], row["per_vertex"]) == (0, 0.0, 0.0)
    audit = line_audit(inlink_frame(spark, ["", "   ", "\t"])).collect()[0]
    assert (audit["lines"], audit["blank_lines"], audit["vertices"], audit["edges"]) == (3, 3, 0, 0)


def test_runs_that_share_edge_tables_rank_as_on_their_own(spark):
    g = inlink_graph(spark, EDGE_CASES)
    with PR.edge_tables(g) as links:
        shared = [PR.pagerank(g, iterations=2, links=links).ranks, PR.pagerank_drop(g, iterations=2, links=links).ranks]
    alone = [PR.pagerank(g, iterations=2).ranks, PR.pagerank_drop(g, iterations=2).ranks]
    for a, b in zip(shared, alone):
        assert as_dict(a) == pytest.approx(as_dict(b), abs=1e-15)


def test_boost_without_dangling_vertices_is_uniform(spark):
    g = edge_graph(spark, [("a", "b"), ("b", "a")])
    assert {round(v, 15) for v in as_dict(initial_ranks(g), "id", "boosted").values()} == {0.5}
    assert as_dict(PR.pagerank_boosted(g, iterations=3).ranks) == pytest.approx({"a": 0.5, "b": 0.5}, abs=1e-15)


def test_case_sensitive_names_are_different_pages(spark):
    g = inlink_graph(spark, ["A a", "a A"])
    ranks = as_dict(PR.pagerank(g).ranks)
    assert set(ranks) == {"A", "a"} and sum(ranks.values()) == pytest.approx(1.0, abs=1e-12)


def test_all_zero_row_is_dangling_and_redistributed(spark):
    rows = spark.createDataFrame(
        [(1, 0, [0, 1, 0]), (1, 1, [0, 0, 1]), (1, 2, [0, 0, 0]), (2, 0, [0, 0]), (2, 1, [0, 0])],
        "matrix_id bigint, row_id bigint, cells array<int>",
    )
    assert matrix_faults(rows).count() == 0
    got = {(r["matrix_id"], r["vertex"]): r["rank"] for r in pagerank_matrices(rows).collect()}
    a = np.array([[0, 1, 0], [0, 0, 1], [0, 0, 0]], dtype=float)
    r = np.full(3, 1 / 3)
    for _ in range(1000):
        out = a.sum(axis=1)
        share = np.divide(r, out, out=np.zeros(3), where=out > 0)
        new = 0.85 * (a.T @ share + r[out == 0].sum() / 3) + 0.15 / 3
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    for v in range(3):
        assert got[(1, v)] == pytest.approx(r[v], abs=1e-12)
    assert got[(2, 0)] == pytest.approx(0.5) and got[(2, 1)] == pytest.approx(0.5)


def test_faulty_matrices_name_every_fault(spark):
    rows = spark.createDataFrame(
        [
            (1, 0, [0, 1]), (1, 0, [0, 1]), (1, 1, [1, 0]),          # exact repeat: valid
            (2, 0, [0, 1]), (2, 2, [1, 0]),                          # row 1 missing
            (3, 0, [0, 1]), (3, 0, [1, 1]), (3, 1, [1, 0]),          # two lists for row 0
            (4, 0, None), (4, 1, [0, 1]),                            # null list
            (5, 0, [0, 1, 0]), (5, 1, [1, 0]),                       # one list too long
            (6, 0, [0, 2]), (6, 1, [None, 0]),                       # a 2 and a null cell
        ],
        "matrix_id bigint, row_id bigint, cells array<int>",
    )
    faults = sorted((r["matrix_id"], r["reason"]) for r in matrix_faults(rows).collect())
    assert faults == [
        (2, "missing_row"), (3, "conflicting_rows"), (4, "null_row"), (5, "wrong_length"), (6, "bad_cell"),
    ]
    assert {r["matrix_id"] for r in pagerank_matrices(rows).collect()} == {1}


ODD_LINES = [None, "", " \t ", "A", "B A A", " B\u00a0C  b ", "A", "D D", "D D", "E", "B A A"]


def test_in_link_lists_of_odd_lines(spark, monkeypatch):
    g = inlink_graph(spark, ODD_LINES)
    expected = {"A": [], "B": ["A", "A", "A", "A", "C", "b"], "C": [], "D": ["D", "D"], "E": [], "b": []}
    assert as_dict(in_adjacency(g), "id", "sources") == expected
    assert as_dict(in_adjacency(Graph(g.vertices, g.edges)), "id", "sources") == expected
    monkeypatch.setattr(tables, "_TASK_ROWS", 2)
    assert as_dict(in_adjacency(g), "id", "sources") == expected
    assert in_adjacency(inlink_graph(spark, ["", " "])).count() == 0


def test_out_link_lists_of_odd_lines(spark, monkeypatch):
    g = inlink_graph(spark, ODD_LINES)
    expected = {"A": ["B", "B", "B", "B"], "B": [], "C": ["B"], "D": ["D", "D"], "E": [], "b": ["B"]}
    assert as_dict(out_adjacency(g), "id", "targets") == expected
    assert as_dict(out_adjacency(Graph(g.vertices, g.edges)), "id", "targets") == expected
    monkeypatch.setattr(tables, "_TASK_ROWS", 2)
    assert as_dict(out_adjacency(g), "id", "targets") == expected
    assert out_adjacency(inlink_graph(spark, ["", " "])).count() == 0
