"""PageRank against exact values worked out in rational arithmetic for tiny graphs."""

import numpy as np
import pytest

from helpers import EDGE_CASES, as_dict, edge_graph, inlink_graph
from linkrank.operators import pagerank as PR
from linkrank.operators.graph import degrees
from linkrank.operators.matrix import power_iteration_fn

TOL = 1e-12

R1_1 = dict(A=0.238265306122, B=0.137074829932, C=0.218027210884, D=0.116836734694, E=0.056122448980,
            F=0.177551020408, G=0.056122448980)
R1_15 = dict(A=0.238211651951, B=0.175231932106, C=0.316890993540, D=0.114719063685, E=0.040245823320,
             F=0.074454712079, G=0.040245823320)
R2_1 = dict(A=0.203571428571, B=0.102380952381, C=0.183333333333, D=0.082142857143, F=0.142857142857)
R2_2 = dict(A=0.220773809524, B=0.136785714286, C=0.200535714286, D=0.064940476190)
R2_15 = dict(A=0.074113867252, B=0.063835360141, C=0.122675406196, D=0.048786716016)
R3_1 = dict(A=0.294642857143, B=0.142857142857, C=0.264285714286, D=0.112500000000, F=0.203571428571)
R3_15 = dict(A=0.075765642225, B=0.065066462994, C=0.125630706132, D=0.049474689553)


def close(got, want, tol=1e-11):
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < tol, (k, got[k], v)


@pytest.fixture(scope="module")
def edge_cases(spark):
    return inlink_graph(spark, EDGE_CASES)


def test_degrees_and_first_seen_order(edge_cases):
    d = {r["id"]: (r["out_degree"], r["in_degree"]) for r in degrees(edge_cases).collect()}
    assert d == {"A": (3, 2), "B": (2, 2), "C": (2, 3), "D": (0, 1), "E": (1, 0), "F": (1, 1), "G": (0, 0)}
    order = [r["id"] for r in edge_cases.vertices.orderBy("first_line", "first_pos").collect()]
    assert order == ["A", "C", "F", "B", "D", "E", "G"]


@pytest.mark.parametrize("rounds,want", [(1, R1_1), (15, R1_15)])
def test_rank_conserving(edge_cases, rounds, want):
    run = PR.pagerank(edge_cases, iterations=rounds)
    close(as_dict(run.ranks), want)
    assert abs(run.total - 1.0) < 1e-12


@pytest.mark.parametrize("rounds,want", [(1, R2_1), (2, R2_2), (15, R2_15)])
def test_drop(edge_cases, rounds, want):
    close(as_dict(PR.pagerank_drop(edge_cases, iterations=rounds).ranks), want)


@pytest.mark.parametrize("rounds,want", [(1, R3_1), (15, R3_15)])
def test_boosted(edge_cases, rounds, want):
    close(as_dict(PR.pagerank_boosted(edge_cases, iterations=rounds).ranks), want)


def test_trace_and_convergence(edge_cases):
    run = PR.pagerank(edge_cases, iterations=3)
    l1 = [v for _, v in run.trace]
    assert [round(x, 12) for x in l1] == [0.410544217687, 0.261897473275, 0.164465795502]
    conv = PR.pagerank_converged(edge_cases, tol=1e-5)
    assert conv.rounds == 14
    assert conv.last_l1 < 1e-5


def test_chain_drops_everything(spark):
    g = edge_graph(spark, [("A", "B"), ("B", "C")])
    assert PR.pagerank_drop(g, iterations=1).ranks.count() == 2
    assert PR.pagerank_drop(g, iterations=2).ranks.count() == 1
    assert PR.pagerank_drop(g, iterations=3).ranks.count() == 0
    close(as_dict(PR.pagerank(g).ranks), dict(A=0.184417564643, B=0.341175778790, C=0.474406656566))


def test_ring4(spark):
    g = edge_graph(spark, [(0, 1), (1, 2), (2, 3), (3, 1)])
    close(as_dict(PR.pagerank(g).ranks),
          {"0": 0.037500000000, "1": 0.325388621357, "2": 0.314080328153, "3": 0.323031050489})
    close(as_dict(PR.pagerank_drop(g).ranks), {"1": 0.25, "2": 0.25, "3": 0.271838554775})
    conv = PR.pagerank_converged(g, tol=1e-5)
    assert conv.rounds == 67


def test_resume_equals_unbroken_run(spark, edge_cases):
    whole = as_dict(PR.pagerank(edge_cases, iterations=16).ranks)
    first = PR.pagerank(edge_cases, iterations=15)
    resumed = PR.pagerank_resume(edge_cases, first.ranks, iterations=1)
    close(as_dict(resumed.ranks), whole, 1e-15)
    drop16 = as_dict(PR.pagerank_drop(edge_cases, iterations=16).ranks)
    drop15 = PR.pagerank_drop(edge_cases, iterations=15)
    close(as_dict(PR.pagerank_resume(edge_cases, drop15.ranks, dangling=PR.DROP).ranks), drop16, 1e-15)


def test_restart_from_snapshots(spark, edge_cases, tmp_path):
    workdir = str(tmp_path / "run")
    part = PR.pagerank(edge_cases, workdir=workdir, resume=True, max_rounds_this_run=6)
    assert part.rounds == 6
    done = PR.pagerank(edge_cases, workdir=workdir, resume=True)
    assert done.rounds == 15
    close(as_dict(done.ranks), R1_15)


def test_matrix4_power_iteration():
    m = np.array([[0, 0, 1, 1], [0, 0, 1, 1], [1, 1, 0, 0], [0, 1, 1, 0]])
    r1 = power_iteration_fn(0.85, 0.0, 1)(*np.nonzero(m), 4)
    assert np.allclose(r1, [0.14375, 0.25, 0.35625, 0.25], atol=TOL)
    r15 = power_iteration_fn(0.85, 0.0, 15)(*np.nonzero(m), 4)
    assert np.allclose(r15, [0.175438397723, 0.272234689324, 0.324561602277, 0.227765310676], atol=TOL)
    r = power_iteration_fn(0.85, 1e-12, 1000)(*np.nonzero(m), 4)
    assert np.allclose(r, [0.175438596491, 0.272237611573, 0.324561403509, 0.227762388427], atol=1e-11)


def test_partitioning_changes_nothing(spark, edge_cases):
    a = as_dict(PR.pagerank(edge_cases, partitions=1).ranks)
    b = as_dict(PR.pagerank(edge_cases, partitions=7).ranks)
    close(a, b, 1e-15)


def test_matrix4_as_a_graph(spark):
    from linkrank.operators.matrix import graph_from_matrix
    from linkrank.sources.files import from_values

    rows = from_values(spark, [(0, [0, 0, 1, 1]), (1, [0, 0, 1, 1]), (2, [1, 1, 0, 0]), (3, [0, 1, 1, 0])],
                       "row_id bigint, cells array<int>", partitions=2)
    g = graph_from_matrix(rows)
    close(as_dict(PR.pagerank(g, iterations=15).ranks),
          {"0": 0.175438397723, "1": 0.272234689324, "2": 0.324561602277, "3": 0.227765310676})
    with pytest.raises(ValueError):
        graph_from_matrix(from_values(spark, [(0, [0, 1]), (1, [1, 2])], "row_id bigint, cells array<int>"))
