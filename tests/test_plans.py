"""Physical plan shapes: one shuffle per PageRank round, bounded top-k, no Python evaluation."""

from pyspark.sql import functions as F

from helpers import EDGE_CASES, inlink_graph
from linkrank.operators import keyed as K
from linkrank.operators import pagerank as PR
from linkrank.operators.distances import follow, store_edges
from linkrank.operators.graph import in_adjacency, out_adjacency, with_out_degree
from linkrank.sources import tables
from linkrank.sources.inlinks import inlink_vertices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan_has_one_shuffle(spark, tmp_path):
    g = inlink_graph(spark, EDGE_CASES * 50)
    run = PR.pagerank(g, iterations=1, keep_snapshots=True, workdir=str(tmp_path / "run"))
    deg = with_out_degree(g)
    links = PR.EdgeTables(g, deg, run.edges, 4, str(tmp_path / "run" / "links"))
    state = spark.table(run.state_table)
    step = PR._step(links, state, run.vertices, 0.85, 0.0, PR.REDISTRIBUTE)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(step)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("Exchange hashpartitioning") == 1, text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_avoids_a_full_sort(spark):
    df = spark.range(100000).select((F.col("id") * 7919 % 100003).alias("v"))
    text = plan_text(K.take(df, 10, [F.desc("v")]))
    assert "TakeOrderedAndProject" in text


def test_rounds_move_page_numbers_instead_of_names(spark):
    with PR.edge_tables(inlink_graph(spark, EDGE_CASES)) as links:
        assert links.light.dtypes[:2] == links.heavy.dtypes[:2] == [("src", "bigint"), ("dst", "bigint")]


def test_first_places_of_pages_are_found_without_sorting_tokens(spark):
    rows = [(-5, "A B A"), (2**63 - 1, "D C"), (-(2**63), "E B B")]
    pages = inlink_vertices(spark.createDataFrame(rows, "line_no bigint, line string"))
    assert "SortAggregate" not in plan_text(pages)
    first = {r["id"]: (r["first_line"], r["first_pos"]) for r in pages.collect()}
    assert first == {"A": (-5, 0), "B": (-(2**63), 1), "C": (2**63 - 1, 1), "D": (2**63 - 1, 0), "E": (-(2**63), 0)}


def test_stored_edges_stay_in_place_when_they_are_followed(spark, tmp_path):
    pairs = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "c"), ("d", "a")]
    edges = store_edges(spark.createDataFrame(pairs, "src string, dst string"), str(tmp_path / "edges"))
    found = follow(edges, spark.createDataFrame([("a",), ("b",)], "id string"))
    assert {r["id"] for r in found.collect()} == {"b", "c"}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(found.select("id"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("Exchange hashpartitioning") == 2, text  # the vertices, and what they lead to


def test_pages_of_many_lines_are_counted_in_small_tasks(spark, monkeypatch):
    lines = spark.createDataFrame([(i, f"p{i} hub q{i % 7}") for i in range(60)], "line_no bigint, line string").coalesce(1)
    whole = sorted(inlink_vertices(lines).collect())
    monkeypatch.setattr(tables, "_TASK_ROWS", 6)
    assert tables.in_small_tasks(lines).rdd.getNumPartitions() == 10
    assert sorted(inlink_vertices(lines).collect()) == whole


def test_in_link_lists_are_not_taken_apart_before_they_move(spark):
    text = plan_text(in_adjacency(inlink_graph(spark, EDGE_CASES)))
    assert "posexplode" not in text, text


def test_out_link_lists_take_lines_apart_once(spark):
    text = plan_text(out_adjacency(inlink_graph(spark, EDGE_CASES)))
    assert text.count("posexplode") == 1, text
