"""Islands, out-link dumps, rank growth and link files against plain Python, and clean-up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import inlink_frame
from linkrank.operators.components import connected_components
from linkrank.operators.graph import Graph
from linkrank.operators.keyed import join_counted
from linkrank.operators.walks import random_walk_visits
from linkrank.plans import cells, ranking
from linkrank.sources.inlinks import read_inlinks
from test_brute_force import python_graph


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def lowest_reachable(edges, vertices):
    near = {v: set() for v in vertices}
    for a, b in edges:
        near[a].add(b), near[b].add(a)
    lowest = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            v = stack.pop()
            if v not in lowest:
                lowest[v] = start
                stack += near[v]
    return lowest


def test_islands(spark, folder):
    index, edges = python_graph(folder)
    names = list(index)
    island = lowest_reachable([(names[a], names[b]) for a, b in edges], names)
    sizes = Counter(island.values())
    found = {(r["page"], r["island"], r["pages"]) for r in ranking.crawl_islands(spark, folder).collect()}
    assert found == {(page, low, sizes[low]) for page, low in island.items()}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(7, i) for i in range(1000, 1500)]
    edges = [*chain, *star, (5, 5), (None, 3), (1200, 7), (7, 1200)]
    found = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    wanted = lowest_reachable([e for e in edges if None not in e], {v for e in edges if None not in e for v in e})
    assert {r["id"]: r["component"] for r in found} == wanted and len(found) == len(wanted)


def test_the_links_of_a_hub_are_spread_over_the_tasks(spark):
    links = spark.range(40_000).select(F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).alias("u"), F.col("id").alias("v"))
    per_vertex = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = join_counted(links, per_vertex, "u", 40_000).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(joined) == 40_000 and all(r["m"] == r["u"] or r["u"] == 0 and r["m"] == 0 for r in joined)
    assert max(Counter(r["task"] for r in joined).values()) < 2 * 40_000 / 4


def test_out_link_lines_hold_the_graph(spark, folder, tmp_path):
    index, edges = python_graph(folder)
    names = list(index)
    ranking.outlink_dump_write(spark, folder, str(tmp_path / "dump")).count()
    lines = [line for part in (tmp_path / "dump").glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(line.split(" ")[0] for line in lines) == sorted(names)
    written = Counter((line.split(" ")[0], target) for line in lines for target in line.split(" ")[1:])
    assert written == Counter((names[a], names[b]) for a, b in edges)


def test_rank_growth(spark, folder):
    ranks = {r["page"]: r["rank"] for r in ranking.pagerank(spark, folder).collect()}
    best = {}
    for r in spark.read.parquet(f"{folder}/prior_ranks.parquet").collect():
        if r["score"] is not None and 0 <= r["score"] < float("inf"):
            best[r["page"]] = max(best.get(r["page"], (r["crawl_day"], 0.0)), (r["crawl_day"], r["score"]))
    prior = {page: score for page, (_, score) in best.items()}
    kept = ranks.keys() & prior.keys()
    sums = sum(ranks[p] for p in kept), sum(prior[p] for p in kept)
    rows = ranking.crawl_rank_growth(spark, folder).collect()
    assert len(rows) == len(ranks.keys() | prior.keys())
    for r in rows:
        page = r["page"]
        assert r["status"] == ("kept" if page in kept else "new" if page in ranks else "gone")
        if page not in kept:
            assert r["share"] is r["prior_share"] is r["growth"] is None
            continue
        assert abs(r["share"] - ranks[page] / sums[0]) < 1e-12 and abs(r["prior_share"] - prior[page] / sums[1]) < 1e-12
        assert r["growth"] is None if prior[page] == 0 else abs(r["growth"] / (r["share"] / r["prior_share"]) - 1) < 1e-9


def test_link_files_rank_like_the_table(spark, tmp_path):
    files = {"b.txt": "B A A\n\nD B\n", "a.txt": "A C F\nC A B C\r\n", "c.txt": "F E\nG\n"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    lines = [line for name in sorted(files) for line in files[name].split("\n")]
    graph = read_inlinks(inlink_frame(spark, lines))
    assert isinstance(graph, Graph)
    seen = dict.fromkeys(token for line in lines for token in line.split())
    wanted = {r["id"]: r["rank"] for r in ranking.PR.pagerank(graph).ranks.collect()}
    rows = ranking.link_folder_rank(spark, str(tmp_path)).collect()
    assert [r["page"] for r in sorted(rows, key=lambda r: r["id"])] == list(seen)
    assert all(abs(r["rank"] - wanted[r["page"]]) < 1e-15 for r in rows)


def test_repeated_loads_add_no_version(spark, folder, tmp_path):
    out = str(tmp_path / "cells")
    once = cells.put_cells(spark, folder, out).count()
    again = cells.put_cells(spark, folder, out)
    assert again.count() == again.distinct().count() == once
    stored = cells.C.scan_rows(cells.read_cells(spark, f"{out}/table"), "info", cells.STUDENT_INFO)
    assert set(map(tuple, stored.collect())) == set(map(tuple, cells.scan_rows(spark, folder).collect()))


def test_finished_runs_leave_no_tables(spark, tiny, tmp_path):
    before = {t.name for t in spark.catalog.listTables()}
    graph = ranking.load_graph(spark, tiny, str(tmp_path))
    run = ranking.PR.pagerank(graph, workdir=str(tmp_path / "run"), iterations=2)
    visits = random_walk_visits(graph, 500, 2, workdir=str(tmp_path / "walk"))
    assert {t.name for t in spark.catalog.listTables()} == before
    assert not list((tmp_path / "run").glob("links*/*")) and not list((tmp_path / "walk").glob("edges/*"))
    assert run.ranks.count() == graph.vertices.count()
    assert sum(r["visits"] for r in visits.collect()) == 1000
