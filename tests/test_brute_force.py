"""Jobs whose result has no SQL statement, checked against plain Python computations."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import EDGE_CASES, edge_graph, inlink_graph
from linkrank.operators import pagerank
from linkrank.operators.matrix import pagerank_matrices
from linkrank.operators.walks import random_walk_visits
from linkrank.plans import books, cells, matrices, ranking, texts
from linkrank.streaming import jobs as streaming


def python_graph(folder):
    """Vertices in first-seen order and edges, parsed with ``str.split()``."""
    lines = pq.read_table(f"{folder}/inlink_lines.parquet").to_pandas().sort_values("line_no")
    index, edges = {}, []
    for line in lines["line"]:
        t = line.split()
        for name in t:
            index.setdefault(name, len(index))
        edges += [(index[s], index[t[0]]) for s in t[1:]]
    return index, np.array(edges, dtype=np.int64).reshape(-1, 2)


def conserving_iterates(n, edges, rounds, tol=None):
    out = np.bincount(edges[:, 0], minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    iterates = []
    for _ in range(rounds):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        s = np.bincount(edges[:, 1], weights=share[edges[:, 0]], minlength=n)
        new = 0.85 * (s + r[out == 0].sum() / n) + 0.15 / n
        change = np.abs(new - r).sum()
        r = new
        iterates.append(r)
        if tol is not None and change < tol:
            break
    return iterates


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_converged_pagerank(spark, data_root, data):
    folder = f"{data_root}/{data}"
    index, edges = python_graph(folder)
    want = conserving_iterates(len(index), edges, 100, 1e-5)
    got = {r["page"]: (r["rank"], r["rounds"]) for r in ranking.pagerank_converged(spark, folder).collect()}
    assert {v[1] for v in got.values()} == {len(want)}
    for name, i in index.items():
        assert abs(got[name][0] - want[-1][i]) < 1e-12


def test_random_surfers_follow_expectation(spark):
    g = inlink_graph(spark, EDGE_CASES)
    names = ["A", "C", "F", "B", "D", "E", "G"]
    pos = {n: i for i, n in enumerate(names)}
    pairs = [("C", "A"), ("F", "A"), ("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("C", "C"), ("B", "D"), ("E", "F")]
    edges = np.array([(pos[s], pos[d]) for s, d in pairs])
    walkers, steps = 20000, 6
    expected = np.mean(conserving_iterates(len(names), edges, steps), axis=0)
    visits = {r["id"]: (r["visits"], r["share"]) for r in random_walk_visits(g, walkers, steps, seed=7).collect()}
    total = walkers * steps
    assert sum(v for v, _ in visits.values()) == total
    for name, i in pos.items():
        share = visits.get(name, (0, 0.0))[1]
        se = math.sqrt(expected[i] * (1 - expected[i]) / walkers)
        assert abs(share - expected[i]) < 5 * se, (name, share, expected[i])
    again = {r["id"]: r["visits"] for r in random_walk_visits(g, walkers, steps, seed=7).collect()}
    assert again == {k: v for k, (v, _) in visits.items()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_matrix_pagerank_matches_dense_solver(spark, data_root, data):
    folder = f"{data_root}/{data}"
    rows = pq.read_table(f"{folder}/adjacency_rows.parquet").to_pandas()
    bad = {r["matrix_id"] for r in matrices.matrix_check(spark, folder).collect()}
    got = {(r["matrix_id"], r["vertex"]): r["rank"] for r in matrices.pagerank_matrix(spark, folder).collect()}
    checked = 0
    for mid, grp in rows.groupby("matrix_id"):
        if mid in bad:
            assert not any(k[0] == mid for k in got)
            continue
        grp = grp.drop_duplicates("row_id").sort_values("row_id")
        a = np.stack(grp["cells"].to_numpy()).astype(float)
        n = len(a)
        out = a.sum(axis=1)
        r = np.full(n, 1.0 / n)
        for _ in range(1000):
            share = np.divide(r, out, out=np.zeros(n), where=out > 0)
            new = 0.85 * (a.T @ share + r[out == 0].sum() / n) + 0.15 / n
            change = np.abs(new - r).sum()
            r = new
            if change < 1e-12:
                break
        for v in range(n):
            assert abs(got[(mid, v)] - r[v]) < 1e-12
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_approximate_counts(spark, data_root, data):
    folder = f"{data_root}/{data}"
    index, _ = python_graph(folder)
    est = ranking.approx_vertex_count(spark, folder).collect()[0][0]
    assert abs(est - len(index)) <= 0.02 * len(index)
    lines = pq.read_table(f"{folder}/text_lines.parquet").to_pandas()["line"]
    words = {w for line in lines for w in line.split(" ")}
    est = texts.approx_distinct_words(spark, folder).collect()[0][0]
    assert abs(est - len(words)) <= 0.02 * len(words)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_approximate_median(spark, data_root, data):
    folder = f"{data_root}/{data}"
    sales = pq.read_table(f"{folder}/book_days.parquet").to_pandas().dropna(subset=["title", "copies"])
    got = {r["title"]: r["median_copies"] for r in books.approx_copies_median(spark, folder).collect()}
    assert set(got) == set(sales["title"])
    for title, grp in sales.groupby("title"):
        values = np.sort(grp["copies"].to_numpy())
        n = len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[title]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_streaming_restart_counts_once(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    workdir = str(tmp_path / "words")
    first = {r["word"]: r["count"] for r in streaming.streaming_word_count(spark, folder, workdir).collect()}
    again = {r["word"]: r["count"] for r in streaming.streaming_word_count(spark, folder, workdir).collect()}
    assert first == again
    edges_dir = str(tmp_path / "edges")
    n1 = streaming.streaming_inlink_edges(spark, folder, edges_dir).count()
    n2 = streaming.streaming_inlink_edges(spark, folder, edges_dir).count()
    assert n1 == n2 > 0


def test_stopped_pagerank_resumes_to_unbroken_run(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    workdir = str(tmp_path / "restart")
    partial = ranking.pagerank_restart(spark, folder, workdir=workdir, stop_after=4)
    assert partial.count() > 0
    resumed = {r["page"]: r["rank"] for r in ranking.pagerank_restart(spark, folder, workdir=workdir).collect()}
    unbroken = {r["page"]: r["rank"] for r in ranking.pagerank(spark, folder).collect()}
    assert resumed.keys() == unbroken.keys()
    assert max(abs(resumed[k] - unbroken[k]) for k in unbroken) < 1e-15


@pytest.mark.parametrize("later", [3, 16])
def test_restart_with_other_partition_counts(spark, data_root, tmp_path, later):
    folder, workdir = f"{data_root}/sf0.001", str(tmp_path / "restart")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    unbroken = {r["page"]: r["rank"] for r in ranking.pagerank(spark, folder).collect()}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        ranking.pagerank_restart(spark, folder, workdir=workdir, stop_after=4)
        spark.conf.set("spark.sql.shuffle.partitions", later)
        for _ in range(2):  # a finished run can be asked again
            ranks = {r["page"]: r["rank"] for r in ranking.pagerank_restart(spark, folder, workdir=workdir).collect()}
            assert ranks.keys() == unbroken.keys()
            assert max(abs(ranks[k] - unbroken[k]) for k in unbroken) < 1e-15
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_resuming_with_other_settings_is_refused(spark, tmp_path):
    g = edge_graph(spark, [(1, 2), (2, 3), (3, 1)])
    pagerank.pagerank(g, workdir=str(tmp_path / "run"), resume=True, max_rounds_this_run=2)
    with pytest.raises(ValueError):
        pagerank.pagerank(g, damping=0.5, workdir=str(tmp_path / "run"), resume=True)


def test_for_each_row_visits_every_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    n = pq.read_table(f"{folder}/text_lines.parquet").num_rows
    assert texts.for_each_row(spark, folder).collect()[0][0] == n


def test_partition_profile_counts_every_edge(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, edges = python_graph(folder)
    assert sum(r["rows"] for r in ranking.partition_profile(spark, folder).collect()) == len(edges)


def test_streaming_upserts_survive_a_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    cells_dir, titles_dir = str(tmp_path / "cells"), str(tmp_path / "titles")
    first = sorted(tuple(r) for r in streaming.streaming_latest_cells(spark, folder, cells_dir).collect())
    again = sorted(tuple(r) for r in streaming.streaming_latest_cells(spark, folder, cells_dir).collect())
    assert first == again and first
    t1 = {r["title"]: r["total_copies"] for r in streaming.streaming_title_totals(spark, folder, titles_dir).collect()}
    t2 = {r["title"]: r["total_copies"] for r in streaming.streaming_title_totals(spark, folder, titles_dir).collect()}
    assert t1 == t2
    assert t1 == {r["title"]: r["total_copies"] for r in books.copies_by_title(spark, folder).collect()}


def test_a_large_matrix_is_ranked_like_any_other(spark):
    n = 2100
    cells = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda j: ((j == 0) | (j == (F.col("id") + 1) % n)).cast("int"))
    rows = spark.range(n).select(F.lit(5).cast("bigint").alias("matrix_id"), F.col("id").alias("row_id"), cells.alias("cells"))
    ranks = {r["vertex"]: r["rank"] for r in pagerank_matrices(rows).collect()}
    edges = np.array([(i, j) for i in range(n) for j in {0, (i + 1) % n}])
    wanted = conserving_iterates(n, edges, 200)[-1]
    assert len(ranks) == n and max(abs(ranks[i] - wanted[i]) for i in range(n)) < 1e-11


def test_new_files_between_runs_of_a_stream(spark, data_root, tmp_path):
    folder, src = tmp_path / "arriving", f"{data_root}/odd"
    for table in ("text_lines", "cell_puts"):
        parts = spark.read.parquet(f"{src}/{table}.parquet").randomSplit([0.5, 0.5], seed=1)
        for part in parts:
            part.repartition(5).write.mode("append").parquet(f"{folder}/{table}.parquet")
            if table == "text_lines":
                words = streaming.streaming_word_count(spark, str(folder), str(tmp_path / "w"), files_per_batch=1)
            else:
                latest = streaming.streaming_latest_cells(spark, str(folder), str(tmp_path / "c"), files_per_batch=1)
    assert sorted(map(tuple, words.collect())) == sorted(map(tuple, texts.word_count_job(spark, src).collect()))
    assert set(map(tuple, latest.collect())) == set(map(tuple, cells.latest_cells(spark, src).collect()))
    # Ten batches were merged after the eighth; only what is current is read.
    assert len(streaming._current_folders(spark, str(tmp_path / "w" / "table"))) <= 8


def test_streams_over_many_batches_equal_batch_jobs(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    folder = str(tmp_path / "arriving")
    for table in ("text_lines", "book_days", "cell_puts", "inlink_lines"):
        # The table split into several files, so that each file arrives as its own batch.
        spark.read.parquet(f"{src}/{table}.parquet").repartition(4).write.parquet(f"{folder}/{table}.parquet")
    words = streaming.streaming_word_count(spark, folder, str(tmp_path / "w"), files_per_batch=1)
    assert sorted(map(tuple, words.collect())) == sorted(map(tuple, texts.word_count_job(spark, src).collect()))
    totals = streaming.streaming_title_totals(spark, folder, str(tmp_path / "t"), files_per_batch=1)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, books.copies_by_title(spark, src).collect()))
    from linkrank.plans import cells as cell_jobs

    latest = streaming.streaming_latest_cells(spark, folder, str(tmp_path / "c"), files_per_batch=1)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, cell_jobs.latest_cells(spark, src).collect()))
    edges = streaming.streaming_inlink_edges(spark, folder, str(tmp_path / "e"), files_per_batch=1)
    assert edges.count() == ranking.inlink_graph_build(spark, src).count()


def test_text_folders_give_the_table_results(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    for table in ("text_lines", "number_lines"):
        lines = spark.read.parquet(f"{folder}/{table}.parquet").orderBy("path", "line_no")
        # Lines holding a line break would be split by a text round trip; this check leaves them out.
        lines.where(~lines["line"].rlike("[\\n\\r]")).select("line").write.text(str(tmp_path / table))
    kept = spark.read.parquet(f"{folder}/text_lines.parquet").where("line not rlike '[\\n\\r]'")
    want = sorted(map(tuple, texts.K.word_count(kept, "line", texts.space_words).collect()))
    assert sorted(map(tuple, texts.word_count_files(spark, str(tmp_path / "text_lines")).collect())) == want
    nums = spark.read.parquet(f"{folder}/number_lines.parquet").where("line not rlike '[\\n\\r]'")
    values = sorted(r[0] for r in nums.select(texts.parse_int64("line")).collect() if r[0] is not None)
    got = [r["value"] for r in texts.sort_number_files(spark, str(tmp_path / "number_lines")).orderBy("position").collect()]
    assert got == values
