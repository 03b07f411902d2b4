"""Jobs over the in-link dump: graph construction, statistics and every PageRank report.

Each job takes a session and the folder holding the input tables, and returns one DataFrame.
Jobs that produce tables write them under ``out`` (default: a new folder under the shared
checkpoint folder) and return what they wrote, read back. Page names are the vertex ids.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import percent, percent_label, report_line
from linkrank.operators import graph as G
from linkrank.operators import refresh, storage, stored_graph
from linkrank.operators import pagerank as PR
from linkrank.operators.components import connected_components
from linkrank.operators.distances import steps_from
from linkrank.operators.graph import Graph
from linkrank.operators.keyed import partition_profile as rows_per_partition
from linkrank.operators.keyed import join_counted, top_k
from linkrank.operators.numbering import dense_index
from linkrank.operators.walks import random_walk_visits
from linkrank.session import fresh_dir
from linkrank.sources.files import read_ordered_lines, write_routed
from linkrank.sources.inlinks import inlink_edges, line_audit, occurrences, read_inlinks
from linkrank.sources.snapshots import load_ranks, save_ranks
from linkrank.sources.tables import read_table, spread

log = logging.getLogger("linkrank")

ROUNDS = 15
DAMPING = 0.85


def inlink_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "inlink_lines"))


def load_graph(spark: SparkSession, folder: str, workdir: str | None = None) -> Graph:
    """The in-link graph, with its vertex table written once to ``workdir`` and read back.

    The vertex table (``id, first_line, first_pos, in_degree, out_degree``) is one aggregate
    over all token occurrences; storing it lets every later step reuse it without parsing
    the text again. Edges stay a lazy, narrow parse of the lines. A table already committed
    in ``workdir`` (by an earlier, stopped run) is reused.
    """
    workdir = workdir or fresh_dir(spark, "graph")
    g = read_inlinks(inlink_lines(spark, folder))
    stored = storage.finished_attempt(spark, f"{workdir}/vertices")
    if stored is None:
        with storage.brief_shuffles(spark):
            g.vertices.write.parquet(stored := storage.new_attempt(f"{workdir}/vertices"))
    return Graph(spark.read.parquet(stored), g.edges)


def _pages(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "page")


# --- graph construction and statistics ------------------------------------------------------


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct page named in the dump, as target or source or on a lone line."""
    return _pages(G.graph_vertices(read_inlinks(inlink_lines(spark, folder))))


def encode_vertices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(id, page)``: dense ids 0..N-1 in first-seen order, written as a dictionary table."""
    out = out or fresh_dir(spark, "vertex_ids")
    g = read_inlinks(inlink_lines(spark, folder))
    ids = dense_index(g.vertices.select("id", "first_line", "first_pos"),
                      [F.col("first_line"), F.col("first_pos")], name="vid")
    ids.select(F.col("vid").alias("id"), F.col("id").alias("page")).write.parquet(out)
    return spark.read.parquet(out)


def out_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, targets)``: sorted targets of every page's out-edges, ``[]`` when it has none."""
    return _pages(G.out_adjacency(read_inlinks(inlink_lines(spark, folder))))


def in_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, sources)``: sorted sources of every page's in-edges, ``[]`` when it has none."""
    return _pages(G.in_adjacency(read_inlinks(inlink_lines(spark, folder))))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, in_degree, out_degree)``: repeated edges and self-loops count."""
    return _pages(G.degrees(read_inlinks(inlink_lines(spark, folder))))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``vertices`` and ``edges`` (every edge occurrence)."""
    return G.graph_summary(read_inlinks(inlink_lines(spark, folder)))


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without out-edges, including pages seen only as targets."""
    return _pages(G.dangling_vertices(read_inlinks(inlink_lines(spark, folder))))


def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, uniform, boosted)``: the two start vectors."""
    return _pages(G.initial_ranks(load_graph(spark, folder)))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, share)``: what each edge occurrence carries in a first round from ``1/N``."""
    return G.contributions(load_graph(spark, folder))


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``dangling`` (Z), ``mass`` = Z/N and ``per_vertex`` = mass/N."""
    return G.dangling_mass(read_inlinks(inlink_lines(spark, folder)))


def in_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``(in_degree, pages)`` over all vertices, in-degree 0 included."""
    return G.degree_distribution(read_inlinks(inlink_lines(spark, folder)), "in")


def hub_report(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``(kind, position, page, degree)``: the ``k`` pages of largest in- and out-degree."""
    return _pages(G.hubs(read_inlinks(inlink_lines(spark, folder)), k)).select(
        "kind", "position", "page", "degree"
    )


def inlink_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row profiling the dump: lines, blanks, lone pages, edges, loops, repeats, vertices."""
    return line_audit(inlink_lines(spark, folder))


def approx_vertex_count(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """One row: ``vertices_estimate``, a HyperLogLog++ count of distinct pages.

    The sketch is merged map-side, so the estimate needs no shuffle of the pages themselves;
    ``rsd`` 0.005 keeps a 2% error beyond four standard errors.
    """
    occ = occurrences(inlink_lines(spark, folder))
    return occ.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("vertices_estimate"))


def inlink_graph_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the vertex and edge tables of the dump and return the edges read back.

    Blank lines give nothing; a lone token is a vertex without edges; repeated sources and
    copies of earlier lines give their edges again. The vertex and edge counts are logged.
    """
    out = out or fresh_dir(spark, "inlink_graph")
    lines = inlink_lines(spark, folder)
    g = read_inlinks(lines)
    g.vertices.select("id", "first_line", "first_pos", "in_degree", "out_degree").write.parquet(f"{out}/vertices")
    inlink_edges(lines).write.parquet(f"{out}/edges")
    vertices = spark.read.parquet(f"{out}/vertices")
    edges = spark.read.parquet(f"{out}/edges")
    counts = vertices.agg(F.count(F.lit(1)), F.coalesce(F.sum("out_degree"), F.lit(0))).collect()[0]
    log.info("in-link graph: %d vertices, %d edges", counts[0], counts[1])
    return edges.select("src", "dst")


def first_row(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_no, line)`` of the first line of the dump."""
    return inlink_lines(spark, folder).orderBy("line_no").limit(1)


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """``(partition, rows)``: rows per partition of the edge table after hashing on target.

    The edge table is shuffled on its target page, the layout a rank aggregation sees; a hub
    page shows up as one outsized partition.
    """
    edges = inlink_edges(inlink_lines(spark, folder))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows_per_partition(edges.repartition(parts, "dst"))


# --- PageRank ------------------------------------------------------------------------------


def _first_seen_top(g: Graph, ranks: DataFrame, k: int) -> DataFrame:
    """``(position, page, rank)``: the ``k`` best ranks from position 0, ties in first-seen order."""
    seen = g.vertices.select("id", "first_line", "first_pos")
    order = [F.desc("rank"), F.asc("first_line"), F.asc("first_pos")]
    top = top_k(ranks.join(seen, "id"), k, order, start=0)
    return top.select(F.col("position").cast("int"), F.col("id").alias("page"), "rank")


def _write_ranks(run: PR.RankRun, out: str) -> DataFrame:
    spark = run.ranks.sparkSession
    save_ranks(run.ranks, out)
    return load_ranks(spark, out)


def pagerank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(page, rank)``: 15 rounds of rank-conserving PageRank, written to ``out``."""
    run = PR.pagerank(load_graph(spark, folder), DAMPING, ROUNDS)
    return _pages(_write_ranks(run, out or fresh_dir(spark, "ranks")))


def pagerank_drop(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, rank)`` of the pages still holding a rank after 15 drop-dangling rounds."""
    return _pages(PR.pagerank_drop(load_graph(spark, folder), DAMPING, ROUNDS).ranks)


def pagerank_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, rank)``: the drop rule started from ``1/N + 1/(N*Z)``, 15 rounds."""
    return _pages(PR.pagerank_boosted(load_graph(spark, folder), DAMPING, ROUNDS).ranks)


def convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """``(iteration, l1_change)`` of each of 15 rank-conserving rounds."""
    return PR.convergence_trace(PR.pagerank(load_graph(spark, folder), DAMPING, ROUNDS))


def _converged(spark: SparkSession, folder: str, tol: float, max_rounds: int) -> tuple[Graph, PR.RankRun]:
    g = load_graph(spark, folder)
    run = PR.pagerank_converged(g, DAMPING, tol, max_rounds)
    log.info("converged PageRank: %d vertices, %d edges, %d rounds, last L1 change %.3e, total %.12f",
             run.vertices, run.edges, run.rounds, run.last_l1 or 0.0, run.total)
    return g, run


def pagerank_converged(spark: SparkSession, folder: str, tol: float = 1e-5, max_rounds: int = 100) -> DataFrame:
    """``(page, rank, rounds)``: rank-conserving rounds until the L1 change is below ``tol``."""
    _, run = _converged(spark, folder, tol, max_rounds)
    return _pages(run.ranks).withColumn("rounds", F.lit(run.rounds).cast("int"))


def pagerank_converged_report(spark: SparkSession, folder: str, tol: float = 1e-5, max_rounds: int = 100) -> DataFrame:
    """``(position, page, rank)``: the top 50 of a converged rank-conserving run."""
    g, run = _converged(spark, folder, tol, max_rounds)
    return _first_seen_top(g, run.ranks, 50)


def top_ranked(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """``(position, page, rank)``: the ``k`` best pages after 15 rank-conserving rounds."""
    g = load_graph(spark, folder)
    return _first_seen_top(g, PR.pagerank(g, DAMPING, ROUNDS).ranks, k)


def pagerank_join_top5(spark: SparkSession, folder: str) -> DataFrame:
    """``(position, page, rank)``: the five best pages after 15 drop-dangling rounds."""
    g = load_graph(spark, folder)
    return _first_seen_top(g, PR.pagerank_drop(g, DAMPING, ROUNDS).ranks, 5)


def inlink_top50_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(position, page, rank, percent)``: top 50 of 15 rank-conserving rounds.

    All ranks are written to ``out`` and their total is logged.
    """
    g = load_graph(spark, folder)
    run = PR.pagerank(g, DAMPING, ROUNDS)
    ranks = _write_ranks(run, out or fresh_dir(spark, "ranks"))
    log.info("rank total after %d rounds: %.12f", run.rounds, run.total)
    return _first_seen_top(g, ranks, 50).withColumn("percent", percent("rank"))


def rank_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(position, text)``: the top 50 as ``' 0: PAGE        , 0.123456789012'`` lines."""
    g = load_graph(spark, folder)
    top = _first_seen_top(g, PR.pagerank(g, DAMPING, ROUNDS).ranks, 50)
    return top.select("position", report_line("position", "page", "rank").alias("text"))


def rank_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, percent, label)`` of every page after 15 rank-conserving rounds."""
    ranks = PR.pagerank(load_graph(spark, folder), DAMPING, ROUNDS).ranks
    pct = percent("rank")
    return ranks.select(F.col("id").alias("page"), pct.alias("percent"), percent_label(pct).alias("label"))


def rank_total(spark: SparkSession, folder: str) -> DataFrame:
    """``(variant, total)``: the rank mass after 15 rounds of each rule."""
    g = load_graph(spark, folder)
    with PR.rank_blocks(g) as links:
        conserve = PR.pagerank(g, DAMPING, ROUNDS, links=links).ranks
        drop = PR.pagerank_drop(g, DAMPING, ROUNDS, links=links).ranks
    totals = [PR.rank_total(r).select(F.lit(v).alias("variant"), "total") for v, r in (("conserve", conserve), ("drop", drop))]
    return totals[0].unionByName(totals[1])


def pagerank_variants_compare(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, rank_conserve, rank_drop, diff)``; the drop columns are null for lost pages."""
    g = load_graph(spark, folder)
    with PR.rank_blocks(g) as links:
        conserve = PR.pagerank(g, DAMPING, ROUNDS, links=links).ranks.withColumnRenamed("rank", "rank_conserve")
        drop = PR.pagerank_drop(g, DAMPING, ROUNDS, links=links).ranks.withColumnRenamed("rank", "rank_drop")
    both = conserve.join(drop, "id", "left")
    return both.select(
        F.col("id").alias("page"), "rank_conserve", "rank_drop",
        (F.col("rank_conserve") - F.col("rank_drop")).alias("diff"),
    )


def latest_prior_scores(prior: DataFrame) -> DataFrame:
    """``(id, rank)``: each page's score from its latest crawl day, the largest on equal days."""
    scored = prior.where(F.col("score").isNotNull())
    return scored.groupBy(F.col("page").alias("id")).agg(
        F.max_by("score", F.struct("crawl_day", "score")).alias("rank")
    )


def pagerank_resume(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, rank)``: one rank-conserving round started from the latest prior scores.

    Pages without a prior score start at ``1/N``; scores of pages outside the graph are ignored.
    """
    g = load_graph(spark, folder)
    start = latest_prior_scores(read_table(spark, folder, "prior_ranks"))
    return _pages(PR.pagerank_resume(g, start, DAMPING, 1).ranks)


def pagerank_restart(
    spark: SparkSession, folder: str, workdir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """``(page, rank)`` after 15 rank-conserving rounds that survive being stopped.

    Every round is committed as a snapshot under ``workdir``; a call with the same ``workdir``
    resumes from the latest complete one, also in a session with other partition counts.
    ``stop_after`` limits the rounds done by this call (returning the partial ranks); calling
    again finishes the run, and further calls return the finished ranks.
    """
    workdir = workdir or fresh_dir(spark, "pagerank_restart")
    final = storage.finished_attempt(spark, f"{workdir}/final")
    if final:
        return _pages(load_ranks(spark, final))
    g = load_graph(spark, folder, f"{workdir}/graph")
    run = PR.pagerank(g, DAMPING, ROUNDS, workdir=f"{workdir}/ranks", resume=True, max_rounds_this_run=stop_after)
    if run.rounds < ROUNDS:
        return _pages(run.ranks)
    return _pages(_write_ranks(run, storage.new_attempt(f"{workdir}/final")))


def pagerank_boosted_snapshot_resume(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(page, rank_15, rank_16)``: boosted drop PageRank, snapshotted after 15 rounds.

    The round-15 ranks are written as a snapshot, the top five and the partition count of the
    rank data are logged, and one more round runs from the reloaded snapshot. Pages that lose
    their rank in round 16 have a null ``rank_16``.
    """
    out = out or fresh_dir(spark, "boosted_snapshot")
    g = load_graph(spark, folder)
    with PR.rank_blocks(g) as links:
        run = PR.pagerank_boosted(g, DAMPING, ROUNDS, links=links)
        save_ranks(run.ranks, f"{out}/snapshot")
        snap = load_ranks(spark, f"{out}/snapshot")
        nxt = PR.pagerank_resume(g, snap, DAMPING, 1, dangling=PR.DROP, links=links).ranks.withColumnRenamed("rank", "rank_16")
    for row in _first_seen_top(g, snap, 5).collect():
        log.info("round %d top: %d %s %.12f", ROUNDS, row["position"], row["page"], row["rank"])
    log.info("rank data partitions: %d", snap.rdd.getNumPartitions())
    return snap.withColumnRenamed("rank", "rank_15").join(nxt, "id", "left").select(
        F.col("id").alias("page"), "rank_15", "rank_16"
    )


def random_surfer_visits(
    spark: SparkSession, folder: str, walkers: int | None = None, steps: int = 20, seed: int = 42
) -> DataFrame:
    """``(page, visits, share)``: Monte Carlo PageRank estimated by random surfers."""
    g = load_graph(spark, folder)
    return _pages(random_walk_visits(g, walkers, steps, seed, DAMPING))


def crawl_islands(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, island, pages)``: the smallest page name and the size of each page's island.

    Pages are on one island when links in either direction connect them.
    """
    g = load_graph(spark, folder)
    islands = connected_components(g.edges)
    named = g.vertices.select("id").join(islands, "id", "left").select(
        F.col("id").alias("page"), F.coalesce("component", "id").alias("island")
    )
    sizes = named.groupBy("island").agg(F.count("*").alias("pages"))
    return join_counted(named, sizes, "island", g.vertices.count(), "pages").select("page", "island", "pages")


def click_distance(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, clicks)``: the fewest clicks from the home page to each page, null where no links lead.

    The home page is the one with most in-links, the first by name if several have as many.
    """
    g = load_graph(spark, folder)
    home = g.vertices.orderBy(F.desc("in_degree"), "id").limit(1)
    return g.vertices.select("id").join(steps_from(g.edges, home), "id", "left").select(
        F.col("id").alias("page"), F.col("steps").alias("clicks")
    )


def code_point_sum(name: Column) -> Column:
    """The sum of a text's Unicode code points."""
    return F.aggregate(F.split(name, ""), F.lit(0).cast("bigint"), lambda total, char: total + F.ascii(char))


def site_routed_graph(
    spark: SparkSession, folder: str, route: Callable[[Column], Column] = code_point_sum, parts: int = 10, out: str | None = None
) -> DataFrame:
    """``(partition, pages, edges, inner_edges)``: store the graph with each web site in one partition.

    ``route`` gives a site's number, which counts modulo ``parts``; a page's site is its name up to the
    last ``-``. Edges lie with their source. ``inner_edges`` lead to a page of the same partition.
    """
    out = out or fresh_dir(spark, "sites")
    g = load_graph(spark, folder)
    number = lambda page: route(F.regexp_replace(page, r"-[^-]*\z", ""))
    files = -(-spark.sparkContext.defaultParallelism // parts)
    write_routed(g.vertices.select("id"), f"{out}/pages", number("id"), parts, files)
    # Stored first: a rule outside generated code would hold each edge of a line with all the line's tokens.
    g.edges.select("src", "dst").write.parquet(f"{out}/unrouted")
    write_routed(spark.read.parquet(f"{out}/unrouted"), f"{out}/edges", number("src"), parts, files)
    pages = spark.read.schema("id string, partition int").parquet(f"{out}/pages")
    edges = spark.read.schema("src string, dst string, partition int").parquet(f"{out}/edges")
    inner = F.pmod(number("dst"), F.lit(parts)) == F.col("partition")
    counts = (
        spark.range(parts).select(F.col("id").cast("int").alias("partition"))
        .join(pages.groupBy("partition").agg(F.count("*").alias("pages")), "partition", "left")
        .join(edges.groupBy("partition").agg(F.count("*").alias("edges"), F.count_if(inner).alias("inner_edges")), "partition", "left")
    )
    return counts.na.fill(0)


def outlink_dump_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(page, line)``: write one text line per page, its name and then the pages it links to."""
    out = out or fresh_dir(spark, "outlinks")
    lists = G.out_adjacency(load_graph(spark, folder))
    lists.select(F.array_join(F.concat(F.array("id"), "targets"), " ").alias("value")).write.text(out)
    lines = spark.read.text(out)
    return lines.select(F.substring_index("value", " ", 1).alias("page"), F.col("value").alias("line"))


def crawl_rank_growth(spark: SparkSession, folder: str) -> DataFrame:
    """``(page, status, share, prior_share, growth)``: the present ranks against an earlier crawl's.

    Shares are over the pages of both crawls. Pages of one crawl only are ``new`` or ``gone``.
    """
    prior = read_table(spark, folder, "prior_ranks").where("score >= 0 and score < double('Infinity')")
    now = PR.pagerank(load_graph(spark, folder), DAMPING, ROUNDS).ranks
    both = now.join(latest_prior_scores(prior).withColumnRenamed("rank", "prior"), "id", "full")
    kept = both.where("rank is not null and prior is not null").agg(F.sum("rank").alias("ranks"), F.sum("prior").alias("priors")).first()
    status = F.when(F.col("prior").isNull(), "new").when(F.col("rank").isNull(), "gone").otherwise("kept")
    in_both = F.col("status") == "kept"
    share = lambda value, total: F.when(in_both, F.try_divide(F.col(value), F.lit(total).cast("double")))
    return (
        both.withColumn("status", status)
        .select(F.col("id").alias("page"), "status", share("rank", kept["ranks"]).alias("share"), share("prior", kept["priors"]).alias("prior_share"))
        .withColumn("growth", F.try_divide("share", "prior_share"))
    )


def link_folder_rank(spark: SparkSession, path: str) -> DataFrame:
    """``(id, page, rank)`` of the pages in a folder of plain link text files.

    Files count in the order of their names. ``id`` numbers the pages from 0 as they first occur.
    The numbers of pages and edges and the rank total are logged.
    """
    workdir = fresh_dir(spark, "link_folder")
    g = read_inlinks(spread(read_ordered_lines(spark, path)), "line", "line_no")
    g.vertices.write.parquet(f"{workdir}/vertices")
    g = Graph(spark.read.parquet(f"{workdir}/vertices"), g.edges)
    run = PR.pagerank(g, DAMPING, ROUNDS)
    log.info("%d vertices, %d edges, rank total %.12f", run.vertices, run.edges, run.total)
    ids = dense_index(g.vertices.select("id", "first_line", "first_pos"), [F.col("first_line"), F.col("first_pos")], name="vid")
    return ids.join(run.ranks, "id").select(F.col("vid").alias("id"), F.col("id").alias("page"), "rank")


def crawl_graph_extend(first: DataFrame, second: DataFrame, out: str | None = None) -> DataFrame:
    """``(id, page, crawl, in_degree, out_degree)`` after adding a second crawl to a stored graph.

    Both are tables of in-link lines. Pages of the first crawl keep their ids.
    """
    out = out or fresh_dir(first.sparkSession, "stored_graph")
    for lines in (first, second):
        stored_graph.add_crawl(read_inlinks(spread(lines)), out)
    return stored_graph.page_degrees(first.sparkSession, out)


def rank_refresh(crawl: DataFrame, more: DataFrame, out: str | None = None) -> DataFrame:
    """``(page, old_rank, rank)``: stored ranks of a crawl, and the ranks after some more in-link lines.

    The update starts from the stored state and logs how many links it followed.
    """
    spark = crawl.sparkSession
    out = out or fresh_dir(spark, "rank_refresh")
    old = refresh.ranks_of(refresh.store_weights(read_inlinks(spread(crawl)), f"{out}/before", DAMPING))
    weights, _ = refresh.add_links(spark, f"{out}/before", read_inlinks(spread(more)), f"{out}/after", DAMPING)
    both = refresh.ranks_of(weights).join(old.withColumnRenamed("rank", "old_rank"), "id", "left")
    return both.select(F.col("id").alias("page"), "old_rank", "rank")
