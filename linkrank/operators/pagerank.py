"""PageRank over a :class:`~linkrank.operators.graph.Graph`, one distributed round at a time.

Two recurrences are supported, with ``N`` vertices, damping ``d`` and ``s(v)`` the sum of
``r(u) / out(u)`` over every edge ``u -> v`` whose source holds a rank:

- ``dangling="redistribute"`` (rank-conserving): ``r(v) = d * (s(v) + M / N) + (1 - d) / N``
  where ``M`` is the rank held by vertices without out-edges. Every vertex keeps a rank and
  the ranks sum to 1.
- ``dangling="drop"``: ``r(v) = d * s(v) + (1 - d) / N``. Rank held by dangling vertices is
  lost, and a vertex that receives no contribution loses its rank for good. ``N`` never changes.

The start vector is uniform ``1/N``, "boosted" ``1/N + 1/(N * Z)`` for ``Z`` dangling vertices,
or a given table of ranks (``1/N`` where it has none).

Every round is committed. Runs whose rounds nobody reads again keep the links in blocks of pages
(:mod:`~linkrank.operators.rank_blocks`), so that rounds move bare sums.

Plan shape of the other runs. Edges are aggregated once into ``(src, dst, weight)`` and stored in the run's
folder. Edges of ordinary sources form a table bucketed by source (and cached); edges of hub
sources, whose out-degree exceeds a fair share of a partition, are kept apart and spread by
target. Every round's state is committed as a table bucketed by vertex id with the same bucket
count, so the rank shares meet the ordinary edges in place (no shuffle of either side) and meet
the hub edges through a broadcast of at most ``4 * partitions`` hub shares. Contributions are
combined map-side by target, shuffled once per round as pairs of a vertex and a number, and meet
the state, which holds degrees and previous ranks, in place. The committed state
cuts the lineage, so a lost executor only recomputes the current round; an Observation on the
write gathers the L1 change, the dangling mass and the total in the same pass. Only those
scalars reach the driver; ``M / N`` is fed back into the next round as a literal.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import storage
from linkrank.operators.graph import Graph, with_out_degree
from linkrank.operators.rank_blocks import RankBlocks
from linkrank.session import fresh_dir

log = logging.getLogger("linkrank")

STATE_SCHEMA = "id string, out_degree bigint, rank double"

REDISTRIBUTE = "redistribute"
DROP = "drop"


@dataclass
class RankRun:
    """The outcome of a PageRank run; ``ranks`` has columns ``id`` and ``rank``.

    ``state_table`` names the catalog table of the last round if snapshots are kept.
    """

    ranks: DataFrame
    rounds: int
    vertices: int
    edges: int
    dangling: int
    total: float
    last_l1: float | None
    trace: list[tuple[int, float]] = field(default_factory=list)
    workdir: str = ""
    state_table: str = ""


def _round_path(workdir: str, k: int) -> str:
    return storage.new_attempt(f"{workdir}/round={k:05d}")


def teleport(damping: float) -> float:
    """``1 - damping`` computed in decimal, so that 0.85 gives exactly the double 0.15."""
    return float(Decimal(1) - Decimal(repr(damping)))


class EdgeTables:
    """The edge tables cached for the loop, split by the out-degree of their source.

    A source with at most ``bucket`` out-edges is light: its edges are hash-partitioned on the
    source, the same layout as the state table, so rank shares meet them without a shuffle. A
    heavier source (a hub) would make its partition outsized, so hub edges are kept apart,
    spread by target, and meet the hub shares through a broadcast. There are fewer than
    ``4 * partitions`` hubs, because their out-degrees sum to at most the edge count.
    """

    def __init__(self, g: Graph, degrees: DataFrame, edges: int, partitions: int, path: str):
        spark = g.vertices.sparkSession
        self.partitions = partitions
        self.bucket = max(1, math.ceil(edges / (4 * partitions)))
        hubs = degrees.where(F.col("out_degree") > self.bucket).select(
            F.col("id").alias("src"), F.lit(True).alias("hub")
        )
        tagged = g.edges.select("src", "dst").join(F.broadcast(hubs), "src", "left")
        weight = F.count(F.lit(1)).alias("weight")
        self.light_table = storage.table_name(f"{path}/light")
        light = tagged.where(F.col("hub").isNull()).repartition(partitions, "src").groupBy("src", "dst").agg(weight)
        light.write.bucketBy(partitions, "src").option("path", f"{path}/light").saveAsTable(self.light_table)
        tagged.where(F.col("hub").isNotNull()).groupBy("src", "dst").agg(weight).write.parquet(f"{path}/heavy")
        self.path = path
        self.light = spark.table(self.light_table).persist()
        self.heavy = spark.read.schema(self.light.select("src", "dst", "weight").schema).parquet(f"{path}/heavy")

    def release(self) -> None:
        """Forget the tables and delete their files, which no result reads."""
        spark = self.light.sparkSession
        self.light.unpersist()
        spark.sql(f"DROP TABLE IF EXISTS {self.light_table}")
        storage.remove(spark, self.path)


def _degree_stats(deg: DataFrame) -> dict:
    row = deg.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("out_degree") == 0).alias("dangling"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edges"),
    ).collect()[0]
    return {k: int(row[k]) for k in ("vertices", "dangling", "edges")}


class NumberedLinks(EdgeTables):
    """Edge tables between page numbers, with ``pages(page, id, out_degree)`` to tell the names.

    The pages outlast the edge tables, since the ranks get their names from them.
    """

    def __init__(self, deg: DataFrame, edges: DataFrame, count: int, partitions: int, path: str):
        spark = deg.sparkSession
        deg.select(F.monotonically_increasing_id().alias("page"), "id", "out_degree").write.parquet(f"{path}/pages")
        self.pages = spark.read.schema(f"page bigint, {STATE_SCHEMA}").parquet(f"{path}/pages").drop("rank")
        src, dst = (self.pages.select(F.col("id").alias(end), F.col("page").alias(f"{end}_page")) for end in ("src", "dst"))
        numbered = edges.select("src", "dst").join(src, "src").join(dst, "dst")
        numbered.select(F.col("src_page").alias("src"), F.col("dst_page").alias("dst")).write.parquet(f"{path}/edges")
        degrees = self.pages.select(F.col("page").alias("id"), "out_degree")
        super().__init__(Graph(degrees, spark.read.schema("src bigint, dst bigint").parquet(f"{path}/edges")), degrees, count, partitions, f"{path}/links")
        storage.remove(spark, f"{path}/edges")

    def numbered(self, ranks: DataFrame) -> DataFrame:
        """``(id, rank)`` by page number, from ranks by name."""
        return ranks.join(self.pages, "id").select(F.col("page").alias("id"), "rank")

    def named(self, ranks: DataFrame) -> DataFrame:
        """``(id, rank)`` by name, from ranks by page number."""
        return ranks.withColumnRenamed("id", "page").join(self.pages, "page").select("id", "rank")


def _known_degrees(g: Graph) -> DataFrame:
    """``(id, out_degree)`` and, if the vertices of ``g`` come with both degrees, ``in_degree``."""
    both = {"in_degree", "out_degree"} <= set(g.vertices.columns)
    return g.vertices.select("id", "out_degree", "in_degree") if both else with_out_degree(g)


@contextmanager
def edge_tables(g: Graph) -> Iterator[NumberedLinks]:
    """Store the edges of ``g`` once for several runs, which take them as ``links``."""
    spark = g.vertices.sparkSession
    deg = with_out_degree(g)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = NumberedLinks(deg, g.edges, _degree_stats(deg)["edges"], partitions, fresh_dir(spark, "links"))
    try:
        yield links
    finally:
        links.release()


@contextmanager
def rank_blocks(g: Graph) -> Iterator[RankBlocks]:
    """Store the links of ``g`` in blocks once for several runs, which take them as ``links``."""
    spark = g.vertices.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with storage.brief_shuffles(spark):
        links = RankBlocks(_known_degrees(g), g.edges, partitions, fresh_dir(spark, "links"))
    try:
        yield links
    finally:
        links.release()


def _check_settings(spark: SparkSession, workdir: str, settings: dict) -> None:
    """Store the settings of a new run; refuse to go on with a run that has others."""
    stored = storage.finished_attempt(spark, f"{workdir}/settings")
    if stored is None:
        spark.createDataFrame([settings]).coalesce(1).write.json(storage.new_attempt(f"{workdir}/settings"))
        return
    found = spark.read.json(stored).first().asDict()
    if found != settings:
        raise ValueError(f"the run in {workdir} has the settings {found}, not {settings}")


def _start_state(
    deg: DataFrame, n: int, z: int, init: str, start: DataFrame | None, absent: str = "uniform"
) -> tuple[DataFrame, float | None]:
    """The round-0 state and, when it is a constant, its rank.

    With a ``start`` table, vertices it does not list start at ``1/N`` (``absent="uniform"``)
    or hold no rank at all (``absent="none"``, for continuing a drop run whose lost vertices
    must stay lost). Rows of ``start`` naming no vertex of the graph are ignored.
    """
    uniform = 1.0 / n
    if start is not None:
        given = start.select("id", F.col("rank").alias("given"))
        if absent == "none":
            return deg.join(given, "id", "inner").select("id", "out_degree", F.col("given").alias("rank")), None
        if absent != "uniform":
            raise ValueError(f"unknown rule for vertices without a start rank {absent!r}")
        state = deg.join(given, "id", "left").select(
            "id", "out_degree", F.coalesce("given", F.lit(uniform)).alias("rank")
        )
        return state, None
    if init == "boosted" and z > 0:
        rank = uniform + 1.0 / (n * z)
    elif init in ("uniform", "boosted"):
        rank = uniform
    else:
        raise ValueError(f"unknown start vector {init!r}")
    return deg.select("id", "out_degree", F.lit(rank).alias("rank")), rank


def _mass(state: DataFrame) -> float:
    row = state.agg(F.sum(F.when(F.col("out_degree") == 0, F.col("rank")))).collect()[0]
    return float(row[0] or 0.0)


def _least_rank(n: int, damping: float, mass: float, dangling: str) -> float:
    """What a round gives to every vertex, whatever links to it."""
    return (damping * mass / n if dangling == REDISTRIBUTE else 0.0) + teleport(damping) / n


def _step(
    links: EdgeTables | RankBlocks,
    state: DataFrame,
    n: int,
    damping: float,
    mass: float,
    dangling: str,
    unlinked: float | None = None,
) -> DataFrame:
    """One synchronous round as a lazy plan; the result carries ``prev`` for the L1 change.

    ``unlinked`` is the rank of all vertices without in-edges, see ``RankBlocks.step``.
    """
    if isinstance(links, RankBlocks):
        if dangling not in (REDISTRIBUTE, DROP):
            raise ValueError(f"unknown dangling rule {dangling!r}")
        return links.step(state, damping, _least_rank(n, damping, mass, dangling), dangling == DROP, unlinked)
    shares = state.where(F.col("out_degree") > 0).select(
        F.col("id").alias("src"), "out_degree", (F.col("rank") / F.col("out_degree")).alias("share")
    )
    light = shares.where(F.col("out_degree") <= links.bucket).select("src", "share")
    hub = shares.where(F.col("out_degree") > links.bucket).select("src", "share")
    msgs = (
        links.light.join(light.hint("shuffle_hash"), "src")
        .unionByName(links.heavy.join(F.broadcast(hub), "src"))
        .select(F.col("dst").alias("id"), (F.col("weight") * F.col("share")).alias("c"))
    )
    incoming = msgs.groupBy("id").agg(F.sum("c").alias("s"))
    before = state.withColumnRenamed("rank", "prev")
    d, t = F.lit(damping), F.lit(teleport(damping) / n)
    if dangling == REDISTRIBUTE:
        rank = d * (F.coalesce("s", F.lit(0.0)) + F.lit(mass / n)) + t
        merged = before.join(incoming.hint("shuffle_hash"), "id", "left")
    elif dangling == DROP:
        rank = d * F.col("s") + t
        merged = before.join(incoming.hint("shuffle_hash"), "id")
    else:
        raise ValueError(f"unknown dangling rule {dangling!r}")
    return merged.select("id", "out_degree", rank.alias("rank"), "prev")


def _write_round(state: DataFrame, path: str, k: int, partitions: int) -> dict:
    """Commit a round's state to ``path``, bucketed by vertex id or block, gathering its metrics.

    The bucketed layout matches that of the links, so the next round's join reads both sides in
    place.
    """
    obs = Observation(f"pagerank_round_{k}")
    if "block" in state.columns:
        columns = ["block", "rank"]
        figures = [F.sum(c).alias(c) for c in ("l1", "mass", "total", "rows")]
    else:
        columns = ["id", "out_degree", "rank"]
        figures = [
            F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("l1"),
            F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("mass"),
            F.sum("rank").alias("total"),
            F.count(F.lit(1)).alias("rows"),
        ]
    state.observe(obs, *figures).select(columns).write.bucketBy(partitions, columns[0]).option(
        "path", path
    ).saveAsTable(storage.table_name(path))
    m = obs.get
    return {k2: (m[k2] if m[k2] is not None else 0.0) for k2 in ("l1", "mass", "total", "rows")}


def _latest_round(spark: SparkSession, workdir: str, limit: int) -> tuple[int, str] | None:
    """The number and folder of the last finished round up to ``limit``."""
    done = []
    for name in storage.list_dirs(spark, workdir):
        if name.startswith("round=") and storage.is_committed(spark, f"{workdir}/{name}"):
            k = int(name.split("=", 1)[1].split(".")[0])
            if k <= limit:
                done.append((k, f"{workdir}/{name}"))
    return max(done) if done else None


def run_pagerank(
    g: Graph,
    damping: float = 0.85,
    iterations: int = 15,
    *,
    dangling: str = REDISTRIBUTE,
    init: str = "uniform",
    start: DataFrame | None = None,
    absent: str = "uniform",
    tol: float | None = None,
    workdir: str | None = None,
    resume: bool = False,
    keep_snapshots: bool = False,
    max_rounds_this_run: int | None = None,
    partitions: int | None = None,
    links: EdgeTables | RankBlocks | None = None,
) -> RankRun:
    """Run up to ``iterations`` rounds; stop early after the first round with L1 change < ``tol``.

    ``workdir`` (default: a new folder under the shared checkpoint folder) receives one snapshot
    per round. With ``resume=True`` the run continues from the latest complete snapshot found
    there, so a stopped job ends with the ranks of an unbroken run, whatever the partition
    counts of its sessions; another damping or dangling rule than the stored run's is an error.
    ``max_rounds_this_run`` bounds the rounds done by this call (a time-boxed run); call again
    with ``resume=True`` to go on. Unless ``keep_snapshots`` is set, each snapshot is deleted once
    the next one is committed. ``links`` are those of the same graph, see ``rank_blocks``;
    without them the run stores its own and deletes them at the end.
    """
    spark = g.vertices.sparkSession
    workdir = workdir or fresh_dir(spark, "pagerank")
    if links is not None:
        partitions = links.partitions
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if resume:
        _check_settings(spark, workdir, {"damping": damping, "dangling": dangling})
    deg = _known_degrees(g)
    if "out_degree" not in g.vertices.columns:  # stored vertex tables have their degrees
        deg.write.parquet(degrees := storage.new_attempt(f"{workdir}/degrees"))
        deg = spark.read.schema("id string, out_degree bigint").parquet(degrees)
    stats = _degree_stats(deg)
    n, z, e = stats["vertices"], stats["dangling"], stats["edges"]
    schema = "id string, rank double"
    if n == 0:
        empty = spark.createDataFrame([], schema)
        return RankRun(empty, 0, 0, 0, 0, 0.0, None, [], workdir)

    own = None
    if links is None and not (resume or keep_snapshots):
        if start is None:
            with storage.brief_shuffles(spark):
                links = own = RankBlocks(deg, g.edges, partitions, workdir)
        else:
            links = own = NumberedLinks(deg, g.edges, e, partitions, storage.new_attempt(f"{workdir}/links"))
    named = lambda state: state.select("id", "rank")
    if isinstance(links, RankBlocks):
        named = links.named
    elif isinstance(links, NumberedLinks):
        named = lambda state: links.named(state.select("id", "rank"))
        deg = links.pages.select(F.col("page").alias("id"), "out_degree")
        start = start if start is None else links.numbered(start)

    done = _latest_round(spark, workdir, iterations) if resume else None
    if done is not None:
        k0, path = done
        state = spark.read.schema(STATE_SCHEMA).parquet(path)
        mass = _mass(state)
    else:
        state, rank0 = _start_state(deg, n, z, init, start, absent)
        mass = _mass(state) if rank0 is None else z * rank0
        if isinstance(links, RankBlocks):
            state = links.constant(rank0) if start is None else links.given(start, math.nan if absent == "none" else 1.0 / n)
        k0 = 0

    if links is None:
        links = own = EdgeTables(g, deg, e, partitions, storage.new_attempt(f"{workdir}/links"))
    trace: list[tuple[int, float]] = []
    last: dict = {"l1": None, "total": None}
    k, path = k0, ""
    budget = max_rounds_this_run if max_rounds_this_run is not None else iterations
    unlinked = None  # the first round may start from any ranks
    try:
        with storage.brief_shuffles(spark):
            while k < iterations and budget > 0:
                k += 1
                budget -= 1
                old, path = path, _round_path(workdir, k)
                last = _write_round(_step(links, state, n, damping, mass, dangling, unlinked), path, k, partitions)
                unlinked = math.nan if dangling == DROP else _least_rank(n, damping, mass, dangling)
                if not keep_snapshots and old:
                    spark.sql(f"DROP TABLE IF EXISTS {storage.table_name(old)}")
                    storage.remove(spark, old)
                state = spark.table(storage.table_name(path))
                mass = float(last["mass"])
                trace.append((k, float(last["l1"])))
                log.info("pagerank round %d: l1=%.3e total=%.12f rows=%d", k, last["l1"], last["total"], last["rows"])
                if tol is not None and last["l1"] < tol:
                    break
    finally:
        if own:
            own.release()
    if last["total"] is None:
        last["total"] = float(state.agg(F.sum("rank")).collect()[0][0] or 0.0)
    table = storage.table_name(path) if path else ""
    if table and not keep_snapshots:  # the ranks are read from their files
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        state, table = spark.read.schema(state.schema).parquet(path), ""
    return RankRun(named(state), k, n, e, z, float(last["total"]), last["l1"], trace, workdir, table)


def pagerank(g: Graph, damping: float = 0.85, iterations: int = 15, **kw) -> RankRun:
    """Rank-conserving PageRank from ``1/N``: dangling rank is spread evenly, totals stay 1."""
    return run_pagerank(g, damping, iterations, dangling=REDISTRIBUTE, **kw)


def pagerank_drop(g: Graph, damping: float = 0.85, iterations: int = 15, **kw) -> RankRun:
    """PageRank that loses dangling rank and drops vertices receiving nothing."""
    return run_pagerank(g, damping, iterations, dangling=DROP, **kw)


def pagerank_boosted(g: Graph, damping: float = 0.85, iterations: int = 15, **kw) -> RankRun:
    """The drop recurrence started from ``1/N + 1/(N * Z)``."""
    return run_pagerank(g, damping, iterations, dangling=DROP, init="boosted", **kw)


def pagerank_converged(
    g: Graph, damping: float = 0.85, tol: float = 1e-5, max_iterations: int = 100, **kw
) -> RankRun:
    """Rank-conserving PageRank stopped after the first round whose L1 change is below ``tol``."""
    return run_pagerank(g, damping, max_iterations, dangling=REDISTRIBUTE, tol=tol, **kw)


def pagerank_resume(
    g: Graph, ranks: DataFrame, damping: float = 0.85, iterations: int = 1, dangling: str = REDISTRIBUTE, **kw
) -> RankRun:
    """Continue from stored ``ranks(id, rank)``.

    For the rank-conserving rule, vertices without a stored rank start at ``1/N``; for the drop
    rule they hold no rank, as in the run that produced the snapshot.
    """
    absent = "none" if dangling == DROP else "uniform"
    return run_pagerank(g, damping, iterations, dangling=dangling, start=ranks, absent=absent, **kw)


def convergence_trace(run: RankRun) -> DataFrame:
    """``(iteration, l1_change)`` for every round of a run."""
    spark = run.ranks.sparkSession
    return spark.createDataFrame(run.trace, "iteration int, l1_change double")


def rank_total(ranks: DataFrame) -> DataFrame:
    """One row: ``total``, the sum of all ranks (1 for the rank-conserving variant)."""
    return ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"))
