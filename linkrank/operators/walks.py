"""Monte Carlo PageRank: random surfers walking the graph, one distributed join per step.

Every vertex gets a dense id ``vid`` (0..N-1) and every edge a dense index ``eidx``, with the
out-edges of one source numbered consecutively from ``base``. A surfer at a vertex with
``out_degree`` edges follows edge ``base + floor(u * out_degree)``. The stored edge brings the
degree and base of its target along, so a surfer is never joined on the page it stands on: the
join keys are edge indexes and uniformly drawn vertices, both evenly spread however popular a
page is.

Random draws are a hash of ``(seed, walker, step, purpose)``, so a retried task draws the same
numbers and a run is repeatable. Each step's positions are written to the shared folder,
which cuts the lineage: a lost executor only recomputes the current step. Only the visits per
page and step are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators import storage
from linkrank.operators.graph import Graph, with_out_degree
from linkrank.operators.numbering import dense_index
from linkrank.session import fresh_dir

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, walker: Column, step: int, purpose: str) -> Column:
    """A repeatable draw in [0, 1) from a hash of its arguments."""
    h = F.xxhash64(F.lit(seed), walker, F.lit(step), F.lit(purpose))
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def _table_name(path: str) -> str:
    return "linkrank_walk_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex


def _bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Commit ``df`` to ``path`` as a table bucketed on ``key``, one file per bucket."""
    name = _table_name(path)
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def walk_tables(g: Graph, workdir: str, buckets: int) -> tuple[DataFrame, DataFrame, int]:
    """Commit and return the vertices ``(vid, id, out_degree, base)``, the edges ``(eidx, vid,
    out_degree, base)`` with what is known of their target, and N.

    Both are bucketed on their first column, so a step shuffles surfers only.
    """
    vt = dense_index(with_out_degree(g), [F.col("id")], name="vid")
    en = dense_index(g.edges.select("src", "dst"), [F.col("src"), F.col("dst")], name="eidx")
    base = en.groupBy(F.col("src").alias("id")).agg(F.min("eidx").alias("base"))
    vtab = _bucketed(
        vt.join(base, "id", "left").select("vid", "id", "out_degree", "base"), f"{workdir}/vertices", "vid", buckets
    )
    targets = vtab.select(F.col("id").alias("dst"), "vid", "out_degree", "base")
    etab = _bucketed(en.join(targets, "dst").select("eidx", "vid", "out_degree", "base"), f"{workdir}/edges", "eidx", buckets)
    return vtab, etab, vtab.count()


def random_walk_visits(
    g: Graph,
    walkers: int | None = None,
    steps: int = 20,
    seed: int = 42,
    damping: float = 0.85,
    workdir: str | None = None,
) -> DataFrame:
    """``(id, visits, share)``: visits of ``walkers`` surfers over ``steps`` steps.

    Surfers start at uniformly drawn vertices; each step follows a uniformly chosen out-edge
    (repeated edges weigh more) with probability ``damping`` and otherwise jumps to a uniform
    vertex; from a vertex without out-edges it always jumps. The start is not a visit.
    ``share = visits / (walkers * steps)``; its expectation is the mean of the first ``steps``
    iterates of rank-conserving PageRank from ``1/N``. ``walkers`` defaults to N.
    """
    spark = g.vertices.sparkSession
    workdir = workdir or fresh_dir(spark, "walks")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vtab, etab, n = walk_tables(g, workdir, buckets)
    if n == 0 or steps <= 0:
        return spark.createDataFrame([], "id string, visits bigint, share double")
    w = walkers if walkers is not None else n
    walker = F.col("walker")
    place = ["walker", "vid", "out_degree", "base"]
    drawn = lambda k, purpose: F.floor(uniform(seed, walker, k, purpose) * n).cast("bigint").alias("vid")
    at = spark.range(w).withColumnRenamed("id", "walker").select("walker", drawn(0, "start")).join(vtab, "vid").select(place)
    before = None
    for k in range(1, steps + 1):
        follows = (F.col("out_degree") > 0) & (uniform(seed, walker, k, "move") < F.lit(damping))
        edge = (F.col("base") + F.floor(uniform(seed, walker, k, "pick") * F.col("out_degree"))).cast("bigint")
        along = at.where(follows).select("walker", edge.alias("eidx")).join(etab, "eidx").select(place)
        jumped = at.where(~follows).select("walker", drawn(k, "pick")).join(vtab, "vid").select(place)
        path = f"{workdir}/at/{k}"
        along.union(jumped).write.parquet(path)
        at = spark.read.schema(at.schema).parquet(path)
        at.groupBy("vid").count().write.parquet(f"{workdir}/visits/step={k}")
        if before:
            storage.remove(spark, before)
        before = path
    names = spark.read.schema(vtab.schema).parquet(f"{workdir}/vertices").select("vid", "id")
    for table in ("vertices", "edges"):
        spark.sql(f"DROP TABLE IF EXISTS {_table_name(f'{workdir}/{table}')}")
    for unread in (f"{workdir}/edges", before):
        storage.remove(spark, unread)
    visits = spark.read.parquet(f"{workdir}/visits").groupBy("vid").agg(F.sum("count").alias("visits"))
    total = float(w) * steps
    return visits.join(names, "vid").select(
        "id", "visits", (F.col("visits") / F.lit(total)).alias("share")
    )
