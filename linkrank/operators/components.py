"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.keyed import join_counted
from linkrank.session import shared_dir

_FEW_LINKS = 2_000_000  # one task can join them, should all meet at one vertex


def _to_lowest(links: DataFrame, total: int, larger_only: bool) -> DataFrame:
    """Link the neighbours of every vertex, and the vertex itself, to the lowest of them.

    ``total`` is the number of links or more; most of them may meet at one vertex. No join sends
    a table that grows with the links through the driver, as a broadcast would.
    """
    lowest = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("u", "m"))
    moved = join_counted(links, lowest, "u", total) if total > _FEW_LINKS else links.join(lowest.hint("merge"), "u")
    if larger_only:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``(id, component)`` of every vertex on an edge; a component is named by its lowest vertex.

    Alternates between linking each vertex's larger and smaller neighbours to the lowest one
    around it until every component is a star. The edge count never grows, the number of rounds
    grows with the logarithm of the component size, and each round is checkpointed, so a lost
    executor costs one round. Self-loops name their vertex; edges with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    vertices = ends.where("u = v").select(F.col("u").alias("id"))
    links = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    mark = None
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if row == mark or row[0] == 0:
            break
        mark = row
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_lowest(both, 2 * row[0], larger_only=True).checkpoint()
        links = _to_lowest(larger, 2 * row[0], larger_only=False).checkpoint()
    members = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("id")).union(vertices).distinct()
    alone = roots.join(members.hint("merge"), "id", "left_anti").select("id", F.col("id").alias("component"))
    return members.union(alone)
