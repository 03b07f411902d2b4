"""Directed multigraphs as a pair of DataFrames, and their statistics.

A :class:`Graph` holds ``vertices(id, ...)`` and ``edges(src, dst, ...)``. Edges are never
de-duplicated: a repeated edge or a self-loop counts in every degree and in every rank share.
Vertices are kept separately because an edge list alone loses pages that have no edge.

Every statistic is an aggregate that Spark combines map-side before shuffling, so a hub page
that appears in a large share of all edges reaches the reduce side as one row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import space_words
from linkrank.sources.tables import in_small_tasks


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices`` has an ``id`` column, ``edges`` has ``src`` and ``dst``.

    Graphs parsed from in-link text also carry ``first_line`` and ``first_pos`` on each vertex
    (its first occurrence) and ``line_no`` and ``pos`` on each edge (where it was read). Their
    ``lines(line_no, id, sources)`` hold a row for each line: its first page, null on a blank
    line, and the rest of the line as text. Every page is the ``id`` of a line or in its ``sources``.
    """

    vertices: DataFrame
    edges: DataFrame
    lines: DataFrame | None = None


def from_edges(edges: DataFrame, declared: DataFrame | None = None) -> Graph:
    """Build a graph from ``edges(src, dst)``; vertices are every endpoint plus ``declared(id)``."""
    if edges.where(F.col("src").isNull() | F.col("dst").isNull()).limit(1).count():
        raise ValueError("edge endpoints must not be null")
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    if declared is not None:
        ends = ends.unionByName(declared.select("id"))
    return Graph(ends.distinct(), edges.select("src", "dst"))


def graph_vertices(g: Graph) -> DataFrame:
    """Every vertex once."""
    return g.vertices.select("id")


def out_degrees(g: Graph) -> DataFrame:
    """``(id, out_degree)`` for vertices with at least one out-edge."""
    if "out_degree" in g.vertices.columns:
        return g.vertices.where(F.col("out_degree") > 0).select("id", "out_degree")
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(g: Graph) -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one in-edge."""
    if "in_degree" in g.vertices.columns:
        return g.vertices.where(F.col("in_degree") > 0).select("id", "in_degree")
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def degrees(g: Graph) -> DataFrame:
    """``(id, in_degree, out_degree)`` for every vertex; 0 when it has no such edge."""
    if {"in_degree", "out_degree"} <= set(g.vertices.columns):
        return g.vertices.select("id", "in_degree", "out_degree")
    return (
        g.vertices.select("id")
        .join(in_degrees(g), "id", "left")
        .join(out_degrees(g), "id", "left")
        .select(
            "id",
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        )
    )


def graph_summary(g: Graph) -> DataFrame:
    """One row: ``vertices`` and ``edges`` (every edge occurrence), from a single aggregate."""
    if "out_degree" in g.vertices.columns:
        return g.vertices.agg(
            F.count(F.lit(1)).alias("vertices"),
            F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges"),
        )
    counts = g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))
    )
    return counts.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("edges"),
    )


def dangling_vertices(g: Graph) -> DataFrame:
    """Vertices with no out-edge, including pages seen only as targets or only on lone lines."""
    if "out_degree" in g.vertices.columns:
        return g.vertices.where(F.col("out_degree") == 0).select("id")
    sources = g.edges.select(F.col("src").alias("id")).distinct()
    return g.vertices.select("id").join(sources, "id", "left_anti")


def _adjacency(g: Graph, key: str, other: str, name: str, pages: DataFrame | None = None) -> DataFrame:
    """Lists for every vertex, or for ``pages`` and every page with a list."""
    lists = g.edges.groupBy(F.col(key).alias("id")).agg(
        F.sort_array(F.collect_list(other)).alias(name)
    )
    every = g.vertices.select("id").join(lists, "id", "left") if pages is None else pages.join(lists, "id", "full")
    return every.select("id", F.coalesce(F.col(name), F.array().cast("array<string>")).alias(name))


def out_adjacency(g: Graph) -> DataFrame:
    """``(id, targets)``: the target of every out-edge, repeats kept, sorted; ``[]`` if none.

    In in-link text a page without out-edges always begins a line, so the many names after the
    first of each line need no second look.
    """
    if g.lines is None:
        return _adjacency(g, "src", "dst", "targets")
    first = in_small_tasks(g.lines.select("line_no", "id")).select("id").distinct()
    return _adjacency(g, "src", "dst", "targets", first).where("id is not null")  # null: a blank line


def in_adjacency(g: Graph) -> DataFrame:
    """``(id, sources)``: the source of every in-edge, repeats kept, sorted; ``[]`` if none.

    The lines of in-link text are such lists already. They are brought together as text, which
    takes less room than a row or an array element for each source, and split at the end.
    """
    if g.lines is None:
        return _adjacency(g, "dst", "src", "sources")
    texts = g.lines.groupBy("id").agg(F.array_join(F.collect_list("sources"), " ").alias("text"))
    lines = in_small_tasks(g.lines.select("line_no", "sources"))
    sources = lines.select(F.explode(space_words("sources")).alias("id")).distinct()
    # A blank line has a null page, and splitting an empty text gives an empty name.
    pages = sources.join(texts, "id", "full").where("id != ''")
    names = space_words(F.coalesce("text", F.lit("")))
    return pages.select("id", F.sort_array(F.array_remove(names, "")).alias("sources"))


def degree_distribution(g: Graph, kind: str = "in") -> DataFrame:
    """``({kind}_degree, pages)``: how many vertices have each degree, 0 included."""
    col = f"{kind}_degree"
    return degrees(g).groupBy(col).agg(F.count(F.lit(1)).alias("pages"))


def hubs(g: Graph, k: int = 20) -> DataFrame:
    """``(kind, position, id, degree)``: the ``k`` vertices of largest in- and out-degree.

    Each list is a bounded top-k (``TakeOrderedAndProject``), so no full sort is done; ties go
    by vertex id in code-point order.
    """
    d = degrees(g)
    parts = []
    for kind in ("in", "out"):
        top = d.select(F.lit(kind).alias("kind"), "id", F.col(f"{kind}_degree").alias("degree"))
        top = top.orderBy(F.desc("degree"), F.asc("id")).limit(k)
        parts.append(top)
    both = parts[0].unionByName(parts[1])
    w = Window.partitionBy("kind").orderBy(F.desc("degree"), F.asc("id"))
    return both.select("kind", F.row_number().over(w).alias("position"), "id", "degree")


def initial_ranks(g: Graph) -> DataFrame:
    """``(id, uniform, boosted)``: ``1/N`` and ``1/N + 1/(N*Z)`` for Z dangling vertices.

    ``boosted`` is ``1/N`` when no vertex is dangling.
    """
    stats = vertex_stats(g)
    n, z = stats["vertices"], stats["dangling"]
    if n == 0:
        return g.vertices.select("id", F.lit(0.0).alias("uniform"), F.lit(0.0).alias("boosted")).limit(0)
    uniform = 1.0 / n
    boosted = uniform + 1.0 / (n * z) if z else uniform
    return g.vertices.select("id", F.lit(uniform).alias("uniform"), F.lit(boosted).alias("boosted"))


def with_out_degree(g: Graph) -> DataFrame:
    """``(id, out_degree)`` for every vertex, 0 for dangling ones."""
    if "out_degree" in g.vertices.columns:
        return g.vertices.select("id", "out_degree")
    return g.vertices.select("id").join(out_degrees(g), "id", "left").select(
        "id", F.coalesce("out_degree", F.lit(0)).alias("out_degree")
    )


def vertex_stats(g: Graph) -> dict:
    """Driver-side scalars ``vertices`` (N), ``dangling`` (Z) and ``edges`` from one aggregate."""
    row = (
        with_out_degree(g)
        .agg(
            F.count(F.lit(1)).alias("vertices"),
            F.count_if(F.col("out_degree") == 0).alias("dangling"),
            F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edges"),
        )
        .collect()[0]
    )
    return {"vertices": int(row["vertices"]), "dangling": int(row["dangling"]), "edges": int(row["edges"])}


def contributions(g: Graph) -> DataFrame:
    """``(src, dst, share)``: the rank each edge carries in a first round from ranks ``1/N``."""
    n = vertex_stats(g)["vertices"]
    if n == 0:
        return g.edges.select("src", "dst", F.lit(0.0).alias("share")).limit(0)
    return g.edges.join(out_degrees(g).withColumnRenamed("id", "src"), "src").select(
        "src", "dst", (F.lit(1.0 / n) / F.col("out_degree")).alias("share")
    )


def dangling_mass(g: Graph) -> DataFrame:
    """One row: ``dangling`` (Z), ``mass`` = Z/N and ``per_vertex`` = mass/N, for ranks ``1/N``."""
    stats = vertex_stats(g)
    n, z = stats["vertices"], stats["dangling"]
    spark = g.vertices.sparkSession
    mass = z / n if n else 0.0
    per_vertex = mass / n if n else 0.0
    return spark.createDataFrame([(z, mass, per_vertex)], "dangling bigint, mass double, per_vertex double")
