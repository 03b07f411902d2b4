"""A stored link graph that grows crawl by crawl, with page ids that last.

A folder holds the dictionary ``pages(id, page)`` and the links ``edges(src, dst)`` between ids,
each with one partition per crawl. A further crawl only adds partitions: known pages keep their
ids, new ones get the next ids in the order in which the crawl first names them, and no line of
an earlier crawl is read again. A stopped write leaves files that reads ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import storage
from linkrank.operators.graph import Graph
from linkrank.operators.numbering import dense_index

_PAGES = "id bigint, page string, crawl int"
_EDGES = "src bigint, dst bigint, crawl int"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(id, page, crawl)``: every page and the crawl that brought it."""
    return spark.read.schema(_PAGES).parquet(f"{path}/pages")


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """``(src, dst, crawl)``: every link of every crawl, repeats kept."""
    return spark.read.schema(_EDGES).parquet(f"{path}/edges")


def crawls(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the crawls that are completely stored."""
    done = [name for name in storage.list_dirs(spark, f"{path}/edges") if storage.is_committed(spark, f"{path}/edges/{name}")]
    return sorted(int(name.partition("=")[2]) for name in done)


def add_crawl(g: Graph, path: str) -> int:
    """Add a crawl to the graph stored at ``path``, or begin one, and return the crawl's number.

    ``g`` comes from in-link text: its vertices have ``first_line`` and ``first_pos``.
    """
    spark = g.vertices.sparkSession
    stored = crawls(spark, path)
    number = (stored or [0])[-1] + 1
    new = g.vertices.select("id", "first_line", "first_pos")
    start = 0
    if stored:
        known = read_pages(spark, path)
        new = new.join(known.select(F.col("page").alias("id")), "id", "left_anti")
        start = known.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]
    numbered = dense_index(new, [F.col("first_line"), F.col("first_pos")], start=start, name="number")
    numbered.select(F.col("number").alias("id"), F.col("id").alias("page")).write.parquet(f"{path}/pages/crawl={number}")
    ids = read_pages(spark, path)
    src, dst = (ids.select(F.col("page").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst"))
    edges = g.edges.select("src", "dst").join(src, "src").join(dst, "dst")
    edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).write.parquet(f"{path}/edges/crawl={number}")
    return number


def page_degrees(spark: SparkSession, path: str) -> DataFrame:
    """``(id, page, crawl, in_degree, out_degree)`` over the links of all crawls."""
    edges = read_edges(spark, path)
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    counts = ends.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("in_degree", "out_degree")]
    return read_pages(spark, path).join(counts, "id", "left").select("id", "page", "crawl", *filled)
