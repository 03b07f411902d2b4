"""Build small in-memory inputs for the tests."""

from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, from_edges
from linkrank.sources.inlinks import read_inlinks

# The edge-case graph: a repeated edge (A to B), a self-loop (C), dangling D and G, source-only E,
# F which the drop rule removes in round 2, and the isolated vertex G.
EDGE_CASES = ["A C F", "B A A", "C A B C", "D B", "F E", "G"]


def inlink_frame(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")


def inlink_graph(spark, lines) -> Graph:
    return read_inlinks(inlink_frame(spark, lines))


def edge_graph(spark, pairs) -> Graph:
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "src string, dst string")
    return from_edges(edges)


def as_dict(df, key="id", value="rank"):
    return {r[key]: r[value] for r in df.select(key, value).collect()}


def edges_of(g):
    return sorted((r["src"], r["dst"]) for r in g.edges.select("src", "dst").collect())


def col_list(df, c):
    return [r[c] for r in df.orderBy(F.col(c)).collect()]
