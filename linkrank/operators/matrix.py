"""Small square link matrices stored one row per matrix row: checks, edges and PageRank.

A matrix ``matrix_id`` has rows ``(row_id, cells)``; cell ``j`` of row ``i`` is 1 when page
``i`` links to page ``j``. Exact repeats of a row are no fault. Matrices are checked with two
aggregates (per row, then per matrix), so no matrix is ever gathered for validation.

Ranking runs every valid matrix in one grouped pandas task per matrix (``applyInPandas``):
each matrix is an independent problem of ``n`` vertices and at most ``n * n`` edges, and a
power iteration on it is a few vector operations per round. A task receives the links of one
matrix, not its cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.operators.pagerank import teleport

REASONS = ["missing_row", "conflicting_rows", "null_row", "wrong_length", "bad_cell"]
RANK_SCHEMA = "matrix_id bigint, vertex bigint, rank double"


def distinct_rows(rows: DataFrame) -> DataFrame:
    return rows.select("matrix_id", "row_id", "cells").distinct()


def matrix_reasons(rows: DataFrame) -> DataFrame:
    """``(matrix_id, n, reasons)``: every matrix with the list of faults that apply (maybe empty).

    ``n`` is the number of distinct row ids. Faults: ``missing_row`` (row ids are not exactly
    0..n-1), ``conflicting_rows`` (a row id with two different cell lists), ``null_row`` (a
    null cell list), ``wrong_length`` (a list whose length is not n) and ``bad_cell`` (a cell
    that is null or not 0 or 1).
    """
    bad_cell = F.exists("cells", lambda x: x.isNull() | ~x.isin(0, 1))
    per_row = distinct_rows(rows).groupBy("matrix_id", "row_id").agg(
        F.count(F.lit(1)).alias("lists"),
        F.max(F.col("cells").isNull()).alias("null_row"),
        F.min(F.size("cells")).alias("min_len"),
        F.max(F.size("cells")).alias("max_len"),
        F.max(F.coalesce(bad_cell, F.lit(False))).alias("bad_cell"),
    )
    # size() of a null list is -1; only non-null lists are measured.
    per_row = per_row.withColumn("min_len", F.when(F.col("min_len") >= 0, F.col("min_len"))).withColumn(
        "max_len", F.when(F.col("max_len") >= 0, F.col("max_len"))
    )
    m = per_row.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("row_id").alias("lo"),
        F.max("row_id").alias("hi"),
        F.max("lists").alias("lists"),
        F.max("null_row").alias("null_row"),
        F.min("min_len").alias("min_len"),
        F.max("max_len").alias("max_len"),
        F.max("bad_cell").alias("bad_cell"),
    )
    checks = [
        ("missing_row", (F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)),
        ("conflicting_rows", F.col("lists") > 1),
        ("null_row", F.col("null_row")),
        ("wrong_length", (F.col("min_len") != F.col("n")) | (F.col("max_len") != F.col("n"))),
        ("bad_cell", F.col("bad_cell")),
    ]
    flags = [F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]
    return m.select("matrix_id", "n", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("reasons"))


def matrix_faults(rows: DataFrame) -> DataFrame:
    """``(matrix_id, reason)``: one row per invalid matrix and fault."""
    return matrix_reasons(rows).select("matrix_id", F.explode("reasons").alias("reason"))


def valid_rows(rows: DataFrame) -> DataFrame:
    """``(matrix_id, n, row_id, cells)``: the distinct rows of every valid matrix."""
    ok = matrix_reasons(rows).where(F.size("reasons") == 0).select("matrix_id", "n")
    return distinct_rows(rows).join(ok, "matrix_id")


def matrix_edges(rows: DataFrame) -> DataFrame:
    """``(matrix_id, src, dst)``: one edge per cell equal to 1 of every valid matrix."""
    cells = valid_rows(rows).select("matrix_id", "row_id", F.posexplode("cells").alias("dst", "cell"))
    return cells.where(F.col("cell") == 1).select(
        "matrix_id", F.col("row_id").alias("src"), F.col("dst").cast("bigint").alias("dst")
    )


def power_iteration_fn(damping: float, tol: float, max_rounds: int):
    """A self-contained function ranking one 0/1 matrix until the L1 change is below ``tol``.

    It refers to nothing of this package, so executors can run it without importing it.
    """
    jump_share = teleport(damping)

    def power_iteration(src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
        import numpy as np

        out = np.bincount(src, minlength=n).astype(float)
        dangling = out == 0
        r = np.full(n, 1.0 / n)
        jump = jump_share / n
        for _ in range(max_rounds):
            share = np.divide(r, out, out=np.zeros(n), where=~dangling)
            s = np.bincount(dst, weights=share[src], minlength=n)
            new = damping * (s + r[dangling].sum() / n) + jump
            change = np.abs(new - r).sum()
            r = new
            if change < tol:
                break
        return r

    return power_iteration


def pagerank_matrices(rows: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 1000) -> DataFrame:
    """``(matrix_id, vertex, rank)`` for every valid matrix, each ranked to convergence."""
    solve = power_iteration_fn(damping, tol, max_rounds)

    def rank_one(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        n = len(pdf)
        src = np.repeat(pdf["row_id"].to_numpy(), [len(t) for t in pdf["targets"]])
        ranks = solve(src, np.concatenate(pdf["targets"].to_numpy()).astype(np.int64), n)
        return pd.DataFrame({"matrix_id": pdf["matrix_id"].iloc[0], "vertex": np.arange(n), "rank": ranks})

    linked = F.filter(F.transform("cells", lambda x, i: F.when(x == 1, i)), lambda i: i.isNotNull())
    links = valid_rows(rows).select("matrix_id", "row_id", linked.alias("targets"))
    return links.groupBy("matrix_id").applyInPandas(rank_one, RANK_SCHEMA)


def graph_from_matrix(rows: DataFrame) -> Graph:
    """The graph of one square 0/1 matrix ``(row_id, cells)``: every row is a vertex, every 1 an edge.

    Vertex ids are the row ids as strings, so the graph can be ranked like any other.
    """
    keyed = rows.select(F.lit(0).cast("bigint").alias("matrix_id"), "row_id", "cells")
    faults = [r["reason"] for r in matrix_faults(keyed).collect()]
    if faults:
        raise ValueError(f"not a square 0/1 matrix: {', '.join(faults)}")
    vertices = distinct_rows(keyed).select(F.col("row_id").cast("string").alias("id"))
    edges = matrix_edges(keyed).select(F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst"))
    return Graph(vertices, edges)
