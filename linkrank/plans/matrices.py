"""Jobs over small link matrices: validation with quarantine, edges and per-matrix PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.text import percent, percent_label
from linkrank.operators import matrix as M
from linkrank.session import fresh_dir
from linkrank.sources.tables import read_table


def adjacency_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adjacency_rows")


def quarantine(rows: DataFrame, path: str) -> None:
    """Write ``(matrix_id, reason)`` of every invalid matrix to ``path``."""
    M.matrix_faults(rows).write.parquet(path)


def matrix_check(spark: SparkSession, folder: str) -> DataFrame:
    """``(matrix_id, reason)``: why each invalid matrix is not a square 0/1 matrix."""
    return M.matrix_faults(adjacency_rows(spark, folder))


def matrix_edges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(matrix_id, src, dst)`` of valid matrices; invalid ones are written to a quarantine."""
    rows = adjacency_rows(spark, folder)
    quarantine(rows, out or fresh_dir(spark, "matrix_quarantine"))
    return M.matrix_edges(rows)


def pagerank_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``(matrix_id, vertex, rank)``: every valid matrix ranked until the L1 change < 1e-12."""
    return M.pagerank_matrices(adjacency_rows(spark, folder))


def pagerank_matrix_percentages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(matrix_id, vertex, rank, percent, label)``; invalid matrices are quarantined."""
    rows = adjacency_rows(spark, folder)
    quarantine(rows, out or fresh_dir(spark, "matrix_quarantine"))
    ranks = M.pagerank_matrices(rows)
    pct = percent("rank")
    return ranks.select("matrix_id", "vertex", "rank", pct.alias("percent"), percent_label(pct).alias("label"))
