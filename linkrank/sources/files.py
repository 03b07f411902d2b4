"""Text-folder readers and writers: plain line files and bucketed folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value)``: one row per line of every file under ``path`` (a file or a folder)."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write the single string column of ``df`` as text, one line per row.

    With ``files`` the rows are spread round-robin over exactly that many part files.
    """
    out = df.repartition(files) if files else df
    out.write.text(path)


def write_buckets(df: DataFrame, bucket: Column, value: str, path: str) -> None:
    """Write ``value`` as text into one folder ``bucket=k`` per non-empty bucket.

    No shuffle is needed: each task writes its own rows into the folders of their buckets, so
    a large bucket is spread over as many files as there are tasks instead of one.
    """
    df.select(bucket.alias("bucket"), F.col(value).cast("string").alias("value")).write.partitionBy(
        "bucket"
    ).text(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """``(bucket, value)`` read back from a folder written by :func:`write_buckets`."""
    return spark.read.text(path)


def from_values(spark: SparkSession, rows: list, schema: str, partitions: int | None = None) -> DataFrame:
    """Distribute a small local collection as a DataFrame, optionally over ``partitions`` partitions."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of text files, where ``line_no`` orders lines by file name and position.

    It is a struct of the file, the offset of the part of the file that a task reads, and the
    line's place in that part, so no line has to move to be numbered.
    """
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("nth"))
    return spark.read.text(path).select(place.alias("line_no"), F.col("value").alias("line"))


def write_routed(df: DataFrame, path: str, route: Column, parts: int, files: int = 1) -> None:
    """Write each row into folder ``partition=k``, where ``k`` is ``route`` modulo ``parts``, never negative.

    Every partition is written by ``files`` tasks of its own, which share its rows evenly.
    """
    routed = df.withColumn("partition", F.pmod(route, F.lit(parts)).cast("int"))
    task = F.col("partition") * files + F.pmod(F.xxhash64(*df.columns), F.lit(files)).cast("int")
    routed.repartitionById(parts * files, task).write.partitionBy("partition").parquet(path)
