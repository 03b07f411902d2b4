"""Small helpers over the Hadoop file system of the session (works for HDFS, S3 and local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def new_attempt(path: str) -> str:
    """A folder of its own for one attempt to write what belongs at ``path``.

    A write that was stopped leaves its folder behind, unfinished and ignored; a later attempt
    neither trips over it nor deletes it.
    """
    return f"{path}.{uuid.uuid4().hex[:12]}"


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The folder of a finished attempt to write ``path``, or None."""
    parent, _, name = path.rpartition("/")
    for found in sorted(list_dirs(spark, parent)):
        if found.startswith(f"{name}.") and is_committed(spark, f"{parent}/{found}"):
            return f"{parent}/{found}"
    return None


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def count_files(spark: SparkSession, path: str, prefix: str = "part-") -> int:
    """Number of data files directly inside ``path``."""
    fs, p = _fs(spark, path)
    return sum(1 for s in fs.listStatus(p) if s.isFile() and s.getPath().getName().startswith(prefix))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_name(path: str) -> str:
    """The catalog name of a bucketed table at ``path``; Spark keeps bucketing information there."""
    return "linkrank_ranks_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of every query as soon as it ends.

    Otherwise they stay until the driver next collects garbage, and those of many rounds add up.
    For queries that each write their result once.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
