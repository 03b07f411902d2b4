"""Shared storage for checkpoints, snapshots and job outputs.

Iterative jobs cut their lineage by writing to reliable storage. On a cluster that storage is
the folder named by ``spark.checkpoint.dir``; it must be visible to every executor, so this
module never falls back to a machine-local folder unless the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one up in local mode only."""
    configured = spark.conf.get(_CONF, None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique sub-folder; its parent is the folder the user chose.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="linkrank-")
    spark.conf.set(_CONF, local)
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
