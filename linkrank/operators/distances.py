"""Distances from one vertex over directed edges, by breadth-first search in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from linkrank.operators import storage
from linkrank.session import fresh_dir


def store_edges(edges: DataFrame, path: str) -> DataFrame:
    """The distinct edges between different vertices, stored at ``path`` as a table bucketed by source."""
    spark = edges.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), storage.table_name(path)
    apart = edges.select("src", "dst").where("src <> dst").distinct().repartition(buckets, "src")
    apart.write.bucketBy(buckets, "src").option("path", path).saveAsTable(name)
    return spark.table(name)


def follow(edges: DataFrame, last: DataFrame) -> DataFrame:
    """``(id)`` of the vertices one edge away from those of ``last``, which move to the stored edges."""
    along = edges.join(last.hint("shuffle_hash"), F.col("src") == F.col("id"), "left_semi")
    return along.select(F.col("dst").alias("id")).distinct()


def steps_from(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, steps)`` of every vertex that edges ``(src, dst)`` lead to from the vertices ``(id)`` of ``start``.

    Each round follows the edges of the vertices found last and writes those not seen before, so a
    lost executor costs part of one round. The edges are shuffled once, before the first round. There are as many rounds as the farthest vertex has steps.
    """
    spark = edges.sparkSession
    out = fresh_dir(spark, "steps")
    edges = store_edges(edges, f"{out}/edges")
    start.select("id").distinct().write.parquet(f"{out}/seen/steps=0")
    schema, steps = start.select("id").schema.add("steps", IntegerType()), 0
    while True:
        seen = spark.read.schema(schema).parquet(f"{out}/seen")
        last = seen.where(F.col("steps") == steps)
        if last.isEmpty():
            spark.sql(f"DROP TABLE IF EXISTS {storage.table_name(f'{out}/edges')}")
            storage.remove(spark, f"{out}/edges")
            return seen
        steps += 1
        follow(edges, last).join(seen, "id", "left_anti").write.parquet(f"{out}/seen/steps={steps}")
