"""Dense row numbers in a global order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task. Instead, rows
are range-partitioned on the order and sorted inside each partition; a monotonically
increasing id then holds (partition, local index). After a reliable checkpoint (so retried
tasks see the same ids), the per-partition row counts - one row per partition - give each
partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_index(
    df: DataFrame,
    order_by: list[Column],
    start: int = 0,
    name: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: consecutive integers from ``start`` following ``order_by``.

    Rows that tie get distinct, consecutive numbers in an arbitrary order. Ties are broken by
    each row's position in the input before range partitioning, so a value shared by a large
    share of all rows is split over several partitions instead of landing in one.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*order_by, F.col("_tie")]
    local = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .drop("_tie")
        .checkpoint(eager=True)
    )
    part = F.shiftright("_mid", _LOCAL_BITS)
    counts = local.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    mask = (1 << _LOCAL_BITS) - 1
    # At most one row per partition: a bounded table, safe to copy to every task.
    return (
        local.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask)) + F.lit(start))
        .drop("_mid", "_part", "_offset")
    )
