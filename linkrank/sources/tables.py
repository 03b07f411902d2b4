"""Read the input tables of a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TASK_ROWS = 250_000

# The input tables a folder may hold, with their schemas; reading with a fixed schema skips
# footer-based inference and keeps every job's input types stable.
SCHEMAS = {
    "inlink_lines": "line_no bigint, line string",
    "prior_ranks": "page string, score double, crawl_day date",
    "adjacency_rows": "matrix_id bigint, row_id bigint, cells array<int>",
    "text_lines": "path string, line_no bigint, line string",
    "number_lines": "path string, line_no bigint, line string",
    "book_days": "title string, sale_day date, copies bigint, shelf_id bigint",
    "stock_counts": "title string, counted_on date, on_hand bigint",
    "shelf_names": "shelf_id bigint, shelf_name string",
    "cell_puts": "row_key string, column_name string, ts bigint, value string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` (``{folder}/{name}.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every task slot when its files yield fewer splits than there are slots.

    Parsing text is CPU-bound; a small input stored in few row groups would otherwise be parsed
    by a few tasks. Large inputs already have many splits and are left untouched (no shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def in_small_tasks(df: DataFrame) -> DataFrame:
    """Deal the rows of a large ``df`` out to so many tasks that none gets much more than a quarter of a million.

    A task that combines equal keys before a shuffle holds each of its keys in memory. Without
    this, it would hold those of a whole file split, which grows with the input.
    """
    tasks = -(-df.count() // _TASK_ROWS)
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(tasks, *df.columns)
    return df
