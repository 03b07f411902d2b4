"""Jobs over a student table kept as versioned cells, loaded from raw put commands.

``cell_puts`` rows are ``(row_key, column_name, ts, value)`` with ``column_name`` written as
``family:qualifier``. Valid puts become versions in a Parquet cell table partitioned by
family; malformed ones are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import cells as C
from linkrank.operators import storage, stored_cells
from linkrank.session import fresh_dir
from linkrank.sources.tables import read_table

# Millisecond timestamps used by the retention jobs: 2025-07-01 00:00 UTC and 30 days.
EXPIRY_NOW = 1751328000000
EXPIRY_TTL = 2592000000
STUDENT_INFO = ["name", "gender", "age", "class", "email"]
CELL_SCHEMA = "row_key string, ts bigint, value string, qualifier string, family string"


def puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_puts")


def versions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The versions of the clustered cell table at ``table``, or else of all puts of the folder."""
    return stored_cells.read_cells(spark, table) if table else C.split_puts(puts(spark, folder))[0]


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """The versions of the cell table stored at ``table``."""
    return spark.read.schema(CELL_SCHEMA).parquet(table).select(*C.VERSION_COLUMNS)


def store_versions(spark: SparkSession, versions: DataFrame, table: str) -> DataFrame:
    """Append the versions that the cell table at ``table`` lacks, and return the table.

    The table is partitioned by family, so a read of one family prunes the others.
    """
    if storage.exists(spark, table):
        versions = C.not_stored(versions, read_cells(spark, table))
    versions.write.mode("append").partitionBy("family").parquet(table)
    return read_cells(spark, table)


def load_cells(spark: SparkSession, folder: str, table: str, quarantine: str) -> DataFrame:
    """Store the valid versions of all puts at ``table`` and the bad puts at ``quarantine``."""
    good, bad = C.split_puts(puts(spark, folder))
    bad.write.mode("append").parquet(quarantine)
    return store_versions(spark, good, table)


def put_cells(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the puts into a cell table and return its versions read back."""
    out = out or fresh_dir(spark, "cells")
    return load_cells(spark, folder, f"{out}/table", f"{out}/quarantine")


def cell_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(row_key, column_name, ts, value, reason)`` of every malformed put."""
    return C.split_puts(puts(spark, folder))[1]


def latest_cells(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The newest version of every cell."""
    return C.newest(versions(spark, folder, table))


def scan_rows(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """One row per student key: the newest ``info`` name, gender, age, class and email."""
    return C.scan_rows(versions(spark, folder, table), "info", STUDENT_INFO)


def scan_range(spark: SparkSession, folder: str, start: str = "1", stop: str = "2", table: str | None = None) -> DataFrame:
    """The newest cells of the row keys in ``[start, stop)``; a stored ``table`` opens only files with such keys."""
    if table:
        return C.newest(stored_cells.read_range(spark, table, start, stop))
    return C.scan_range(versions(spark, folder), start, stop)


def retain_versions(spark: SparkSession, folder: str, n: int = 2, out: str | None = None) -> DataFrame:
    """Rewrite the cell table keeping the ``n`` newest versions of every cell."""
    out = out or fresh_dir(spark, "retained_cells")
    C.retain_versions(versions(spark, folder), n).write.partitionBy("family").parquet(out)
    return spark.read.schema(CELL_SCHEMA).parquet(out).select(*C.VERSION_COLUMNS)


def expire_cells(
    spark: SparkSession, folder: str, now: int = EXPIRY_NOW, ttl: int = EXPIRY_TTL, out: str | None = None
) -> DataFrame:
    """Rewrite the cell table without the versions older than ``now - ttl``."""
    out = out or fresh_dir(spark, "unexpired_cells")
    C.expire(versions(spark, folder), now, ttl).write.partitionBy("family").parquet(out)
    return spark.read.schema(CELL_SCHEMA).parquet(out).select(*C.VERSION_COLUMNS)


def index_by_value(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return the index from a student's newest name to the row keys holding it."""
    out = out or fresh_dir(spark, "name_index")
    C.index_by_value(versions(spark, folder), "info", "name").write.parquet(out)
    return spark.read.parquet(out)


def student_cells_load_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the puts into a cell table, then scan the newest name, gender and age per key."""
    out = out or fresh_dir(spark, "student_cells")
    table = load_cells(spark, folder, f"{out}/table", f"{out}/quarantine")
    return C.scan_rows(table, "info", ["name", "gender", "age"])


def stored_cells_as_of(
    spark: SparkSession, folder: str, as_of: int = 1743465600000, out: str | None = None
) -> DataFrame:
    """Every cell as it stood at ``as_of`` (default: 2025-04-01 UTC), read from a stored table.

    The puts are delivered twice; the second delivery adds no version.
    """
    out = out or fresh_dir(spark, "cells_as_of")
    for _ in range(2):
        load_cells(spark, folder, f"{out}/table", f"{out}/quarantine")
    return C.as_of(read_cells(spark, f"{out}/table"), as_of)


def wide_table_cell_load(spark: SparkSession, folder: str, ts: int = 1735689600000, out: str | None = None) -> DataFrame:
    """Store the customer table as cells and scan them back: ``(row_key, cells, name, ...)``."""
    out = out or fresh_dir(spark, "customer_cells")
    customers = read_table(spark, folder, "customer")
    table = store_versions(spark, C.wide_to_versions(customers, "c_custkey", "info", ts, prefix="c_"), f"{out}/table")
    types = {"name": "string", "nationkey": "int", "acctbal": "double", "mktsegment": "string"}
    counts = table.groupBy("row_key").agg(F.countDistinct("family", "qualifier").cast("int").alias("cells"))
    typed = [F.col(c).cast(kind).alias(c) for c, kind in types.items()]
    return counts.join(C.scan_rows(table, "info", list(types)), "row_key").select("row_key", "cells", *typed)


def student_age_distribution(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(age, students)`` by each student's newest ``info:age``; anything but an age counts as null."""
    out = out or fresh_dir(spark, "student_cells")
    table = load_cells(spark, folder, f"{out}/table", f"{out}/quarantine")
    ages = C.newest(table.where("family = 'info' and qualifier = 'age'"))
    text = F.btrim("value", F.lit(" \t\r"))
    age = F.when(text.rlike(r"\A[0-9]{1,3}\z"), text.cast("int"))
    return ages.groupBy(age.alias("age")).agg(F.count("*").alias("students"))


def cell_table_cleanup(
    spark: SparkSession, folder: str, now: int = EXPIRY_NOW, ttl: int = 7776000000, n: int = 2, out: str | None = None
) -> DataFrame:
    """``(family, qualifier, versions, expired, surplus, kept)``: clean up the stored cell table in place.

    Versions older than ``now - ttl`` (default: 90 days) go, and of the others all but the ``n``
    newest of each cell.
    """
    table = f"{out or fresh_dir(spark, 'cleaned_cells')}/table"
    stored_cells.add_versions(spark, table, versions(spark, folder))
    return stored_cells.clean_up(spark, table, now, ttl, n)


def student_namesakes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(name, row_key, gender, age, class, email, namesakes)`` of students who share a name.

    The name index says which row keys to read from the stored table.
    """
    out = out or fresh_dir(spark, "namesakes")
    stored_cells.add_versions(spark, f"{out}/table", versions(spark, folder))
    stored_cells.write_index(stored_cells.holders(stored_cells.read_cells(spark, f"{out}/table", ["info"]), "info", "name"), f"{out}/names")
    names = stored_cells.read_index(spark, f"{out}/names")
    shared = names.groupBy("value").agg((F.count("*") - 1).alias("namesakes")).where("namesakes > 0")
    found = stored_cells.find_rows(spark, f"{out}/table", names.join(shared, "value"), "info", STUDENT_INFO[1:])
    return found.select(F.col("value").alias("name"), "row_key", *STUDENT_INFO[1:], "namesakes")


def student_index_upkeep(first: DataFrame, second: DataFrame, out: str | None = None) -> DataFrame:
    """``(name, row_keys, added, removed)`` of the names whose students a second delivery of puts changed.

    Table and name index are stored after the first delivery and updated with the second.
    """
    spark = first.sparkSession
    out = out or fresh_dir(spark, "index_upkeep")
    table, index = f"{out}/table", f"{out}/names"
    stored_cells.add_versions(spark, table, C.split_puts(first)[0])
    stored_cells.write_index(stored_cells.holders(stored_cells.read_cells(spark, table, ["info"]), "info", "name"), index)
    delivered = C.split_puts(second)[0]
    stored_cells.add_versions(spark, table, delivered)
    return stored_cells.update_index(spark, table, index, delivered, "info", "name").withColumnRenamed("value", "name")
