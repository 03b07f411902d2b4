"""A stored cell table that is read by key range, cleaned up in place and searched by value.

Each family has a folder, and its versions are sorted by row key into files of their own key
ranges. A small table lists the ranges, so a read of some keys opens only the files that may have
them. Every change writes a complete new state of a family beside the old one; readers take the
last finished state, so a stopped change leaves the family as it was. Earlier states stay on disk
for those who still read them, until the table's owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import cells as C
from linkrank.operators import storage

_SCHEMA = "row_key string, qualifier string, ts bigint, value string"


def _states(spark: SparkSession, table: str) -> dict[str, list[tuple[int, str]]]:
    """The finished states of every family, oldest first."""
    found = {}
    for folder in storage.list_dirs(spark, table):
        done = []
        for name in storage.list_dirs(spark, f"{table}/{folder}"):
            if name.startswith("state=") and storage.is_committed(spark, f"{table}/{folder}/{name}/ranges"):
                done.append((int(name.split(".")[0].partition("=")[2]), f"{table}/{folder}/{name}"))
        if done:
            found[bytes.fromhex(folder.partition("=")[2]).decode()] = sorted(done)
    return found


def read_cells(spark: SparkSession, table: str, families: list[str] | None = None) -> DataFrame:
    """All versions of the table, or those of some families only."""
    rows = spark.createDataFrame([], "row_key string, family string, qualifier string, ts bigint, value string")
    for family, states in _states(spark, table).items():
        if families is None or family in families:
            rows = rows.union(spark.read.schema(_SCHEMA).parquet(f"{states[-1][1]}/rows").select("row_key", F.lit(family), "qualifier", "ts", "value"))
    return rows


def read_range(spark: SparkSession, table: str, start: str, stop: str) -> DataFrame:
    """All versions of the row keys in ``[start, stop)``, from the files that may have them."""
    rows = read_cells(spark, table, [])
    for family, states in _states(spark, table).items():
        ranges = spark.read.parquet(f"{states[-1][1]}/ranges").where((F.col("last") >= start) & (F.col("first") < stop))
        if files := [r["file"] for r in ranges.select("file").collect()]:  # names only
            rows = rows.union(spark.read.schema(_SCHEMA).parquet(*files).select("row_key", F.lit(family), "qualifier", "ts", "value"))
    return rows.where((F.col("row_key") >= start) & (F.col("row_key") < stop))


def replace_family(spark: SparkSession, table: str, family: str, versions: DataFrame, files: int | None = None) -> None:
    """Make ``versions`` the new state of a family, clustered by row key.

    Other families stay as they are. A row key with very many versions is spread over files by
    the versions' qualifiers and times.
    """
    states = _states(spark, table).get(family, [])
    number = states[-1][0] + 1 if states else 0
    order = ["row_key", "qualifier", "ts"]
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = storage.new_attempt(f"{table}/family={family.encode().hex()}/state={number:06d}")
    rows = versions.select("row_key", "qualifier", "ts", "value").repartitionByRange(files, *order).sortWithinPartitions(*order)
    rows.write.parquet(f"{path}/rows")
    keys = spark.read.schema(_SCHEMA).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file"))
    keys.agg(F.min("row_key").alias("first"), F.max("row_key").alias("last")).coalesce(1).write.parquet(f"{path}/ranges")


def add_versions(spark: SparkSession, table: str, versions: DataFrame, files: int | None = None) -> None:
    """Add the versions that the table lacks, family by family."""
    for family in sorted(r[0] for r in versions.select("family").distinct().collect()):  # a table has few
        rows = versions.where(F.col("family") == family)
        stored = read_cells(spark, table, [family])
        replace_family(spark, table, family, stored.union(rows.select(*C.VERSION_COLUMNS)).distinct(), files)


def clean_up(spark: SparkSession, table: str, now: int, ttl: int, n: int) -> DataFrame:
    """Drop expired versions and all but the ``n`` newest others of each cell, and report per column.

    ``(family, qualifier, versions, expired, surplus, kept)``; a version is expired when it is
    older than ``now - ttl``. A second run removes nothing.
    """
    columns = ["family", "qualifier"]
    before = read_cells(spark, table)
    counts = before.groupBy(columns).agg(
        F.count("*").alias("versions"), F.count_if(F.col("ts") < now - ttl).alias("expired")
    ).checkpoint()  # before the states change
    for family in _states(spark, table):
        replace_family(spark, table, family, C.retain_versions(C.expire(read_cells(spark, table, [family]), now, ttl), n))
    kept = read_cells(spark, table).groupBy(columns).agg(F.count("*").alias("kept"))
    return counts.join(kept, columns, "left").select(
        *columns, "versions", "expired", (F.col("versions") - F.col("expired") - F.coalesce("kept", F.lit(0))).alias("surplus"),
        F.coalesce("kept", F.lit(0)).alias("kept"),
    )


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """``(value, row_key)``: the newest value of a column for every row key that has one."""
    done = [name for name in storage.list_dirs(spark, index) if storage.is_committed(spark, f"{index}/{name}")]
    return spark.read.schema("value string, row_key string").parquet(f"{index}/{max(done)}")


def write_index(holders: DataFrame, index: str) -> None:
    """Store ``(value, row_key)`` as the index's next state, clustered by value."""
    number = len(storage.list_dirs(holders.sparkSession, index))
    holders.select("value", "row_key").repartitionByRange("value", "row_key").sortWithinPartitions("value").write.parquet(f"{index}/state={number:06d}")


def holders(versions: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(value, row_key)`` from the newest version of one column; null values are left out."""
    column = versions.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return C.newest(column).where("value is not null").select("value", "row_key")


def update_index(spark: SparkSession, table: str, index: str, delivered: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Bring the index up to date after ``delivered`` versions were added to the table.

    Only row keys in the delivery are looked at. Returns ``(value, row_keys, added, removed)`` of
    every value whose row keys changed, as sorted lists.
    """
    keys = delivered.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key").distinct()
    old = read_index(spark, index)
    now = holders(read_cells(spark, table, [family]).join(keys, "row_key", "left_semi"), family, qualifier)
    then = old.join(keys, "row_key", "left_semi").select("value", "row_key")
    changes = now.exceptAll(then).withColumn("side", F.lit("added")).union(then.exceptAll(now).withColumn("side", F.lit("removed"))).checkpoint()
    unchanged = old.join(keys, "row_key", "left_anti").select("value", "row_key")
    write_index(unchanged.union(now), index)
    current = read_index(spark, index).join(changes.select("value").distinct(), "value", "left_semi").withColumn("side", F.lit("now"))
    keys_of = lambda side, name: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("row_key")))).alias(name)
    return current.union(changes).groupBy("value").agg(keys_of("now", "row_keys"), keys_of("added", "added"), keys_of("removed", "removed"))


def find_rows(spark: SparkSession, table: str, found: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """The newest values of some row keys: those of ``found(value, row_key)``, from an index."""
    versions = read_cells(spark, table, [family]).join(found.select("row_key"), "row_key", "left_semi")
    return found.join(C.scan_rows(versions, family, qualifiers), "row_key")
