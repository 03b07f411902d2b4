"""A versioned cell table on Parquet: puts, newest-version reads, scans, retention and indexes.

A cell is ``(row_key, family, qualifier)``; every put appends a version ``(ts, value)``. The
newest version of a cell has the largest ``ts`` and, on equal ``ts``, the largest value in
code-point order with null lowest. That is exactly the order of ``struct(ts, value)``, so the
newest version is a plain ``max`` aggregate, which Spark combines map-side: a row key that
receives a large share of all puts never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
VERSION_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def invalid_reason(column_name: Column) -> Column:
    """Why ``family:qualifier`` text is malformed, or null when it is valid.

    The first that applies of: ``no_colon``, ``extra_colon``, ``empty_family``, ``empty_qualifier``.
    """
    colons = F.length(column_name) - F.length(F.replace(column_name, F.lit(":"), F.lit("")))
    return (
        F.when(colons == 0, F.lit("no_colon"))
        .when(colons > 1, F.lit("extra_colon"))
        .when(F.startswith(column_name, F.lit(":")), F.lit("empty_family"))
        .when(F.endswith(column_name, F.lit(":")), F.lit("empty_qualifier"))
    )


def split_puts(puts: DataFrame, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(versions, quarantine)`` of raw puts ``(row_key, column_name, ts, value)``.

    ``versions`` are the distinct valid ``(row_key, family, qualifier, ts, value)``; exact
    repeated puts are one version, unless ``distinct`` is off. ``quarantine`` keeps every invalid put with its ``reason``.
    """
    tagged = puts.withColumn("reason", invalid_reason(F.col("column_name")))
    bad = tagged.where(F.col("reason").isNotNull()).select("row_key", "column_name", "ts", "value", "reason")
    good = tagged.where(F.col("reason").isNull()).select(
        "row_key",
        F.substring_index("column_name", ":", 1).alias("family"),
        F.substring_index("column_name", ":", -1).alias("qualifier"),
        "ts",
        "value",
    )
    return good.distinct() if distinct else good, bad


def not_stored(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """The versions that a cell table does not hold yet; a repeated delivery adds none."""
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in VERSION_COLUMNS]
    return versions.alias("n").join(stored.alias("o"), same, "left_anti")


def as_of(versions: DataFrame, ts: int) -> DataFrame:
    """Every cell as it stood at ``ts``: its newest version up to then and how many there were."""
    seen = versions.where(F.col("ts") <= ts).groupBy(*CELL).agg(
        F.max(F.struct("ts", "value")).alias("v"), F.count("*").alias("versions")
    )
    return seen.select(*CELL, "v.ts", "v.value", "versions")


def wide_to_versions(rows: DataFrame, key: str, family: str, ts: int, prefix: str = "") -> DataFrame:
    """One version at ``ts`` for every column that is not null; ``key`` gives the row key.

    ``prefix`` is cut off the column names. Values become text that casts back to the same value.
    """
    cells = F.array(*(
        F.struct(F.lit(c.removeprefix(prefix)).alias("qualifier"), F.col(c).cast("string").alias("value"))
        for c in rows.columns if c != key
    ))
    return (
        rows.select(F.col(key).cast("string").alias("row_key"), F.explode(cells).alias("c"))
        .select("row_key", F.lit(family).alias("family"), "c.qualifier", F.lit(ts).cast("bigint").alias("ts"), "c.value")
        .where(F.col("value").isNotNull())
    )


def newest(versions: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, ts, value)`` of the newest version of every cell."""
    latest = versions.groupBy(*CELL).agg(F.max(F.struct("ts", "value")).alias("v"))
    return latest.select(*CELL, F.col("v.ts").alias("ts"), F.col("v.value").alias("value"))


def scan_range(versions: DataFrame, start: str, stop: str) -> DataFrame:
    """Newest cells of the row keys in ``[start, stop)`` in code-point order.

    The key filter sits below the aggregate, so Spark pushes it into the Parquet scan.
    """
    in_range = versions.where((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop)))
    return newest(in_range)


def scan_rows(versions: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One wide row per row key having any version: the newest value of each ``family:q``.

    A single aggregate per row key: for each column, the ``max`` of ``struct(ts, value)`` over
    that column's versions; a column without versions is null.
    """
    picks = [
        F.max(
            F.when((F.col("family") == family) & (F.col("qualifier") == q), F.struct("ts", "value"))
        ).getField("value").alias(q)
        for q in qualifiers
    ]
    return versions.groupBy("row_key").agg(*picks)


def retain_versions(versions: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest versions of every cell.

    ``row_number() <= n`` over a cell window lets Spark insert a partial group limit before
    the shuffle, so each task forwards at most ``n`` versions per cell.
    """
    w = Window.partitionBy(*CELL).orderBy(F.desc("ts"), F.desc_nulls_last("value"))
    return versions.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def expire(versions: DataFrame, now: int, ttl: int) -> DataFrame:
    """The versions with ``ts >= now - ttl``."""
    return versions.where(F.col("ts") >= F.lit(now - ttl))


def index_by_value(versions: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(value, row_keys)``: the sorted distinct row keys whose newest ``family:qualifier`` is ``value``."""
    col = versions.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    latest = newest(col).where(F.col("value").isNotNull())
    return latest.groupBy("value").agg(F.sort_array(F.collect_set("row_key")).alias("row_keys"))
