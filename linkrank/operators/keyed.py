"""Filters, projections, keyed joins, aggregations, sorts and top-k over DataFrames.

These are the collection operations of classic pair-RDD programs (``filter``, ``map``,
``reduceByKey``, ``groupByKey``, ``join``, ``sortBy``, ``take``) expressed as declarative
DataFrame plans, so Catalyst can push filters into scans, prune columns and combine
aggregates map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from linkrank.operators.numbering import dense_index


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- projections and filters -------------------------------------------------------------


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` literally (case-sensitive)."""
    return df.where(F.col(col).contains(text))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix``; an empty string never matches a non-empty prefix."""
    return df.where(F.col(col).startswith(prefix))


def project(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row out per row in: ``project(df, doubled=F.col('x') * 2)``."""
    return df.select(*[_col(e).alias(name) for name, e in exprs.items()])


def keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Every key, repeats and nulls kept."""
    return df.select(key)


def values(df: DataFrame, value: str = "value") -> DataFrame:
    """Every value, repeats and nulls kept."""
    return df.select(value)


# --- joins ---------------------------------------------------------------------------------


def join_by_key(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner equi-join; repeated keys multiply and null keys never match.

    Spark picks the strategy at run time (AQE): a broadcast when one side is measured small,
    otherwise a shuffle join whose skewed partitions are split.
    """
    return left.join(right, key, "inner")


def broadcast_lookup(df: DataFrame, small: DataFrame, key: str, max_rows: int = 1_000_000) -> DataFrame:
    """Left join to a lookup table that is copied to every task.

    The lookup is broadcast only after its row count is checked against ``max_rows``; a larger
    table is joined with an ordinary shuffle join, so the result is the same either way.
    """
    n = small.limit(max_rows + 1).count()
    right = F.broadcast(small) if n <= max_rows else small
    return df.join(right, key, "left")


def join_counted(df: DataFrame, per_key: DataFrame, key: str, total: int, count: str = "n") -> DataFrame:
    """Inner join with a table of one row per key that counts the key's rows in ``df``.

    No task gets a hot key's rows: keys that hold more than one shuffle partition's share of the
    ``total`` rows, fewer than there are partitions, are copied to every task, and their rows are
    dealt out by their other columns. ``count`` names the column with the counts; ``df`` has no null keys.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.col(count) > total / parts
    found = F.struct(*[c for c in per_key.columns if c != key])
    dealt = df.join(F.broadcast(per_key.where(hot).select(key, found.alias("_hot"))), key, "left")
    dealt = dealt.withColumn("_deal", F.when(F.col("_hot").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(*df.columns)))
    rest = per_key.where(~hot).select(key, found.alias("_rest"), F.xxhash64(key).alias("_deal"))
    joined = dealt.join(rest, [key, "_deal"], "left").withColumn("_found", F.coalesce("_hot", "_rest"))
    return joined.where("_found is not null").select(*df.columns, "_found.*")


# --- aggregations --------------------------------------------------------------------------


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``count``."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_matching(df: DataFrame, col: str, needles: dict[str, str]) -> DataFrame:
    """One row with, per output name, the number of rows whose ``col`` contains the needle.

    A row counts once however often the needle occurs; every needle is counted in one scan.
    """
    return df.agg(*[F.count_if(F.col(col).contains(n)).alias(name) for name, n in needles.items()])


def reduce_all(df: DataFrame, agg: Column) -> DataFrame:
    """A global fold, such as ``F.sum('value')``."""
    return df.agg(agg)


def reduce_by_key(df: DataFrame, key: str | list[str], *aggs: Column) -> DataFrame:
    """Fold values per key; Spark combines each partition before the shuffle."""
    return df.groupBy(key).agg(*aggs)


def group_by_key(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """``(key, values)``: every value of each key, repeats kept, sorted ascending."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name or value))


def mean_by_key(df: DataFrame, key: str, value: str, name: str = "mean") -> DataFrame:
    """Average of ``value`` per key over non-null values."""
    return df.groupBy(key).agg(F.avg(value).alias(name))


def word_count(df: DataFrame, col: str, split: Callable[[Column], Column]) -> DataFrame:
    """``(word, count)`` for the words that ``split`` makes of every row of ``col``."""
    words = df.select(F.explode(split(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def observe_totals(
    df: DataFrame, col: str, initial: int = 0, name: str = "totals"
) -> tuple[DataFrame, Observation]:
    """Attach a seeded exact sum and a row count that are filled by the next action on ``df``.

    Returns the observed DataFrame and an :class:`Observation`; read ``observation.get`` after
    running one action (such as a write) on the returned DataFrame.
    """
    obs = Observation(name)
    total = F.lit(initial).cast("decimal(38,0)") + F.coalesce(
        F.sum(F.col(col).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")
    )
    observed = df.observe(obs, total.alias("total"), F.count(F.lit(1)).alias("value_count"))
    return observed, obs


def partition_profile(df: DataFrame) -> DataFrame:
    """``(partition, rows)``: rows in every non-empty partition of ``df``, as a skew report."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with distinct column names into one row, without a join."""
    names: list[str] = []
    types: dict[str, str] = {}
    for df in one_row:
        for f in df.schema.fields:
            names.append(f.name)
            types[f.name] = f.dataType.simpleString()
    padded = [
        df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(types[n]).alias(n) for n in names])
        for df in one_row
    ]
    merged = padded[0]
    for p in padded[1:]:
        merged = merged.unionByName(p)
    return merged.agg(*[F.max(n).alias(n) for n in names])


# --- sorts, limits and top-k -----------------------------------------------------------------


def sort_by_key(df: DataFrame, key: str = "key", ascending: bool = True) -> DataFrame:
    """A global sort on ``key``; Spark range-partitions, so no single task sorts everything."""
    return df.orderBy(F.col(key).asc() if ascending else F.col(key).desc())


def sort_by(df: DataFrame, expr: Column | str, ascending: bool = True) -> DataFrame:
    """A global sort on any expression."""
    e = _col(expr)
    return df.orderBy(e.asc() if ascending else e.desc())


def take(df: DataFrame, n: int, order_by: Iterable[Column | str]) -> DataFrame:
    """The first ``n`` rows in the given order, as a bounded top-k."""
    return df.orderBy(*[_col(o) for o in order_by]).limit(n)


def first(df: DataFrame, order_by: Iterable[Column | str]) -> DataFrame:
    """The first row in the given order."""
    return take(df, 1, order_by)


def with_position(df: DataFrame, order_by: list[Column], start: int = 1, name: str = "position") -> DataFrame:
    """Number rows of a bounded result (a top-k) in the given order from ``start``.

    Only for results of bounded size: the numbering runs in one task.
    """
    w = Window.orderBy(*order_by)
    return df.select((F.row_number().over(w) + (start - 1)).alias(name), *df.columns)


def top_k(df: DataFrame, k: int, order_by: list[Column], start: int = 1, name: str = "position") -> DataFrame:
    """The ``k`` first rows in ``order_by``, numbered from ``start``; no full sort is done."""
    return with_position(df.orderBy(*order_by).limit(k), order_by, start, name)


def ranked_positions(df: DataFrame, order_by: list[Column], start: int = 1, name: str = "position") -> DataFrame:
    """Number every row of ``df`` by a global order, without moving all rows to one task.

    Rows are range-partitioned and sorted; each partition counts its rows, the small table of
    per-partition counts gives each partition its offset, and rows add their local index.
    """
    return dense_index(df, order_by, start=start, name=name)


def for_each(df: DataFrame, fn: Callable) -> None:
    """Run ``fn(row)`` once for every row, on the executors."""
    df.foreach(fn)
