"""Keyed jobs over book sales: joins, lookups, per-title aggregates and sorted reports.

``book_days`` holds one row per title, day and till; ``stock_counts`` holds stock-takes and
``shelf_names`` a small, fixed lookup of shelf names. Titles are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import keyed as K
from linkrank.operators.merging import merge_by_key as merged_values
from linkrank.sources.tables import SCHEMAS, read_table


def book_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_days")


def counted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows that carry both a title and a copies value."""
    return book_days(spark, folder).where(F.col("title").isNotNull() & F.col("copies").isNotNull())


def title_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(title, total_copies)``: copies summed per title, combined map-side before the shuffle."""
    return K.reduce_by_key(counted_sales(spark, folder), "title", F.sum("copies").alias("total_copies"))


def join_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row paired with every stock-take of the same title (inner join)."""
    sales = book_days(spark, folder).select("title", "sale_day", "copies")
    stock = read_table(spark, folder, "stock_counts").select("title", "counted_on", "on_hand")
    return K.join_by_key(sales, stock, "title").select("title", "sale_day", "copies", "counted_on", "on_hand")


def shelf_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with its shelf name; null for a missing or unknown shelf."""
    shelves = read_table(spark, folder, "shelf_names")
    sales = book_days(spark, folder)
    return K.broadcast_lookup(sales, shelves, "shelf_id").select(
        "title", "sale_day", "copies", "shelf_id", "shelf_name"
    )


def copies_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """``(title, total_copies)`` over rows with a title and a copies value."""
    return title_totals(spark, folder)


def copies_list_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """``(title, copies)``: all copies values of each title, repeats kept, ascending."""
    return K.group_by_key(counted_sales(spark, folder), "title", "copies")


def sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The title of every sales row, repeats and nulls kept."""
    return K.keys(book_days(spark, folder), "title")


def sales_values(spark: SparkSession, folder: str) -> DataFrame:
    """The copies value of every sales row, repeats and nulls kept."""
    return K.values(book_days(spark, folder), "copies")


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """``(position, title, total_copies)``: title totals numbered by title, descending."""
    return K.ranked_positions(title_totals(spark, folder), [F.desc("title")]).select(
        "position", "title", "total_copies"
    )


def titles_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """``(position, title, total_copies)``: largest totals first, ties by title."""
    order = [F.desc("total_copies"), F.asc("title")]
    return K.ranked_positions(title_totals(spark, folder), order).select("position", "title", "total_copies")


def book_sales_by_shelf(spark: SparkSession, folder: str) -> DataFrame:
    """``(shelf_name, total_copies, titles)``; rows of a missing or unknown shelf form the null group."""
    named = shelf_lookup(spark, folder).where(F.col("copies").isNotNull())
    return named.groupBy("shelf_name").agg(
        F.sum("copies").alias("total_copies"), F.countDistinct("title").alias("titles")
    )


def book_mean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """``(title, mean_copies)``: the average copies over each title's rows."""
    return K.mean_by_key(counted_sales(spark, folder), "title", "copies", "mean_copies")


def best_three(a: list[dict], b: list[dict]) -> list[dict]:
    """The three best sales of two lists: most copies first, then the earlier day, unknown days last."""
    return sorted(a + b, key=lambda s: (-s["copies"], s["sale_day"] is None, s["sale_day"]))[:3]


def merge_by_key(spark: SparkSession, folder: str, merge: Callable[[list, list], list] = best_three) -> DataFrame:
    """``(title, best_copies, best_days)``: the sales lists of each title merged by the caller's function."""
    sales = counted_sales(spark, folder).select("title", F.array(F.struct("copies", "sale_day")).alias("sales"))
    merged = merged_values(sales, "title", "sales", merge)
    return merged.select("title", F.col("sales.copies").alias("best_copies"), F.col("sales.sale_day").alias("best_days"))


def book_stock_now(spark: SparkSession, folder: str) -> DataFrame:
    """``(title, counted_on, on_hand, sold_since, remaining)``: last stock-takes against the sales since.

    Sales are summed per day before they meet the stock-takes, so a best-seller brings few rows.
    """
    counts = read_table(spark, folder, "stock_counts").where("title is not null and on_hand is not null")
    last = counts.groupBy("title").agg(F.max(F.struct("counted_on", (-F.col("on_hand")).alias("less"))).alias("l"))
    last = last.select("title", "l.counted_on", (-F.col("l.less")).alias("on_hand"))
    daily = counted_sales(spark, folder).groupBy("title", "sale_day").agg(F.sum("copies").alias("copies"))
    since = F.when(F.col("counted_on").isNull() | (F.col("sale_day") > F.col("counted_on")), F.col("copies"))
    sold = daily.join(last, "title", "full").groupBy("title", "counted_on", "on_hand").agg(
        F.coalesce(F.sum(since), F.lit(0).cast("bigint")).alias("sold_since")
    )
    return sold.withColumn("remaining", F.col("on_hand") - F.col("sold_since"))


def approx_copies_median(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """``(title, median_copies)``: an approximate median from a mergeable quantile sketch.

    ``percentile_approx`` returns one of the title's own values, whose rank is within
    ``n / accuracy`` of the true median rank, and merges its sketch map-side.
    """
    return counted_sales(spark, folder).groupBy("title").agg(
        F.percentile_approx("copies", 0.5, accuracy).cast("bigint").alias("median_copies")
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, row_count)`` for every input table of the folder."""
    parts = [
        read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SCHEMAS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
