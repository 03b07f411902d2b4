"""Jobs over text files (``text_lines``) and files of integers (``number_lines``).

Both tables hold one row per line with its file ``path`` and 1-based ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import parse_int64, space_words
from linkrank.operators import keyed as K
from linkrank.session import fresh_dir
from linkrank.sources import files
from linkrank.sources.tables import read_table


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def number_values(spark: SparkSession, folder: str) -> DataFrame:
    """``(value)``: every line of the number files that is a signed 64-bit decimal integer."""
    lines = read_table(spark, folder, "number_lines")
    return lines.select(parse_int64("line").alias("value")).where(F.col("value").isNotNull())


def words(spark: SparkSession, folder: str) -> DataFrame:
    """``(word)``: every word, splitting each line at every single space (empty words kept)."""
    return text_lines(spark, folder).select(F.explode(space_words("line")).alias("word"))


# --- text files ----------------------------------------------------------------------------


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, count)`` over every line of every file."""
    return K.word_count(text_lines(spark, folder), "line", space_words)


def word_count_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``(position, word, count)``: the ``k`` most frequent words, ties by word."""
    counts = word_count_job(spark, folder)
    top = K.top_k(counts, k, [F.desc("count"), F.asc("word")])
    return top.select(F.col("position").cast("int"), "word", "count")


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """``(words_estimate)``: a HyperLogLog++ estimate of the number of distinct words."""
    return words(spark, folder).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("words_estimate"))


def text_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(word, path, count, files, weight)``: write and return a search index over the text files.

    A word weighs more in a file the oftener it stands there and the fewer files hold it. Lines
    listed twice count once; lines without a path belong to no file.
    """
    out = out or fresh_dir(spark, "search_index")
    lines = text_lines(spark, folder).where("path is not null").groupBy("path", "line_no").agg(F.min("line").alias("line"))
    found = lines.select("path", F.explode(space_words("line")).alias("word")).where("word <> ''")
    found.groupBy("word", "path").agg(F.count("*").alias("count")).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    total = text_lines(spark, folder).agg(F.countDistinct("path")).first()[0]
    per_word = counts.groupBy("word").agg(F.count("*").alias("files"))
    index = K.join_counted(counts, per_word, "word", counts.count(), "files")
    index.withColumn("weight", F.col("count") * F.log(F.lit(total) / F.col("files"))).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def line_count_ab(spark: SparkSession, folder: str) -> DataFrame:
    """``(lines_a, lines_b)``: lines containing 'a' and lines containing 'b', in one scan."""
    return K.count_matching(text_lines(spark, folder), "line", {"lines_a": "a", "lines_b": "b"})


def filter_contains(spark: SparkSession, folder: str, text: str = "spark") -> DataFrame:
    """Lines containing ``text`` (case-sensitive), with their path and line number."""
    return K.filter_contains(text_lines(spark, folder), "line", text).select("path", "line_no", "line")


def filter_prefix(spark: SparkSession, folder: str, prefix: str = "s") -> DataFrame:
    """Lines starting with ``prefix`` (no trimming), with their path and line number."""
    return K.filter_prefix(text_lines(spark, folder), "line", prefix).select("path", "line_no", "line")


def filtered_lines_write(
    spark: SparkSession, folder: str, text: str = "spark", parts: int = 8, out: str | None = None
) -> DataFrame:
    """Write the lines containing ``text`` as a text folder of ``parts`` files; read it back."""
    out = out or fresh_dir(spark, "filtered_lines")
    selected = K.filter_contains(text_lines(spark, folder), "line", text)
    files.write_lines(selected.select("line"), out, parts)
    return files.read_lines(spark, out).withColumnRenamed("value", "line")


def for_each_row(spark: SparkSession, folder: str, fn=None) -> DataFrame:
    """Run ``fn(row)`` once per text line on the executors; report how many rows it saw.

    Without ``fn`` the side effect is counting. The count comes from an accumulator updated
    by the tasks of the ``foreach`` action, which Spark applies once per successful task.
    """
    acc = spark.sparkContext.accumulator(0)

    def visit(row):
        if fn is not None:
            fn(row)
        acc.add(1)

    K.for_each(text_lines(spark, folder), visit)
    return spark.createDataFrame([(acc.value,)], "rows_visited bigint")


# --- number files --------------------------------------------------------------------------


def double_values(spark: SparkSession, folder: str) -> DataFrame:
    """``(value, doubled)``: every integer and its exact double."""
    v = number_values(spark, folder)
    return v.select("value", (F.col("value").cast("decimal(20,0)") * 2).cast("decimal(20,0)").alias("doubled"))


def sum_all_values(spark: SparkSession, folder: str) -> DataFrame:
    """``(total, value_count)``: the exact sum (0 when there is none) and the count."""
    v = number_values(spark, folder)
    return v.agg(
        F.coalesce(F.sum(F.col("value").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)")
        .alias("total"),
        F.count(F.lit(1)).alias("value_count"),
    )


def observe_totals(spark: SparkSession, folder: str, initial: int = 10, out: str | None = None) -> DataFrame:
    """Write the integers as text lines and gather ``initial + sum`` and the count in that write."""
    out = out or fresh_dir(spark, "observed_values")
    observed, obs = K.observe_totals(number_values(spark, folder), "value", initial)
    observed.select(F.col("value").cast("string")).write.text(out)
    m = obs.get
    return spark.createDataFrame([(m["total"], m["value_count"])], "total decimal(38,0), value_count bigint")


def bucket_write_job(spark: SparkSession, folder: str, buckets: int = 10, out: str | None = None) -> DataFrame:
    """Write every integer into folder ``bucket=value mod 10`` (never negative); read it back."""
    out = out or fresh_dir(spark, "buckets")
    v = number_values(spark, folder)
    files.write_buckets(v, F.pmod("value", F.lit(buckets)).cast("int"), "value", out)
    back = files.read_buckets(spark, out)
    return back.select(F.col("bucket").cast("int"), F.col("value").cast("bigint"))


def file_sort(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(position, value)``: all integers sorted ascending, also written as sorted text files."""
    out = out or fresh_dir(spark, "sorted_values")
    ranked = K.ranked_positions(number_values(spark, folder), [F.asc("value")], start=0)
    ranked.sortWithinPartitions("position").select(F.col("value").cast("string")).write.text(f"{out}/text")
    return ranked.select("position", "value")


def top_values(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(position, value)``: the ``k`` largest integers, repeats separate, from position 1."""
    top = K.top_k(number_values(spark, folder), k, [F.desc("value")])
    return top.select(F.col("position").cast("int"), "value")


def take_first_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the number files, ordered by path then line number."""
    lines = read_table(spark, folder, "number_lines")
    return K.take(lines, n, ["path", "line_no"]).select("path", "line_no", "line")


# --- plain text folders --------------------------------------------------------------------


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """``(word, count)`` over every line of every text file under ``path``."""
    return K.word_count(files.read_lines(spark, path), "value", space_words)


def sort_number_files(spark: SparkSession, path: str) -> DataFrame:
    """``(position, value)``: the integers of every text file under ``path``, sorted ascending."""
    values = files.read_lines(spark, path).select(parse_int64("value").alias("value"))
    values = values.where(F.col("value").isNotNull())
    return K.ranked_positions(values, [F.asc("value")], start=0).select("position", "value")
