"""Structured Streaming jobs that ingest arriving rows exactly once and survive restarts.

Every job reads an input table as a stream of files, keeps its progress (and, for running
aggregates, its state) in a checkpoint folder, and is run with ``availableNow``: it processes
everything that has arrived and stops. Restarting with the same ``workdir`` resumes after the
last committed batch, so no row is lost or counted twice.

Running aggregates emit, per batch, only the keys whose value changed (``update`` mode), written
to a folder of the batch. Every few batches they are merged into a new base table, so the current
table is always one base and a bounded number of later batches. A replayed batch writes a folder
of its own with the same rows, of which one finished folder is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import space_words
from linkrank.operators import cells as C
from linkrank.operators import storage
from linkrank.session import fresh_dir
from linkrank.sources.inlinks import inlink_edges
from linkrank.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream of its files.

    A table stored as a folder of Parquet files is watched as that folder; a table stored as
    one Parquet file is watched through its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    parent, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(parent)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _current_folders(spark: SparkSession, path: str) -> list[str]:
    """The last finished base table and one finished folder of every batch after it."""
    found: dict[tuple[int, bool], str] = {}
    for name in storage.list_dirs(spark, path):
        kind, _, rest = name.partition("=")
        if kind in ("batch", "base") and storage.is_committed(spark, f"{path}/{name}"):
            found[int(rest.split(".")[0]), kind == "base"] = f"{path}/{name}"
    base = max((k for k, is_base in found if is_base), default=-1)
    return [folder for (k, is_base), folder in sorted(found.items()) if k > base or (k == base and is_base)]


def read_upserts(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a table written by :func:`upsert_batches`."""
    folders = _current_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    values = [c for c in rows.columns if c not in keys]
    batch = F.regexp_extract("_metadata.file_path", "/ba(?:tch|se)=([0-9]+)[.]", 1).cast("bigint")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), batch).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def upsert_batches(path: str, schema: str, keys: list[str], merge_every: int = 8):
    """A ``foreachBatch`` function storing changed rows, merged after every ``merge_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(storage.new_attempt(f"{path}/batch={batch_id}"))
        if (batch_id + 1) % merge_every == 0:
            spark = batch.sparkSession
            read_upserts(spark, path, schema, keys).write.parquet(storage.new_attempt(f"{path}/base={batch_id}"))

    return write


def _running_totals(
    spark: SparkSession, stream: DataFrame, workdir: str, schema: str, keys: list[str]
) -> DataFrame:
    table = f"{workdir}/table"
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workdir}/checkpoint")
        .foreachBatch(upsert_batches(table, schema, keys))
    )
    _run(writer)
    return read_upserts(spark, table, schema, keys)


def streaming_inlink_edges(
    spark: SparkSession, folder: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``(src, dst, line_no)``: edges of arriving in-link lines, appended once per line."""
    workdir = workdir or fresh_dir(spark, "stream_edges")
    lines = read_stream(spark, folder, "inlink_lines", files_per_batch)
    edges = inlink_edges(lines).select("src", "dst", "line_no")
    writer = (
        edges.writeStream.format("parquet")
        .option("checkpointLocation", f"{workdir}/checkpoint")
        .option("path", f"{workdir}/edges")
        .outputMode("append")
    )
    _run(writer)
    return spark.read.parquet(f"{workdir}/edges")


def streaming_word_count(
    spark: SparkSession, folder: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``(word, count)``: running counts of space-separated words over arriving text lines."""
    workdir = workdir or fresh_dir(spark, "stream_words")
    lines = read_stream(spark, folder, "text_lines", files_per_batch)
    counts = lines.select(F.explode(space_words("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _running_totals(spark, counts, workdir, "word string, count bigint", ["word"])


def streaming_title_totals(
    spark: SparkSession, folder: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``(title, total_copies)``: running copies per title over arriving sales rows."""
    workdir = workdir or fresh_dir(spark, "stream_titles")
    sales = read_stream(spark, folder, "book_days", files_per_batch)
    sales = sales.where(F.col("title").isNotNull() & F.col("copies").isNotNull())
    totals = sales.groupBy("title").agg(F.sum("copies").alias("total_copies"))
    return _running_totals(spark, totals, workdir, "title string, total_copies bigint", ["title"])


def streaming_latest_cells(
    spark: SparkSession, folder: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The newest version of every cell over arriving puts, whatever their arrival order.

    The state keeps ``max(struct(ts, value))`` per cell, so a late, older put never replaces a
    newer version. Malformed puts are appended to a quarantine table by a second query.
    """
    workdir = workdir or fresh_dir(spark, "stream_cells")
    puts = read_stream(spark, folder, "cell_puts", files_per_batch)
    good, bad = C.split_puts(puts, distinct=False)  # a maximum needs no memory of repeated puts
    quarantine = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{workdir}/quarantine_checkpoint")
        .option("path", f"{workdir}/quarantine")
        .outputMode("append")
    )
    _run(quarantine)
    latest = good.groupBy(*C.CELL).agg(F.max(F.struct("ts", "value")).alias("v")).select(
        *C.CELL, F.col("v.ts").alias("ts"), F.col("v.value").alias("value")
    )
    schema = "row_key string, family string, qualifier string, ts bigint, value string"
    return _running_totals(spark, latest, workdir, schema, C.CELL)
