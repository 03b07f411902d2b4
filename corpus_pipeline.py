"""Turn raw documents into packed training sequences.

Documents without a recognisable language go, one document of every near-duplicate group stays,
secrets are blanked out, and what remains is packed into sequences. Each stage's result is
written as Parquet before the next one reads it, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import credentials, language, packing, simhash
from linkrank.session import fresh_dir
from linkrank.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts and texts without a letter, whose language cannot be told.

    Without any labelled document there is no language to learn, and all texts with a letter stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letter_column(F.col("text")))
    return docs.where(language.language_column(spark, model, F.col("text"))["lang_pred"] != language.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of every group of SimHash near-duplicates.

    Ids may be null or repeated, so rows are numbered; the numbers are written out because a
    repeated task could deal them anew.
    """
    out = fresh_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{out}/documents")
    numbered = spark.read.parquet(f"{out}/documents")
    keyed = numbered.select(F.struct("doc_id", "_row").alias("_key"), "text")
    groups = simhash.near_duplicate_groups(keyed, "_key", shingle_words=3, max_bits=3)
    kept = groups.where("id._row = component._row").select("id._row")
    return numbered.join(kept.hint("merge"), "_row", "left_semi").drop("_row")


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark and bring ``n_chars`` up to date."""
    return docs.withColumn("text", credentials.redacted_column(F.col("text"))).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, one row per piece."""
    tokenizer = packing.FastTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(docs, tokenizer, end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    out = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
