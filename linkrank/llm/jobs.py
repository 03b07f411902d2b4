"""Training-data jobs over a folder of tables, each returning one DataFrame.

``tokenizers`` names the folder of the tokenizer files and defaults to the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import alignment, benchmarks, bpe, credentials, fingerprints, language, licences, packing, repeats, simhash, unigram, vectors, webpages
from linkrank.sources.tables import read_table


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version, and say how alike they are.

    Shows how far fingerprints alone tell an edited copy from the unrelated next document.
    """
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, licence, rule, first_sentence, last_sentence)`` of licence texts in documents."""
    return licences.licence_matches(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: encode every document and decode it again."""
    model = bpe.ByteBPE.from_rank_file(_tokenizer_file(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    return bpe.round_trip(read_table(spark, folder, "documents"), model)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into as few 1024-token sequences as possible, one row per piece."""
    model = packing.FastTokenizer(_tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(read_table(spark, folder, "documents"), model, end_id=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, text, n_chars, container)``: the main text of every web page."""
    found = webpages.extract_pages(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "container")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: embeddings of equal label with cosine 0.93 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``: credentials in every document.

    ``spans`` lists ``kind:start:end`` in code points; the digest covers those of fixed patterns.
    """
    base = ["assign", "access", "hex"]
    found = read_table(spark, folder, "documents").select("doc_id", credentials.secrets_column(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, ambiguous)``: the language of every document.

    A quarter of the documents, chosen by a checksum of the id, is held out of the training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_column(spark, model, F.col("text")).alias("r"))
    return found.select("doc_id", "held_out", "r.*")


def unigram_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)``: tokens of every document under a unigram model of the vocabulary."""
    counter = unigram.UnigramCounter.from_model_file(_tokenizer_file(tokenizers, "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", unigram.token_count_column(spark, counter, F.col("text")).alias("n_tokens"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents chained by SimHashes 3 or fewer bits apart."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Line up two tokenizers' tokens of every document and say how usual their links are.

    ``(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum)``
    """
    pair = alignment.TokenizerPair(_tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"), _tokenizer_file(tokenizers, "piece_bpe_32k.model"))
    aligned = alignment.align_tokens(read_table(spark, folder, "documents"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    return alignment.rate_links(aligned.select(F.col("id").alias("doc_id"), *counts, digest.alias("groups_sha256"), "links"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans)``: test items quoted in documents.

    ``n_hit`` words lie in passages of ``n_items`` benchmark items; ``spans`` says where.
    """
    found = benchmarks.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans",
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that repeat back to back in each of ``docs``, the most repetitive one first.

    ``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256)``:
    the run with most repeats in words (null if there is none), and digests of all runs and of
    the text without the repeats.
    """
    found = docs.select("doc_id", repeats.repeats_column(F.col("text")).alias("r")).select("doc_id", "r.*")
    rank = lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    top = found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.array_max(F.transform("runs", rank)).alias("top"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    start, length, period = -F.col("top.start"), F.col("top.length"), -F.col("top.period")
    return top.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
