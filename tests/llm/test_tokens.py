"""Tokenizing, counting and packing, compared with the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from linkrank.llm import bpe, packing, unigram

# Made-up texts with odd spacing, scripts, a token-like string and one very long word.
TEXTS = [
    None, "", " ", "a", "It's  two\n\n spaces", "naïve Übergröße", "字字字  x²½", "<|endoftext|>", "é🙂🙂",
    "tab\tand\r\nreturn ", "ab" * 5000, "the " * 3000, "It's  two\n\n spaces",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", "clash", 7)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, length int")


def random_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choice("aaabcdeéß字  \n'st12<|!▁") for _ in range(draw.randint(0, 60))) for _ in range(n)]


def test_bpe_equals_the_tokenizer_library(folder):
    model = bpe.ByteBPE.from_rank_file(f"{folder}/byte_bpe_multi_50k.tiktoken", cache_size=50)
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=model.ranks, special_tokens={})
    for text in [t or "" for t in TEXTS] + random_texts(2000):
        ids = model.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert model.decode(ids) == text.encode()


def test_round_trip_digests(docs, folder):
    model = bpe.ByteBPE.from_rank_file(f"{folder}/byte_bpe_multi_50k.tiktoken")
    rows = bpe.round_trip(docs, model).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["n_tokens"] == len(model.encode(text)) // 4


def test_encoded_columns_decode_to_the_texts(spark, docs, folder):
    model = bpe.ByteBPE.from_rank_file(f"{folder}/byte_bpe_50k.tiktoken")
    ids = docs.select("text", bpe.encode_column(spark, model, F.col("text")).alias("ids"))
    back = ids.select("text", bpe.decode_column(spark, model, F.col("ids")).cast("string").alias("back"))
    assert all((r["text"] or "") == r["back"] for r in back.collect())


def test_unigram_counts_equal_the_tokenizer_library(spark, docs, folder):
    counter = unigram.UnigramCounter.from_model_file(f"{folder}/piece_bpe_32k.model")
    vocabulary = [("<unk>", 0.0), *counter.pieces, *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))

    def expected(text):
        return len(library.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids) if text else 0

    assert all(counter.count(t) == expected(t) for t in random_texts(1500))
    rows = docs.select("text", unigram.token_count_column(spark, counter, F.col("text")).alias("n")).collect()
    assert [r["n"] for r in rows] == [expected(r["text"]) for r in rows]


def test_unigram_ties_and_pieces_across_words():
    # "ab" scores the same whole and in two parts; the longer last piece wins.
    assert unigram.UnigramCounter([("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", -1.0)]).count("ab") == 2
    across = unigram.UnigramCounter([("a", -3.0), ("b", -3.0), ("a▁b", -1.0), ("▁", -1.0)])
    assert across.count("a b") == 2


def best_fit_is_valid(counts, plan, limits):
    placed = defaultdict(int)
    for many, contents in plan:
        used = sum(each * limits.demand(length) for length, each in contents)
        assert (used <= limits.capacity()).all()
        for length, each in contents:
            placed[length] += many * each
    return dict(placed) == counts


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(documents=3), packing.Limits(attention=1024 * 600)])
def test_every_constraint_holds(rule, limits):
    draw = random.Random(1)
    counts = {length: draw.randint(1, 90) for length in range(1, 700, 3)}
    assert best_fit_is_valid(counts, packing.plan_bins(counts, limits, rule), limits)


def test_plan_is_close_to_the_lower_bound():
    counts = {length: 1000 + length for length in range(1, 1025)}
    sequences = sum(many for many, _ in packing.plan_bins(counts, packing.Limits()))
    # Two pieces longer than half a sequence never share one.
    bound = max(sum(k * v for k, v in counts.items()) / 1024, sum(v for k, v in counts.items() if k > 512))
    assert sequences <= 1.002 * bound


def test_packed_pieces(docs, folder):
    tokenizer = packing.FastTokenizer(f"{folder}/byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    rows = packing.pack_documents(docs, tokenizer, end_id=2).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(pieces) == len(TEXTS) + 1
    for doc_id, parts in pieces.items():
        text = "no id" if doc_id is None else TEXTS[doc_id] or ""
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        parts.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(-(-len(ids) // 1024)))
        assert sum(r["length"] for r in parts) == len(ids)
        for r in parts:
            assert r["piece"] == 0 or r["length"] == 1024
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())


def test_empty_tables(spark, folder):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(none, packing.FastTokenizer(f"{folder}/byte_bpe_50k.tiktoken"), 2).count() == 0
    assert bpe.round_trip(none, bpe.ByteBPE({b"a": 0})).count() == 0
