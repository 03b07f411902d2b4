"""Pack tokenised documents into training sequences by vector best fit.

A sequence has room for so many tokens and, if wanted, documents and attention cost (the sum of
squared piece lengths). Pieces of one length have the same demands, so the plan is made for
lengths with their counts: at most one entry per possible length, however large the corpus.
Spark then numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from array import array
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.bpe import SPLIT_PATTERN, read_ranks
from linkrank.session import shared_dir


class FastTokenizer:
    """Byte-level BPE over a rank file, built once per worker."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self._encoding = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_encoding": None}

    def ids(self, text: str) -> list[int]:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoding.encode_ordinary(text)


@dataclass
class Limits:
    """What one sequence holds. ``weights`` set how much each of the three counts in a choice."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)

    def capacity(self) -> np.ndarray:
        most = (self.tokens, self.documents or self.tokens, self.attention or self.tokens**2)
        return np.array(most, np.int64)

    def demand(self, length: int) -> np.ndarray:
        return np.array((length, 1, length * length), np.int64)


@dataclass
class _Bins:
    """``count`` sequences with the same room left; ``contents`` lists (length, pieces in each)."""

    room: np.ndarray
    count: int
    contents: list[tuple[int, int]] = field(default_factory=list)


def plan_bins(counts: dict[int, int], limits: Limits, rule: str = "norm") -> list[tuple[int, list[tuple[int, int]]]]:
    """``(sequences, [(length, pieces per sequence), ...])`` for all pieces, longest first.

    A length goes to the open sequences that suit it best: those left with the smallest weighted
    norm of free room (``norm``) or with the largest weighted dot product of demand and room
    (``dot``). A chosen sequence takes as many pieces of the length as it can. New sequences are
    opened only when no open one has room in every respect.
    """
    capacity = limits.capacity()
    weights = np.array(limits.weights) / capacity
    bins: list[_Bins] = []

    def fill(source: _Bins, length: int, pieces: int) -> int:
        """Put up to ``pieces`` into the bins of ``source``; returns how many found no place."""
        demand = limits.demand(length)
        each = int((source.room // demand).min())
        full, rest = min(source.count, pieces // each), 0
        if full < source.count:
            rest = pieces - full * each
        for many, inside in ((full, each), (1, rest)):
            if many and inside:
                bins.append(_Bins(source.room - inside * demand, many, [*source.contents, (length, inside)]))
                source.count -= many
        return pieces - full * each - rest

    for length in sorted(counts, reverse=True):
        left, demand = counts[length], limits.demand(length)
        if (demand > capacity).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits of a sequence")
        while left:
            bins = [b for b in bins if b.count]
            rooms = np.array([b.room for b in bins]).reshape(-1, 3)
            fits = np.flatnonzero((rooms >= demand).all(axis=1))
            if not len(fits):
                each = int((capacity // demand).min())
                left = fill(_Bins(capacity, -(-left // each)), length, left)
                continue
            if rule == "dot":
                cost = -((rooms[fits] * weights) @ (demand * weights))
            else:
                after = rooms[fits] - (rooms[fits] // demand).min(axis=1)[:, None] * demand
                cost = np.linalg.norm(after * weights, axis=1)
            left = fill(bins[fits[int(np.argmin(cost))]], length, left)
    return [(b.count, b.contents) for b in bins if b.count]


def pieces_column(spark, tokenizer: FastTokenizer, text: Column, end_id: int, tokens: int) -> Column:
    """Each document's ids and an end id, cut into pieces: ``(piece, start, length, ids_crc32)``.

    All pieces but the first have ``tokens`` ids. A null or empty text is its end id alone.
    """
    shared = spark.sparkContext.broadcast(tokenizer)  # as large as the vocabulary, whatever the input

    @F.pandas_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def cut(texts: pd.Series) -> pd.Series:
        def one(text):
            ids = array("I", shared.value.ids(text or ""))
            ids.append(end_id)
            first = (len(ids) - 1) % tokens + 1
            edges = [0, *range(first, len(ids) + 1, tokens)]
            return [
                {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                for i, (a, b) in enumerate(zip(edges, edges[1:]))
            ]

        return texts.map(one)

    return cut(text)


def _numbered(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Number the pieces of each length from 0 in column ``nth``.

    A length may hold most pieces, so each is numbered in many buckets whose sizes are summed up.
    """
    buckets = 8 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order))
    return (
        dealt.withColumn("_inside", inside).join(offsets, ["length", "_bucket"])
        .withColumn("nth", F.col("_before") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_before")
    )


def pack_documents(
    docs: DataFrame, tokenizer: FastTokenizer, end_id: int, limits: Limits | None = None, rule: str = "norm",
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, sequence_id, offset)`` of every piece of every row.

    Only documents longer than a sequence are cut. Pieces fill their sequence from offset 0
    without gaps. Repeated rows and rows with a null id are packed like any other.
    """
    limits = limits or Limits()
    spark = docs.sparkSession
    shared_dir(spark)
    cut = pieces_column(spark, tokenizer, F.col(text_col), end_id, limits.tokens)
    pieces = docs.select(F.col(id_col).alias("id"), F.explode(cut).alias("p")).select("id", "p.*").checkpoint()
    # One row per possible length.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for many, contents in plan_bins(counts, limits, rule):
        offset = 0
        for length, each in contents:
            places.append((length, used[length], used[length] + many * each, each, sequence, offset))
            used[length] += many * each
            offset += each * length
        sequence += many
    plan = spark.createDataFrame(
        places, "length bigint, first bigint, stop bigint, each bigint, sequence bigint, base bigint"
    )
    numbered = _numbered(pieces, ["id", "piece", "start", "ids_crc32"]).alias("n")
    here = (F.col("n.length") == F.col("p.length")) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("stop"))
    at = F.col("nth") - F.col("first")
    # The plan grows with the number of lengths, not with the documents.
    return numbered.join(F.broadcast(plan.alias("p")), here).select(
        F.col("id").alias(id_col), "piece", "start", "n.length", "ids_crc32",
        (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("base") + at % F.col("each") * F.col("n.length")).alias("offset"),
    )
