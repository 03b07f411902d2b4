"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Every pre-token is a linked list of byte runs. Pairs that can merge wait in one bucket per merge
rank; a two-level bitmap over the ranks finds the lowest pending rank with two find-first-set
steps, so a pre-token of n bytes costs O(n log n) however long it is. Entries made stale by an
earlier merge are skipped when they surface.
"""

from __future__ import annotations

import base64
import hashlib
import re
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern published with the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The same split, for texts made of ASCII and Latin letters only; the standard re module runs it
# about twice as fast.
_LATIN = "A-Za-zÀ-ÖØ-öø-ſ"
_LATIN_TEXT = re.compile(r"[\t\n\r -~" + _LATIN + "]*")
_LATIN_SPLIT = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+"
)
_NONE = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBPE:
    """A byte-level BPE vocabulary: token bytes with their ranks, which are also their ids.

    ``cache_size`` bounds the pre-tokens whose ids a worker remembers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cache_size: int = 600_000):
        self.ranks = ranks
        self.pattern = pattern
        self.cache_size = cache_size
        self._prepare()

    @classmethod
    def from_rank_file(cls, path: str, **options) -> ByteBPE:
        """The vocabulary of a rank file."""
        return cls(read_ranks(path), **options)

    def _prepare(self) -> None:
        self._any_split = regex.compile(self.pattern).findall
        self._tokens = {i: token for token, i in self.ranks.items()}
        self._words = [0] * ((max(self._tokens, default=0) >> 8) + 1)
        self._known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text, in order."""
        if self.pattern == SPLIT_PATTERN and _LATIN_TEXT.fullmatch(text):
            return _LATIN_SPLIT.findall(text)
        return self._any_split(text)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: the lowest-ranked pair merges first, the leftmost of equals."""
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        after = list(range(1, n + 2))  # start of the next run
        before = list(range(-1, n + 1))  # start of the previous run
        pair = [ranks.get(piece[i : i + 2], _NONE) for i in range(n)]  # a run joined with its next
        pair[-1] = _NONE
        # The queue: positions by rank, a bitmap word per 256 ranks, and a summary of those words.
        buckets: dict[int, list[int]] = {}
        words = self._words  # all zero between calls, since the queue always runs empty
        summary = 0
        fresh = [(rank, i) for i, rank in enumerate(pair) if rank >= 0]
        while True:
            for rank, i in fresh:
                bucket = buckets.get(rank)
                if bucket:
                    heappush(bucket, i)
                else:
                    buckets[rank] = [i]
                    word = rank >> 8
                    words[word] |= 1 << (rank & 255)
                    summary |= 1 << word
            if not summary:
                break
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = (word << 8) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                words[word] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            fresh = []
            if pair[i] != rank:  # an earlier merge took part of this pair
                continue
            gone = after[i]
            pair[gone] = _NONE
            end = after[i] = after[gone]
            before[end] = i
            pair[i] = _NONE
            if end < n and (joined := ranks.get(piece[i : after[end]])) is not None:
                pair[i] = joined
                fresh.append((joined, i))
            left = before[i]
            if left >= 0:
                joined = ranks.get(piece[left:end], _NONE)
                pair[left] = joined
                if joined >= 0:
                    fresh.append((joined, left))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; special tokens are text."""
        known, parts = self._known, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                merged = self.merge(piece.encode())
                ids = pack(f"<{len(merged)}I", *merged)
                if len(piece) <= 64:  # longer ones hardly recur
                    if len(known) >= self.cache_size:
                        known.clear()
                    known[piece] = ids
            parts.append(ids)
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids, packed as by ``encode``, stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _per_text(spark, bpe: ByteBPE, make, schema: str):
    """A column function applying ``make(bpe, text)``; the vocabulary is sent once per worker."""
    shared = spark.sparkContext.broadcast(bpe)  # as large as the vocabulary, whatever the input

    @F.pandas_udf(schema)
    def apply(texts: pd.Series) -> pd.Series:
        model = shared.value
        return texts.map(lambda t: make(model, t or ""))

    return apply


def encode_column(spark, bpe: ByteBPE, text: Column) -> Column:
    """Ids of each text as binary (4 little-endian bytes an id); null and empty texts give none."""
    return _per_text(spark, bpe, lambda m, t: m.encode(t), "binary")(text)


def decode_column(spark, bpe: ByteBPE, ids: Column) -> Column:
    """The bytes of packed ids, as written by ``encode_column``."""
    shared = spark.sparkContext.broadcast(bpe)

    @F.pandas_udf("binary")
    def apply(packed: pd.Series) -> pd.Series:
        return packed.map(lambda b: shared.value.decode(b or b""))

    return apply(ids)


def round_trip(docs: DataFrame, bpe: ByteBPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` of every row's whole text.

    The ids are encoded, decoded again, and both sides digested, so that a corpus can be checked
    against another tokenizer without storing the ids. A null text counts as empty; repeated
    rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for text in texts:
            ids = model.encode(text or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(model.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("_r")).select(id_col, "_r.*")
