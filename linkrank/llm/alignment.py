"""Line up the tokens that two tokenizers make of the same text, and count which go together.

Every batch is worked on as Arrow columns: token lists are flattened, the lengths of the tokens'
bytes are summed up within each text, and a hash join on (text, end of token) finds the places
where both tokenizers cut. Pairs of tokens are counted per batch and merged by Spark.

Neither tokenizer joins anything across a space that follows another character. Documents are
therefore split there, the distinct pieces of a batch are lined up once, and what they give is put
together for each document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.llm.packing import FastTokenizer
from linkrank.operators.keyed import broadcast_lookup
from linkrank.session import fresh_dir

_SPACES = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
_TEXT_AT_ONCE = 2_000_000  # characters worked on together, or one longer text
_PIECES_AT_ONCE = 1000
_ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a:int,b:int,times:bigint>>"


class TokenizerPair:
    """Byte-level BPE by a rank file (A) and a SentencePiece model that adds a leading space (B)."""

    def __init__(self, rank_file: str, model_file: str):
        self.a = FastTokenizer(rank_file)
        with open(model_file, "rb") as f:
            self.model = f.read()
        self._open()

    def __getstate__(self) -> dict:
        return {"a": self.a, "model": self.model}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def _open(self) -> None:
        self.b = sentencepiece.SentencePieceProcessor()
        self.b.LoadFromSerializedProto(self.model)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the model has pieces that reach over several words")
        a_bytes = [b""] * (max(self.a.ranks.values()) + 1)
        for token, i in self.a.ranks.items():
            a_bytes[i] = token
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths = [pa.array(map(len, tokens), pa.int64()) for tokens in (a_bytes, self.b_bytes)]

    def encode(self, texts: list[str]) -> tuple[list, list, list[bool]]:
        """Ids of both for each text and a space before it, and whether B keeps its bytes."""
        a = [self.a.ids(f" {text}") for text in texts]
        # The model adds no space to an empty text.
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(texts, num_threads=1)]
        return a, b, [b"".join([self.b_bytes[i] for i in ids]) == f" {text}".encode() for ids, text in zip(b, texts)]


def _pieces(text: str) -> list[str]:
    """Cut a text before every space that follows another character, dropping that space."""
    if _SPACES.search(f" {text}"):
        return [piece[1:] for piece in _CUT.split(f" {text}")]
    return text.split(" ")


def _offsets(owner: np.ndarray, owners: int) -> np.ndarray:
    """Where the rows of each owner begin and end, for rows in order of their owners."""
    return np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=owners)))).astype(np.int32)


def _joined(strings: pa.Array, owner: np.ndarray, owners: int, by: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(_offsets(owner, owners), strings), by)


def _ends(ids: list[list[int]], length_of: pa.Array, name: str) -> pa.Table:
    """``(key, name)`` of every token; the key is its text and where its bytes end in it."""
    lists = pa.array(ids, pa.list_(pa.int32()))
    text, flat = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    lengths = pc.take(length_of, flat)
    total = pc.cumulative_sum(lengths).to_numpy()
    first = np.flatnonzero(np.diff(text, prepend=-1))
    before = np.repeat(total[first] - lengths.to_numpy()[first], np.diff(first, append=len(text)))
    return pa.table({"key": text * 2**32 + total - before, name: flat})


@dataclass
class _Pieces:
    """What each distinct piece gives: counts, ``groups`` as text and ``links`` as a * 2**32 + b."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    links: pa.ListArray
    kept: np.ndarray


def _align_pieces(pair: TokenizerPair, pieces: list[str]) -> _Pieces:
    alone = np.array([not p or p[-1].isspace() or "▁" in p for p in pieces], bool)
    together = np.flatnonzero(~alone)
    blocks = [together[i : i + _PIECES_AT_ONCE] for i in range(0, len(together), _PIECES_AT_ONCE)]
    texts = [" ".join([pieces[i] for i in block]) for block in blocks]
    a, b, same = pair.encode(texts)
    if not all(same):  # a model that changes characters: find the pieces that have them
        a, b, blocks, texts, alone = [], [], [], [], np.ones(len(pieces), bool)
    single = np.flatnonzero(alone)
    more_a, more_b, same = pair.encode([pieces[i] for i in single])
    kept = np.ones(len(pieces), bool)
    kept[single] = same
    ids = [a + [i if ok else [] for i, ok in zip(more_a, same)], b + [i if ok else [] for i, ok in zip(more_b, same)]]

    ends = [_ends(i, length_of, name) for i, length_of, name in zip(ids, pair.lengths, "ab")]
    # One row for every stretch between neighbouring cuts: the two tokens over it are linked.
    cuts = ends[0].join(ends[1], "key", join_type="full outer", use_threads=False).sort_by("key").combine_chunks()
    key = cuts["key"].to_numpy()
    order = np.concatenate([*blocks, single[same]]).astype(np.int64)
    size = np.array([len(pieces[i].encode()) + 1 for i in order.tolist()], np.int64)
    block = np.repeat(np.arange(len(ids[0])), [len(block) for block in blocks] + [int(ok) for ok in same])
    total = np.cumsum(size)
    first = np.flatnonzero(np.diff(block, prepend=-1))
    last_key = block * 2**32 + total - np.repeat(total[first] - size[first], np.diff(first, append=len(block)))
    place = np.searchsorted(last_key, key)  # among the pieces in order of their blocks

    is_a, is_b = (cuts[name].combine_chunks().is_valid().to_numpy(zero_copy_only=False) for name in "ab")
    both = is_a & is_b
    group, n = np.cumsum(both) - both, len(order)
    sides = [
        _joined(cuts[name].combine_chunks().drop_null().cast(pa.string()), group[mine], int(both.sum()), ",")
        for name, mine in (("a", is_a), ("b", is_b))
    ]
    groups = _joined(pc.binary_join_element_wise(*sides, "|"), place[both], n, ";")
    token = [pc.fill_null_backward(cuts[name]).to_numpy().astype(np.int64) for name in "ab"]
    links = pa.ListArray.from_arrays(_offsets(place, n), pa.array(token[0] * 2**32 + token[1]))
    where = np.full(len(pieces), -1)
    where[order] = np.arange(n)
    found = pa.array(where, mask=where < 0)
    count = lambda mine: np.where(kept, np.bincount(place[mine], minlength=n + 1)[where], 0)
    return _Pieces(count(is_a), count(is_b), count(both), pc.take(groups, found), pc.take(links, found), kept)


def align_texts(pair: TokenizerPair, texts: list[str | None]) -> pa.Table:
    """One row per text, as described at ``align_tokens``."""
    pieces, counts = [], []
    for text in texts:
        own = _pieces(text) if text else []
        pieces += own
        counts.append(len(own))
    owner = np.repeat(np.arange(len(texts)), counts)
    coded = pa.array(pieces, pa.string()).dictionary_encode()
    found, which = _align_pieces(pair, coded.dictionary.to_pylist()), coded.indices.to_numpy()
    if not found.kept.all():
        whole = ~np.isin(owner, owner[~found.kept[which]])
        owner, which = owner[whole], which[whole]

    lists = pc.take(found.links, pa.array(which))
    coded = pc.list_flatten(lists).dictionary_encode()
    pairs = coded.dictionary.to_numpy()
    row = owner[pc.list_parent_indices(lists).to_numpy()] * len(pairs) + coded.indices.to_numpy()
    counted = pa.table({"key": row}).group_by("key", use_threads=False).aggregate([([], "count_all")]).sort_by("key")
    doc, code = np.divmod(counted["key"].to_numpy(), max(1, len(pairs)))
    links = [pa.array((pairs[code] >> 32).astype(np.int32)), pa.array(pairs[code].astype(np.int32)), counted["count_all"].combine_chunks()]
    total = lambda values: np.bincount(owner, values[which], len(texts)).astype(np.int64)
    n_a, n_b, n_groups = map(total, (found.n_a, found.n_b, found.n_groups))
    return pa.table({
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
        "n_links": n_a + n_b - n_groups,  # every cut ends one link, and both tokenizers make those of groups
        "groups": _joined(pc.take(found.groups, pa.array(which)), owner, len(texts), ";"),
        "links": pa.ListArray.from_arrays(_offsets(doc, len(texts)), pa.StructArray.from_arrays(links, ["a", "b", "times"])),
    })


def align_tokens(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, links)`` of every document.

    ``n_a`` and ``n_b`` count the tokens of both tokenizers. Where both end a token at the same
    byte, a group ends; ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``. Two tokens are linked when
    they share bytes; ``links`` lists the linked ids and how often each pair occurs.

    Null and empty texts, and texts that a tokenizer doesn't keep byte by byte, have no tokens:
    zeros, an empty ``groups`` and no links. Repeated rows and ids each give a row; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pair)  # as large as the vocabularies
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL(_ALIGNED)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()
            part = (np.cumsum(size) - size) // _TEXT_AT_ONCE
            bounds = np.searchsorted(part, np.arange(part[-1] + 2)) if len(part) else []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if start < end:
                    some = batch.slice(start, end - start)
                    found = align_texts(shared.value, some["text"].to_pylist())
                    yield from found.add_column(0, "id", some["id"]).to_batches()

    return rows.mapInArrow(align, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(a, b, docs)``: in how many rows of ``aligned`` a pair of ids is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = pc.list_flatten(batch["links"])
            pairs = pa.table({"a": pc.struct_field(links, "a"), "b": pc.struct_field(links, "b")})
            counted = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["a", "b", "docs"]).to_batches()

    partial = aligned.select("links").mapInArrow(count, "a int, b int, docs bigint")
    return partial.groupBy("a", "b").agg(F.sum("docs").alias("docs"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Say how usual the links of every row are in the whole corpus, in ``n_best`` and ``count_sum``.

    ``aligned`` has the ``links`` of ``align_tokens``, which give way to the two columns, and any
    columns not named ``_row``. A pair's count is the number of rows that have it. ``count_sum``
    adds up the counts of a row's links; ``n_best`` are its links whose count no other pair of
    the same A id exceeds. Rows without links have zeros.
    """
    out = fresh_dir(aligned.sparkSession, "alignment")
    read = lambda name: aligned.sparkSession.read.parquet(f"{out}/{name}")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{out}/rows")
    rows = read("rows")
    best = F.max("docs").over(Window.partitionBy("a"))  # at most one row per B id
    count_pairs(rows).withColumn("best", F.col("docs") == best).write.parquet(f"{out}/pairs")
    links = rows.select("_row", F.inline("links"))
    rated = broadcast_lookup(links, read("pairs"), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    kept = [F.col(c) for c in aligned.columns if c != "links"]
    return rows.join(rated, "_row", "left").select(*kept, *zero)
