"""Document fingerprints as invertible Bloom lookup sketches.

A text's passages are hashed, and each digest is added to three cells that hold a count, a digest
sum and a check sum. Subtracting two versions' sketches leaves only the passages that differ;
cells with a single one give its digest away, and taking it out uncovers the next. When a sketch
is too small for the difference, a larger one is tried until every digest is recovered.
"""

from __future__ import annotations

import base64
import hashlib
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Passages end with a sentence or line; longer ones are cut so that a small edit stays local.
_PASSAGES = re.compile(r"[^.!?\n]{1,48}[.!?\n]*|[.!?\n]+").findall
BASE_CELLS = 24  # of the sketch kept as the fingerprint
_TABLES = 3  # cells per digest, each from its own third of the sketch
_MAX_CELLS_AT_ONCE = 2_000_000


def passage_digests(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit digests of a whole text's passages; none for null and empty."""
    found = _PASSAGES(text) if text else []
    return np.unique(np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found)))


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A further hash of digests, independent for every salt."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(20)


class Sketches:
    """One sketch per row, all of the same size; ``add`` takes digests with the row of each."""

    def __init__(self, rows: int, cells: int):
        self.third = cells // _TABLES
        self.count = np.zeros((rows, cells), np.int32)
        self.digest = np.zeros((rows, cells), np.uint64)
        self.check = np.zeros((rows, cells), np.uint32)

    def add(self, row: np.ndarray, digests: np.ndarray, sign: np.ndarray | int) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        signed, check = digests * sign.astype(np.uint64), (_mix(digests, 7) * sign.astype(np.uint64)).astype(np.uint32)
        width = self.count.shape[1]
        for table in range(_TABLES):
            cell = _mix(digests, self.third * _TABLES + table) % np.uint64(self.third) + np.uint64(table * self.third)
            at = row * width + cell.astype(np.int64)
            np.add.at(self.count.reshape(-1), at, sign.astype(np.int32))
            np.add.at(self.digest.reshape(-1), at, signed)
            np.add.at(self.check.reshape(-1), at, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be told: ``(row, digest, sign, row is now empty)``."""
        rows, digests, signs = [], [], []
        while True:
            row, cell = np.nonzero(np.abs(self.count) == 1)
            sign = self.count[row, cell].astype(np.int64)
            digest = self.digest[row, cell] * sign.astype(np.uint64)
            true = (_mix(digest, 7) * sign.astype(np.uint64)).astype(np.uint32) == self.check[row, cell]
            row, digest, sign = row[true], digest[true], sign[true]
            if not len(row):
                break
            order = np.lexsort((digest, row))
            row, digest, sign = row[order], digest[order], sign[order]
            new = np.r_[True, (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])]
            row, digest, sign = row[new], digest[new], sign[new]
            self.add(row, digest, -sign)
            rows.append(row), digests.append(digest), signs.append(sign)
        empty = ~(self.count.any(axis=1) | self.digest.any(axis=1))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return join(rows, np.int64), join(digests, np.uint64), join(signs, np.int64), empty

    def texts(self) -> list[str]:
        """Each sketch as base64 of its 14-byte cells."""
        cells = np.zeros(self.count.shape, [("count", "<u2"), ("digest", "<u8"), ("check", "<u4")])
        cells["count"], cells["digest"], cells["check"] = self.count.astype(np.uint16), self.digest, self.check
        return [base64.b64encode(row.tobytes()).decode() for row in cells]


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(s) for s in sets]
    return np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.uint64)])


def sketch_texts(sets: list[np.ndarray]) -> list[str]:
    """The fingerprint of each set of passage digests."""
    sketches = Sketches(len(sets), BASE_CELLS)
    sketches.add(*_flat(sets), 1)
    return sketches.texts()


def recovered(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that each pair of sets does not share, recovered by peeling.

    Returns ``(pair, digest, side)``, side being 1 for a digest of the left set and -1 for the right.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    waiting, cells = np.arange(len(left)), BASE_CELLS
    while len(waiting):
        failed = []
        step = max(1, _MAX_CELLS_AT_ONCE // cells)
        for part in (waiting[i : i + step] for i in range(0, len(waiting), step)):
            sketches = Sketches(len(part), cells)
            sketches.add(*_flat([left[i] for i in part]), 1)
            sketches.add(*_flat([right[i] for i in part]), -1)
            row, digest, side, empty = sketches.peel()
            whole = empty[row]
            found.append((part[row[whole]], digest[whole], side[whole]))
            failed.append(part[~empty])
        waiting, cells = np.concatenate(failed), cells * 2
    pair, digest, side = map(np.concatenate, zip(*found))
    return pair, digest, side


def differences(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many passages each pair of digest sets does not share."""
    return np.bincount(recovered(left, right)[0], minlength=len(left))


def differing_passages(left: str | None, right: str | None) -> tuple[list[str], list[str]]:
    """The passages that only the left and only the right of two versions has, in their order."""
    _, digests, sides = recovered([passage_digests(left)], [passage_digests(right)])
    only = lambda text, side: [p for p in _PASSAGES(text or "") if xxh64_intdigest(p) in side]
    return only(left, set(digests[sides == 1].tolist())), only(right, set(digests[sides == -1].tolist()))


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared passages over all passages of each pair, from 0 to 1; two empty sets are alike."""
    both = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    apart = differences(left, right)
    return np.where(both == 0, 1.0, (both - apart) / np.maximum(both + apart, 1))


class _Row(NamedTuple):
    place: int
    guest: bool
    id: int
    text: str


def with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(place, guest, id, text)``: runs of rows in id order, each ending with the next run's first.

    Ids are cut into ranges of similar size. Every text moves once, and only the first row of a
    range is sent twice: also, as a guest, to the range before it (from the first to the last).
    """
    spark = docs.sparkSession
    low = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(low)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("id", steps, 100 * ranges)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    # One row per range.
    firsts = sorted((r["id"], r["place"]) for r in rows.groupBy(range_of("id").alias("place")).agg(F.min("id").alias("id")).collect())
    before = {first: firsts[i - 1][1] for i, (first, _) in enumerate(firsts)}

    @F.pandas_udf("array<struct<place:int,guest:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(), side="right")
        return pd.Series([
            [{"place": p, "guest": False}] + ([{"place": before[i], "guest": True}] if i in before else [])
            for i, p in zip(ids, own.tolist())
        ])

    dealt = rows.withColumn("at", F.explode(places("id"))).select("at.place", "at.guest", "id", "text")
    return dealt.repartition("place").sortWithinPartitions("place", "guest", "id", "text")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edit of it that ends like the document after it.

    The edit replaces the last half of a text's code points by as many from the start of the next
    text in id order; the last document is followed by the first. Returns ``(id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``, the last two being
    the likeness to the edited and to the next text. A null text counts as empty. Rows that
    repeat an id follow each other by text; a null id comes first and is returned as null.
    """

    def compare(batches):
        held: list[_Row] = []
        for batch in batches:
            rows = held + [_Row(*r) for r in batch.itertuples(index=False)]
            held = rows[-1:]
            pairs = [(i, a, b.text) for i, (a, b) in enumerate(zip(rows, rows[1:])) if not a.guest]
            if not pairs:
                continue
            sets = [passage_digests(r.text) for r in rows]
            edits = [a.text[: len(a.text) - len(a.text) // 2] + after[: len(a.text) // 2] for _, a, after in pairs]
            own, edited = [sets[i] for i, _, _ in pairs], [passage_digests(t) for t in edits]
            yield pd.DataFrame({
                "id": [a.id for _, a, _ in pairs],
                "n_chars": [len(a.text) for _, a, _ in pairs],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edits],
                "fingerprint": sketch_texts(own),
                "edited_fingerprint": sketch_texts(edited),
                "near_edited": likeness(own, edited),
                "near_next": likeness(own, [sets[i + 1] for i, _, _ in pairs]),
            })

    schema = (
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    found = with_successors(docs, id_col, text_col).mapInPandas(compare, schema)
    return found.withColumn("id", F.nullif("id", F.lit(-(1 << 63)))).withColumnRenamed("id", id_col)
