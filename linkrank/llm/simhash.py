"""SimHash near-duplicates by multi-index hashing.

A text's fingerprint takes each bit by majority over the hashes of its word shingles. Two
fingerprints within ``2 * r + 1`` differing bits agree on one of their two 32-bit halves up to
``r`` bits, so every fingerprint is filed under its own halves and looked up under all halves
in their small Hamming balls; only those that meet are compared in full.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.operators.components import connected_components
from linkrank.session import shared_dir

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a whole text; 0 without a word.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Shingles count as
    often as they occur; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    # Every byte of a lane counts one bit position, over 255 hashes at most before it is summed up.
    lanes = np.add.reduceat((hashes >> _SHIFTS) & _LANES, np.arange(0, n, 255), axis=1)
    counts = lanes.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1)
    return int(np.packbits(counts.T * 2 > n, bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as bigint, holding the unsigned value's 64 bits."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprint(text)


def _ball(radius: int, bits: int = 32) -> list[int]:
    """Masks that flip up to ``radius`` of the low ``bits`` bits, the empty mask first."""
    return [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``, a < b: all pairs of distinct values of column ``fp`` within ``max_bits`` bits.

    No fingerprint has more than a fixed number of others so close (43,744 for three bits), so
    the pairs grow in proportion to the distinct fingerprints, however many texts share them.
    """
    halves = F.array(F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fp", 32).alias("bits")),
                     F.struct(F.lit(1).alias("half"), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)).alias("bits")))
    filed = fingerprints.select("fp", F.explode(halves).alias("h")).select("fp", "h.half", "h.bits")
    masks = F.array(*(F.lit(m).cast("bigint") for m in _ball(max_bits // 2)))
    probes = (
        filed.select(F.col("fp").alias("other"), "half", "bits", F.explode(masks).alias("mask"))
        .select("other", "half", F.col("bits").bitwiseXOR(F.col("mask")).alias("bits"))
    )
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    met = filed.hint("merge").alias("f").join(
        probes.alias("p"),
        (F.col("f.half") == F.col("p.half")) & (F.col("f.bits") == F.col("p.bits")) & (F.col("fp") < F.col("other")) & near,
    )
    return met.select(F.col("fp").alias("a"), F.col("other").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fp, component)`` of every row: its fingerprint and the lowest id of its group.

    Rows belong together when a chain of fingerprints, each within ``max_bits`` bits of the next,
    joins them. Texts without a word (null, empty, blank) have fingerprint 0 and form a group like
    any other. Equal fingerprints are compared once, whatever the number of rows that share them.
    Rows with a null id keep their fingerprint and group; repeated rows are kept. All joins meet
    in shuffles: broadcasts of fingerprints would fill the driver's memory as the corpus grows.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), simhash_column(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("id").alias("low"))
    groups = connected_components(close_fingerprints(distinct, max_bits), "a", "b")
    chained = distinct.join(groups.withColumnRenamed("id", "fp").hint("merge"), "fp", "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("root")
    )
    lowest = chained.groupBy("root").agg(F.min("low").alias("component"))
    named = chained.join(lowest.hint("merge"), "root").select("fp", "component")
    return rows.join(named.hint("merge"), "fp").select("id", "fp", "component")
