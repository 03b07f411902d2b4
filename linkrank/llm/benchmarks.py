"""Find passages of test questions and answers inside documents.

A passage is a window of consecutive words of an item, or the whole item if it is shorter. All
passages stand in one Aho-Corasick automaton, which reads each normalised document once. What it
finds is mapped back to offsets in the original text, so that passages can be cut out or shown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import fresh_dir

_SPACE = 32
_SPANS = "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"
# Words are runs of ASCII letters and digits and of anything beyond ASCII; A-Z become a-z.
_NORMAL = bytes(
    b + 32 if chr(b).isupper() else b if chr(b).isalnum() else _SPACE for b in range(128)
) + bytes(range(128, 256))


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as they are compared."""
    return (text or "").encode().translate(_NORMAL).split()


class PassageIndex:
    """The automaton over the passages of ``(item id, words)`` pairs, built once per worker."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.items, self.window = items, window
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window, "_automaton": None}

    def _build(self) -> ahocorasick.Automaton:
        owners: dict[bytes, tuple[int, set]] = {}
        for item, words in self.items:
            for i in range(max(1, len(words) - self.window + 1)):
                part = words[i : i + self.window]
                owners.setdefault(b" ".join(part), (len(part), set()))[1].add(item)
        automaton = ahocorasick.Automaton()
        for passage, owned in owners.items():
            automaton.add_word(f" {passage.decode('latin-1')} ", owned)  # one character a byte
        automaton.make_automaton()
        return automaton

    def scan(self, words: list[bytes]) -> tuple[set, np.ndarray]:
        """The items with a passage among ``words``, and for each word whether a passage covers it."""
        if self._automaton is None and self.items:
            self._automaton = self._build()
        if not self.items or not words:
            return set(), np.zeros(len(words), bool)
        line = b" " + b" ".join(words) + b" "
        found, ends, lengths = set(), [], []
        for end, (length, items) in self._automaton.iter(line.decode("latin-1")):
            found |= items
            ends.append(end)
            lengths.append(length)
        change = np.zeros(len(words) + 1, np.int64)
        if ends:
            last = np.searchsorted(np.flatnonzero(np.frombuffer(line, np.uint8) == _SPACE), ends)
            np.add.at(change, last - lengths, 1)
            np.add.at(change, last, -1)
        return found, np.cumsum(change[:-1]) > 0


def _stretches(mask: np.ndarray) -> np.ndarray:
    """``[start, end)`` of every stretch of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))).reshape(-1, 2)


def original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Stretches of hit words as word numbers and as code points of the original text."""
    raw = text.encode()
    words = _stretches(np.frombuffer(raw.translate(_NORMAL), np.uint8) != _SPACE)
    # Every byte but the continuation bytes of UTF-8 begins a code point.
    points = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [
        {"first_word": int(a), "end_word": int(b), "start": int(points[words[a, 0]]), "end": int(points[words[b - 1, 1]])}
        for a, b in _stretches(hit)
    ]


def _indexes(items: Iterable, window: int, most: int) -> Iterator[PassageIndex]:
    """Indexes of at most ``most`` passages each, or of one longer item; at least one index."""
    block, passages = [], 0
    for item, text in items:
        words = normal_words(text)
        count = max(1, len(words) - window + 1)
        if block and passages + count > most:
            yield PassageIndex(block, window)
            block, passages = [], 0
        if words:
            block.append((item, words))
            passages += count
    yield PassageIndex(block, window)


def _scan_udf(shared):
    """Look for the passages of a broadcast index; what earlier passes found is added."""

    @F.pandas_udf(f"n_words bigint, items array<string>, spans {_SPANS}")
    def scan(texts: pd.Series, items: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, known, covered in zip(texts, items, spans):
            words = normal_words(text)
            ids, hit = shared.value.scan(words)
            for span in covered if covered is not None else ():
                hit[span["first_word"] : span["end_word"]] = True
            ids = sorted((ids | set(known if known is not None else ())) - {None})
            out.append((len(words), ids, original_spans(text, hit) if hit.any() else []))
        return pd.DataFrame(out, columns=["n_words", "items", "spans"])

    return scan


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    passages_per_pass: int = 100_000,
) -> DataFrame:
    """``(id, n_words, items, spans)`` for every document: which test items it quotes, and where.

    ``items`` are the sorted ids, as text, of the items with a passage in the document. ``spans``
    are the stretches of words covered by passages, as ``first_word`` to ``end_word`` and as code
    points ``start`` to ``end`` of the text, ends exclusive.

    Every task holds the passages of one pass, about 2 KB each. More test items than that are
    looked for in further passes, with the findings so far written out in between. Null and empty
    texts have no words. An item without words is never found; one with a null id covers words
    but isn't listed; an id counts once however many rows have it. Documents that repeat, or
    share an id, each give their row. Other columns of both tables are ignored.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.lit(None).cast("array<string>").alias("items"), F.lit(None).cast(_SPANS).alias("spans"),
    )
    rows = items.select(F.col(item_col).cast("string"), item_text_col).toLocalIterator()
    for number, index in enumerate(_indexes(rows, window, passages_per_pass)):
        if number:
            out = fresh_dir(spark, "passages")
            found.write.parquet(out)
            found = spark.read.parquet(out)
        scan = _scan_udf(spark.sparkContext.broadcast(index))
        found = found.select("id", "text", scan("text", "items", "spans").alias("_r")).select("id", "text", "_r.*")
    return found.select("id", "n_words", "items", "spans")
