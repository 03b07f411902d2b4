"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton enumerates every vocabulary match of a text in one pass. Dynamic
programming over end positions carries only the best score and its number of pieces; of equally
good segmentations the one with the longer last piece wins, as in the tokenizer itself.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
_UNKNOWN_PENALTY = 10.0
_CHUNKS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class UnigramCounter:
    """A vocabulary of ``(piece, score)``; unknown characters count as their UTF-8 bytes.

    ``cache_size`` bounds the words whose count a worker remembers.
    """

    def __init__(self, pieces: list[tuple[str, float]], cache_size: int = 600_000):
        self.pieces = pieces
        self.cache_size = cache_size
        self._prepare()

    @classmethod
    def from_model_file(cls, path: str, **options) -> UnigramCounter:
        """The pieces and scores of a sentencepiece model, without control and byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in ids], **options)

    def _prepare(self) -> None:
        self._known: dict[str, int] = {}
        self._matches = ahocorasick.Automaton()
        for piece, score in self.pieces:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min((score for _, score in self.pieces), default=0.0) - _UNKNOWN_PENALTY
        self._single = {piece for piece, _ in self.pieces if len(piece) == 1}
        # No piece runs on into a further word, so words can be segmented one by one.
        self._by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in self.pieces) and SPACE in self._single

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def count_chunk(self, chunk: str) -> int:
        """Number of pieces of the best segmentation of a string in vocabulary spelling."""
        n = len(chunk)
        best = [0.0] + [None] * n
        pieces = [0] * (n + 1)
        matches = self._matches.iter(chunk)
        end, match = next(matches, (n, None))
        for at in range(n):
            top, count = None, 0
            while end == at:  # the longest match of an end position comes first
                length, score = match
                start = at + 1 - length
                total = best[start] + score
                if top is None or total > top:
                    top, count = total, pieces[start] + 1
                end, match = next(matches, (n, None))
            char = chunk[at]
            if char not in self._single:
                total = best[at] + self._unknown
                if top is None or total > top:
                    top, count = total, pieces[at] + len(char.encode())
            best[at + 1], pieces[at + 1] = top, count
        return pieces[n]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        spelled = SPACE + text.replace(" ", SPACE)
        if not self._by_word:
            return self.count_chunk(spelled)
        known, total = self._known, 0
        for chunk in _CHUNKS.findall(spelled):
            count = known.get(chunk)
            if count is None:
                count = self.count_chunk(chunk)
                if len(chunk) <= 64:  # longer ones hardly recur
                    if len(known) >= self.cache_size:
                        known.clear()
                    known[chunk] = count
            total += count
        return total


def token_count_column(spark, counter: UnigramCounter, text: Column) -> Column:
    """Unigram tokens of each whole text as bigint; 0 for null and empty texts."""
    shared = spark.sparkContext.broadcast(counter)  # as large as the vocabulary, whatever the input

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.count).astype("int64")

    return count(text)
