"""Language identification with error-correcting output codes.

Each language gets a binary codeword. One binary classifier per codeword bit weighs hashed letter
trigrams; a text's bit margins are decoded to the language whose codeword loses least, each bit
weighted by how well its classifier separates its two sides. A wrong bit or two therefore does
not change the answer, and a small gap to the runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 15  # hashed trigrams
_HAS_LETTER = regex.compile(r"\p{L}")  # digits such as Ⅷ or ½ are no letters
# Bytes as the classifiers see them: a-z and bytes of non-ASCII letters stay, the rest is a space.
_BYTES = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in the lower-cased whole text."""
    b = _BYTES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    grams = (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)
    blank = (b[:-2] == 32) & (b[1:-1] == 32)
    return np.bincount(grams[~blank] >> np.uint32(17), minlength=FEATURES)


def codewords(n: int) -> np.ndarray:
    """One row of bits per class: every split of few classes, Hadamard columns for many.

    Two rows differ in about half of their bits.
    """
    if n <= 6:
        columns = [[(split >> i) & 1 for i in range(n)] for split in range(1, 1 << (n - 1))] if n else []
    else:
        size = 1 << (n - 1).bit_length()
        columns = [[(i & j).bit_count() & 1 for i in range(n)] for j in range(1, size)]
    return np.array(columns, np.int8).reshape(len(columns), n).T


@dataclass
class LanguageModel:
    """Languages, their codewords, and per codeword bit the trigram weights and reliability."""

    languages: list[str]
    codes: np.ndarray  # languages x bits, 0 or 1
    weights: np.ndarray  # trigrams x bits
    reliability: np.ndarray  # bits, sums to 1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how clearly it leads (0: tied with the runner-up, 1: alone)."""
        if not self.languages or text is None or not _HAS_LETTER.search(text):
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        margins = counts[seen] @ self.weights[seen]
        signs = self.codes * 2.0 - 1.0
        losses = np.logaddexp(0.0, -signs * margins) @ self.reliability
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float(-np.expm1(losses[best] - losses[second]))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_per_language: int = 1000) -> LanguageModel:
    """Fit the classifiers on about ``sample_per_language`` labelled texts of each language.

    The sample is chosen by a hash of the text, so it does not depend on the partitioning; its
    size bounds the training cost whatever the input. Rows with a null text or language are left
    out, as are those labelled ``und``. With no labelled row every prediction is ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna().where(F.col("lang") != UNKNOWN)
    marked = rows.withColumn("mark", F.xxhash64("text"))
    # Hashes are spread evenly, so a share of their range is a share of the distinct texts. Copies
    # of one text count once, so a text repeated everywhere cannot fill the sample.
    shares = marked.groupBy("lang").agg((sample_per_language / F.approx_count_distinct("mark")).alias("share"))
    chosen = (
        marked.join(F.broadcast(shares), "lang")  # one row per language
        .where(F.col("mark").cast("double") / 2.0**64 + 0.5 < F.col("share"))
        .dropDuplicates(["lang", "mark"])
        .select("lang", "text")
    )

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = trigram_counts(text)
                # Long texts weigh no more than others.
                totals[lang] = totals.get(lang, 0) + counts / max(1, counts.sum())
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": seen, "share": total[seen]})

    # At most one row per language and trigram, whatever the input.
    table = (
        chosen.mapInPandas(count, "lang string, gram int, share double")
        .groupBy("lang", "gram").agg(F.sum("share").alias("share")).toPandas()
    )
    languages = sorted(table["lang"].unique())
    share = np.full((len(languages), FEATURES), 1e-3)
    rows_of = {lang: i for i, lang in enumerate(languages)}
    np.add.at(share, (table["lang"].map(rows_of).to_numpy(int), table["gram"].to_numpy(int)), table["share"].to_numpy(float))
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((FEATURES, codes.shape[1]))
    reliability = np.zeros(codes.shape[1])
    for bit in range(codes.shape[1]):
        one, zero = (share[codes[:, bit] == side].mean(axis=0) for side in (1, 0))
        weights[:, bit] = np.log(one / zero)
        reliability[bit] = ((one - zero) * weights[:, bit]).sum()
    return LanguageModel(languages, codes, weights, reliability / max(reliability.sum(), 1e-12))


def has_letter_column(text: Column) -> Column:
    """Whether each text has a letter, without which no language can be told; false for null."""

    @F.pandas_udf("boolean")
    def has_letter(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t is not None and bool(_HAS_LETTER.search(t))).astype(bool)

    return has_letter(text)


def language_column(spark, model: LanguageModel, text: Column, ambiguous_below: float = 0.5) -> Column:
    """A struct ``(lang_pred, score, ambiguous)`` for each whole text.

    ``und`` with score 0 stands for a null text and for a text without a letter.
    """
    shared = spark.sparkContext.broadcast(model)  # grows with the number of languages only

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])
        return found.assign(ambiguous=found["score"] < ambiguous_below)

    return predict(text)
