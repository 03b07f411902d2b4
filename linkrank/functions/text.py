"""Column expressions for splitting, parsing and labelling text.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.split()`` treats as whitespace, as a Java/RE2 character-class body:
# tab, line feed, vertical tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, next line U+0085, no-break space U+00A0, Ogham space mark U+1680,
# the spaces U+2000-U+200A, line and paragraph separators U+2028 and U+2029,
# narrow no-break space U+202F, medium mathematical space U+205F and ideographic space U+3000.
WHITESPACE_CLASS = (
    r"\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# A maximal run of whitespace: one token separator.
SEPARATOR_PATTERN = "[" + WHITESPACE_CLASS + "]+"

# An optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Characters trimmed from both ends of a number line before it is parsed.
NUMBER_TRIM = " \t\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Split on runs of Unicode whitespace, as ``str.split()`` does; never yields empty tokens.

    Splitting at separator runs leaves an empty piece only before leading or after trailing
    whitespace (or for an empty line); those pieces are removed.
    """
    return F.array_remove(F.split(_col(c), SEPARATOR_PATTERN, -1), "")


def space_words(c: Column | str) -> Column:
    """Split at every single space, keeping empty words, as ``str.split(' ')`` does."""
    return F.split(_col(c), " ", -1)


def parse_int64(c: Column | str) -> Column:
    """Parse a trimmed signed decimal integer that fits 64 bits; null for anything else."""
    trimmed = F.btrim(_col(c), F.lit(NUMBER_TRIM))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def percent(rank: Column | str, places: int = 2) -> Column:
    """``rank * 100`` rounded half-even to ``places`` decimals."""
    return F.bround(_col(rank) * 100.0, places)


def percent_label(pct: Column | str, places: int = 2) -> Column:
    """Shortest decimal text of a rounded percentage followed by '%': 17.54%, 25.0%, 0.5%.

    The value is first written with exactly ``places`` decimals, then trailing zeros are dropped,
    keeping at least one digit after the point.
    """
    fixed = _col(pct).cast(f"decimal(38,{places})").cast("string")
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    text = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.concat(text, F.lit("%"))


def report_line(position: Column | str, name: Column | str, rank: Column | str) -> Column:
    """``f'{position:2d}: {name:12}, {rank:.12f}'``: padded, never truncated."""
    return F.format_string("%2d: %-12s, %.12f", _col(position), _col(name), _col(rank))
