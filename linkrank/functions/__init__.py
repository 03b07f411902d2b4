"""Column expressions used by the operators."""

from linkrank.functions.text import (
    parse_int64,
    percent,
    percent_label,
    report_line,
    space_words,
    tokens,
)

__all__ = ["parse_int64", "percent", "percent_label", "report_line", "space_words", "tokens"]
