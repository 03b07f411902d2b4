"""Secret scans: fixed credential patterns and sliding-window Shannon entropy.

The fixed patterns find assigned passwords and tokens, access key ids and long hexadecimal runs.
Beside them, every other long string of key-like characters is scanned with a sliding window
whose entropy is kept up to date from two changed counts per step; windows that look random for
their character class are reported unless an allow-list rule explains them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Bits per character from which a window of 20 looks random, by character class.
_MIN_ENTROPY = {"hex": 3.0, "base64": 3.7}
_CLASSES = {
    "hex": re.compile(r"[0-9A-Fa-f]+"),
    "base64": re.compile(r"[A-Za-z0-9+/_=-]+"),
}
_PART = r"(?:[A-Za-z]{1,15}[0-9]{1,4}(?![A-Za-z0-9])|[A-Za-z]++(?![0-9])|[0-9]++(?![A-Za-z]))"
# Strings that look random but are public by nature.
_ALLOWED = [
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUIDs
    # Words, numbers and words with a short number, alone or joined as in web addresses and paths.
    re.compile(rf"(?:{_PART}?+[-_/]++)*+{_PART}?+"),
]
# Alphabets and samples inside a string; what stands beside them is scanned like any other.
_SAMPLES = re.compile(
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|(?:abcdefghij(?:klmnopqrstuvwxyz)?|0123456789)+|EXAMPLE", re.I
)


class Span(NamedTuple):
    """A finding: code point offsets, end exclusive."""

    start: int
    end: int
    kind: str


_BASE_KINDS = {"assign": 0, "access": 1, "hex": 2}


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then kind. Kinds may overlap each other."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        spans += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [Span(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [Span(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s.start, _BASE_KINDS[s.kind]))


def random_windows(run: str, min_entropy: float) -> list[tuple[int, int]]:
    """Merged ranges of ``run`` covered by 20-character windows of at least ``min_entropy`` bits."""
    if len(run) < WINDOW:
        return []
    gain = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]
    counts = Counter(run[:WINDOW])
    total = sum(gain[c] for c in counts.values())  # entropy = log2(window) - total / window
    limit = (math.log2(WINDOW) - min_entropy) * WINDOW + 1e-9
    found: list[tuple[int, int]] = []
    for start in range(len(run) - WINDOW + 1):
        if start:
            old, new = run[start - 1], run[start + WINDOW - 1]
            if old != new:
                total += gain[counts[old] - 1] - gain[counts[old]] + gain[counts[new] + 1] - gain[counts[new]]
                counts[old] -= 1
                counts[new] += 1
        if total <= limit:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], start + WINDOW)
            else:
                found.append((start, start + WINDOW))
    return found


def entropy_spans(text: str) -> list[Span]:
    """Random-looking stretches of key-like strings, named after their character class."""
    spans = []
    for m in _CANDIDATE.finditer(text):
        run = m[0]
        if any(rule.fullmatch(run) for rule in _ALLOWED):
            continue
        kind = next(k for k, chars in _CLASSES.items() if chars.fullmatch(run))
        at = 0
        for stop, after in [*(s.span() for s in _SAMPLES.finditer(run)), (len(run), len(run))]:
            offset = m.start() + at
            spans += [Span(offset + a, offset + b, f"{kind}_entropy") for a, b in random_windows(run[at:stop], _MIN_ENTROPY[kind])]
            at = after
    return spans


def _is_plain(text: str, rest: Span, before_name: bool) -> bool:
    """Whether the rest of a random stretch is a word or, before an assignment, part of its name."""
    part = text[rest.start : rest.end]
    bare = part.strip("+/_=-")
    if not bare or any(rule.fullmatch(bare) for rule in _ALLOWED):
        return True
    return before_name and not random_windows(part, _MIN_ENTROPY[rest.kind.removesuffix("_entropy")])


def _outside(text: str, spans: list[Span], base: list[Span]) -> list[Span]:
    """What the fixed-pattern matches leave of the entropy spans, both by start, in one sweep."""
    found, first = [], 0
    ends = list(accumulate((b.end for b in base), max))  # how far the matches up to each one extend
    for span in spans:
        while first < len(base) and ends[first] <= span.start:
            first += 1
        at, i = span.start, first
        while i < len(base) and base[i].start < span.end:
            if base[i].start > at:
                rest = Span(at, base[i].start, span.kind)
                if not _is_plain(text, rest, base[i].kind == "assign"):
                    found.append(rest)
            at = max(at, base[i].end)
            i += 1
        rest = Span(at, span.end, span.kind)
        if at < span.end and (rest == span or not _is_plain(text, rest, False)):
            found.append(rest)
    return found


def find_secrets(text: str | None) -> list[Span]:
    """All findings by start; entropy spans are cut where fixed-pattern matches overlap them."""
    if not text:
        return []
    base = base_spans(text)
    more = _outside(text, entropy_spans(text), base)
    return sorted(base + more, key=lambda s: s.start) if more else base


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every finding replaced by ``mark``; overlapping findings become one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], mark]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


def secrets_column(text: Column) -> Column:
    """Findings of each whole text as an array of ``(start, end, kind)``; null and empty: none."""

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [s._asdict() for s in find_secrets(t)])

    return find(text)


def redacted_column(text: Column) -> Column:
    """Each text with its secrets replaced; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return clean(text)
