"""Find passages that repeat back to back, such as a loop of the same few words or lines.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words: equal stretches get
equal names, and the names of one length come from pairs of names of half that length. Where a
stretch next occurs no further on than its own length, the distance is a period of the text
between; starts in a row with the same distance form one run, which ends where the distance
changes. Stretches that occur once can't be part of longer repeats and are left out of later
rounds, so ordinary prose is done after a few of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WORDS_AT_ONCE = 300_000  # short texts share one dictionary; their names differ by text


def _next_equal(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start the distance to the next one of the same name (0: none), and whether the
    name occurs more than once."""
    order = np.argsort(names, kind="stable")  # starts ascend, so they do within a name
    same = names[order[1:]] == names[order[:-1]]
    distance = np.zeros(len(names), np.int64)
    distance[order[:-1][same]] = (starts[order[1:]] - starts[order[:-1]])[same]
    again = np.zeros(len(names), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return distance, again


def find_runs(words: np.ndarray, min_repeats: int = 4, min_words: int = 6) -> np.ndarray:
    """Rows ``(start, end, period)`` of all maximal runs in an array of word numbers.

    A run has its smallest period, at least ``min_repeats`` (3 or more) times that many words,
    and ``min_words`` or more. Rows are in order of start, then period.
    """
    if min_repeats < 3:  # the stretch that finds a period may be nearly twice as long
        raise ValueError("runs are found from three repeats on")
    n = len(words)
    starts, names, size = np.arange(n), np.asarray(words, np.int64), 1
    found = [np.zeros((0, 3), np.int64)]
    while len(starts) > 1:
        distance, again = _next_equal(names, starts)
        # Shorter periods were found with shorter stretches.
        near = np.flatnonzero((distance <= size) & (distance > size // 2))
        if len(near):
            at, period = starts[near], distance[near]
            first = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(period) != 0)))
            last = np.concatenate((first[1:], [True]))
            found.append(np.stack((at[first], at[last] + period[last] + size, period[first]), axis=1))
        at_start = np.full(n + size, -1, np.int64)
        at_start[starts[again]] = np.unique(names[again], return_inverse=True)[1]
        starts = starts[again]
        left, right = at_start[starts], at_start[starts + size]
        starts, left, right = (x[right >= 0] for x in (starts, left, right))
        names, size = left * n + right, 2 * size
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(min_words, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _in_groups(texts: pd.Series):
    """The word lists of the texts, in groups of about ``_WORDS_AT_ONCE`` words."""
    group, total = [], 0
    for text in texts:
        words = (text or "").encode().split()  # on spaces, tabs and line ends, as of ASCII
        if group and total + len(words) > _WORDS_AT_ONCE:
            yield group
            group, total = [], 0
        group.append(words)
        total += len(words)
    if group:
        yield group


def repeats_column(text: Column, min_repeats: int = 4, min_words: int = 6) -> Column:
    """A struct ``(n_words, runs, collapsed)`` for each whole text.

    ``runs`` lists ``(start, length, period)`` in words, numbered from 0, by start and period.
    ``collapsed`` is the text with one copy of every repeat: the words of a run after its first
    period go, and single spaces join the rest. Words are split at ASCII white space and compared
    exactly. Null and empty texts have no words, no runs and an empty ``collapsed``.
    """

    @F.pandas_udf("n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for group in _in_groups(texts):
            numbers: dict[bytes, int] = {}
            bounds = np.cumsum([0] + [len(words) for words in group])
            flat = np.fromiter((numbers.setdefault(w, len(numbers)) for words in group for w in words), np.int64, bounds[-1])
            owner = np.repeat(np.arange(len(group)), np.diff(bounds))
            runs = find_runs(owner * max(1, len(numbers)) + flat, min_repeats, min_words)
            cuts = np.searchsorted(runs[:, 0], bounds)
            for k, words in enumerate(group):
                own = (runs[cuts[k] : cuts[k + 1]] - [bounds[k], bounds[k], 0]).tolist()
                if own:
                    keep = np.ones(len(words), bool)
                    for start, end, period in own:
                        keep[start + period : end] = False
                    kept = b" ".join(words[i] for i in np.flatnonzero(keep).tolist())
                else:
                    kept = b" ".join(words)
                listed = [{"start": a, "length": b - a, "period": p} for a, b, p in own]
                out.append((len(words), listed, kept.decode()))
        return pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])

    return find(text)
