"""Find and collapse stretches of text that repeat themselves over and over.

A run is a stretch of consecutive words with a smallest period that no
neighbouring word continues, such as the same menu printed forty times.  Runs
are found in the sorted suffixes of the texts.  Suffixes that share exactly
their first ``d`` words form two sides of an interval of the sorted order, and
for each suffix on the smaller side the one ``d`` words before or after it is
looked up: if it stands on the other side, the text holds a square, the same
``d`` words twice, that cannot move right.  Moved left as far as it goes, it
covers the whole run.  Intervals are found from the array of common prefix
lengths; no tree is built.

Some hundred texts share one array.  Their words are kept apart, so that
suffixes of different texts have no common prefix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from pkgtrace.llm.columns import with_text_columns

MIN_WORDS = 24
MIN_REPEATS = 3
WORDS_AT_ONCE = 200_000
LOOKUPS_AT_ONCE = 2_000_000
SCHEMA = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def prefix_names(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Names of the first 1, 2, 4, ... symbols of each suffix; equal for equal prefixes.

    Names are places in the sorted order, so that the last ones, all different,
    are the places of the suffixes.  No suffix may be the start of another.
    """
    order = np.argsort(symbols)
    key, at = symbols[order], np.arange(len(symbols))
    names, width = np.empty(len(symbols), np.int64), 0
    while True:
        new = np.r_[True, key[1:] != key[:-1]]
        first = at[new][np.cumsum(new) - 1]
        names[order] = first
        yield names.astype(np.int32)
        shared = ~(new & np.r_[new[1:], True])
        order, first, at = order[shared], first[shared], at[shared]
        if not len(order):
            return
        width = 2 * width or 1
        key = first * len(symbols) + names[order + width]
        moved = np.argsort(key)
        order, key = order[moved], key[moved]


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """Number of equal symbols from positions ``a`` and ``b`` on, or right before them."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        step = 1 << k
        x, y = (a - length - step, b - length - step) if backwards else (a + length, b + length)
        length += step * ((levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)]) & (np.minimum(x, y) >= 0))
    return length


def interval_edges(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place: the last earlier one with a smaller value, and the first later one without a greater."""
    values = common.tolist()
    before, after, rising = [0] * len(values), [len(values)] * len(values), []
    for i, value in enumerate(values):
        while rising and values[rising[-1]] >= value:
            after[rising.pop()] = i
        if rising:
            before[i] = rising[-1]
        rising.append(i)
    return np.array(before, np.int64), np.array(after, np.int64)


def last_squares(order: np.ndarray, place: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and half length of all squares that cannot move right.

    ``order`` are suffixes as sorted, ``place`` is its inverse (-1: not in it)
    and ``common`` the length that each suffix shares with the one before.
    """
    before, after = interval_edges(common)
    border = np.flatnonzero(common)
    before, after = before[border], after[border]
    left_is_smaller = border - before < after - border
    start, end = np.where(left_is_smaller, before, border), np.where(left_is_smaller, border, after)
    other_start, other_end = np.where(left_is_smaller, border, before), np.where(left_is_smaller, after, border)
    sizes = end - start
    done = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(done, np.arange(0, sizes.sum() + LOOKUPS_AT_ONCE, LOOKUPS_AT_ONCE))
    for part in map(slice, cuts[:-1], cuts[1:]):
        times = sizes[part]
        if not len(times):
            continue
        suffix = order[np.arange(times.sum()) + np.repeat(start[part] - done[part] + done[part][0], times)]
        depth, low, high = (np.repeat(x[part], times) for x in (common[border], other_start, other_end))
        for other in (suffix + depth, suffix - depth):
            at = place[np.clip(other, 0, len(place) - 1)]
            square = (at >= low) & (at < high) & (other >= 0) & (other < len(place))
            yield np.minimum(suffix, other)[square], depth[square]


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs of at least ``min_words`` words and ``min_repeats`` periods."""
    none = np.zeros((0, 4), np.int64)
    numbers: dict[bytes, int] = defaultdict(count(1).__next__)
    if not texts:
        return none
    ends = np.cumsum([len(words) + 1 for words in texts])
    symbols = np.zeros(ends[-1], np.int64)  # 0 ends each text
    for words, end in zip(texts, ends):
        symbols[end - 1 - len(words):end - 1] = [numbers[w] for w in words]
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    symbols += text_of * (len(numbers) + 1)
    # Words of a run stand again one period on, all but those of the last period.
    least = min_words - min_words // min_repeats
    levels = list(prefix_names(symbols))
    if 1 << len(levels) <= least:
        return none
    repeated = np.bincount(levels[least.bit_length() - 1], minlength=len(symbols))[levels[least.bit_length() - 1]] > 1
    wanted = np.isin(text_of, np.unique(text_of[repeated]))
    order = np.empty(len(symbols), np.int64)
    order[levels[-1]] = np.arange(len(symbols))
    order = order[wanted[order]]
    place = np.full(len(symbols), -1)
    place[order] = np.arange(len(order))
    common = np.r_[0, common_length(levels, order[:-1], order[1:])]
    runs = [none]
    for start, period in last_squares(order, place, common):
        moved = common_length(levels, start, start + period, backwards=True)
        long = moved + 2 * period >= np.maximum(min_words, min_repeats * period)
        start, moved, period = start[long], moved[long], period[long]
        first = start - moved
        runs.append(np.column_stack([text_of[first], first, moved + 2 * period, period]))
    found = np.concatenate(runs)
    found = found[np.lexsort(found.T[::-1])]
    smallest = np.r_[True, (found[1:, :3] != found[:-1, :3]).any(axis=1)][:len(found)]
    found = found[smallest]
    found[:, 1] -= np.r_[0, ends][found[:, 0]]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that any run repeats: all its words after the first period."""
    repeated = np.zeros(len(words), bool)
    for start, length, period in runs.tolist():
        repeated[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~repeated)]


def collapse_runs(docs: DataFrame, carry=("doc_id",), text_col: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``carry`` columns, ``n_words``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists the runs of at least ``min_words`` words and ``min_repeats``
    periods by start, then period; words are counted from 0 and stand between
    ASCII blanks.  ``collapsed`` joins the words that no run repeats with one
    blank each.  Null, empty and blank texts have no words and no runs.  Rows
    are handled each by itself, repeated ones too.  Carried columns with the
    names of new ones are replaced.
    """
    def compute(texts: list[str]) -> dict[str, object]:
        split = [text.encode().split() for text in texts]
        found: list[np.ndarray] = []
        done = 0
        while done < len(split):
            size, end = len(split[done]), done + 1
            while end < len(split) and size + len(split[end]) <= WORDS_AT_ONCE:
                size, end = size + len(split[end]), end + 1
            runs = find_runs(split[done:end], min_words, min_repeats)
            cuts = np.searchsorted(runs[:, 0], np.arange(1, end - done))
            found += np.split(runs[:, 1:], cuts)
            done = end
        return {"n_words": [len(words) for words in split],
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found],
                "collapsed": [b" ".join(collapse(w, r) if len(r) else w).decode() for w, r in zip(split, found)]}

    return with_text_columns(docs, compute, SCHEMA, carry, text_col)
