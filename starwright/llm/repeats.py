"""Stretches of a text that repeat a short word sequence over and over, and the text without the repeats.

A suffix array over the words of a block of documents, with its longest common prefixes,
gives every interval of suffixes that share their first `depth` words.  If a suffix and the
one `depth` words behind it lie in different children of such an interval, the first of them
begins a square, `depth` words said twice, that can't be moved to the right.  Only the
suffixes of smaller children are tried, against the ranks of their neighbours at that
distance, so n words need no more than n log n trials, and no tree is built.  Squares moved
left as far as they go are the runs.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words handled at once; a longer document is a block of its own.
BLOCK_WORDS = 1 << 17
_TRIALS = 1 << 20


def suffix_ranks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of `codes` and its inverse, by doubling the length that is sorted.

    After the first round only suffixes that still equal another one are sorted again.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.empty(n, np.int64)
    slots, keys, length = np.arange(n), codes[order], 0
    while len(slots):
        begins = np.r_[True, keys[1:] != keys[:-1]]
        rank[order[slots]] = np.maximum.accumulate(np.where(begins, slots, 0))
        slots = slots[~(begins & np.r_[begins[1:], True])]
        length = max(1, 2 * length)
        open_ = order[slots]
        behind = np.where(open_ + length < n, rank[np.minimum(open_ + length, n - 1)] + 1, 0)
        keys = rank[open_] * (n + 1) + behind
        sorting = np.argsort(keys, kind="stable")
        order[slots], keys = open_[sorting], keys[sorting]
    return order, rank


def common_prefixes(codes: np.ndarray, order: np.ndarray) -> array:
    """Per place of the suffix array, how many words its suffix shares with the one before; 0 at both ends."""
    n = len(codes)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    before[codes[before] != codes] = -1
    text = array("q", np.r_[codes, -1].astype(np.int64).tobytes())
    shared, k = array("q", bytes(8 * n)), 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            k = 0
            continue
        k = k or 1
        while text[i + k] == text[j + k]:  # the two ends differ, so one of them stops at the mark
            k += 1
        shared[i] = k
        k -= 1
    return array("q", np.r_[np.frombuffer(shared, np.int64)[order], 0].tobytes())


def _intervals(shared: array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place with a common prefix: the place, and where its left and right child begin and end.

    Equal neighbours nest to the left, so two suffixes of one interval are parted once.
    """
    places, lefts, rights = array("q"), array("q"), array("q")
    stack: list[int] = []
    last = 0
    for i, depth in enumerate(shared):
        while stack and shared[stack[-1]] > depth:
            places.append(stack.pop())
            lefts.append(stack[-1] if stack else last)
            rights.append(i)
        if depth:
            stack.append(i)
        else:
            last = i
    return tuple(np.frombuffer(a, np.int64) for a in (places, lefts, rights))


def _squares(order: np.ndarray, rank: np.ndarray, shared: array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ends and periods of all squares that can't be moved to the right."""
    place, left, right = _intervals(shared)
    depth = np.frombuffer(shared, np.int64)[place]
    smaller_left = place - left <= right - place
    begin, size = np.where(smaller_left, left, place), np.where(smaller_left, place - left, right - place)
    low, high = np.where(smaller_left, place, left), np.where(smaller_left, right, place)
    total = np.cumsum(size)
    cut = 0
    while cut < len(size):
        end = max(cut + 1, int(np.searchsorted(total, (total[cut - 1] if cut else 0) + _TRIALS, "right")))
        part = np.repeat(np.arange(cut, end), size[cut:end])
        within = np.arange(len(part)) - np.repeat(total[cut:end] - size[cut:end] - (total[cut - 1] if cut else 0),
                                                  size[cut:end])
        first, period, lo, hi = order[begin[part] + within], depth[part], low[part], high[part]
        for one in (first, first - period):
            other = one + period if one is first else one
            known = (other >= 0) & (other < len(rank))
            there = rank[np.where(known, other, 0)]
            hit = known & (there >= lo) & (there < hi)
            yield one[hit] + 2 * period[hit], period[hit]
        cut = end


def _run_start(codes: np.ndarray, end: int, period: int) -> int:
    """The first word of the run with this end and period: its last square moved left as far as it goes."""
    start, step = end - 2 * period, 4 * period
    while start:
        low = max(0, start - step)
        differs = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, step = low, 2 * step
    return 0


def find_runs(codes: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run of at least `min_words` words and
    `min_repeats` periods (2 or more), by start and period."""
    if len(codes) < max(min_words, min_repeats):
        return []
    order, rank = suffix_ranks(codes)
    found = []
    for end, period in _squares(order, rank, common_prefixes(codes, order)):
        first = end - np.maximum(min_words, min_repeats * period)
        # Both ends of the shortest run that counts, and the word before the square, must keep the period.
        maybe = np.flatnonzero(first >= 0)
        for at in (first, end - 2 * period - 1):
            at = np.maximum(at[maybe], 0)
            maybe = maybe[(codes[at] == codes[at + period[maybe]]) | (min_repeats * period[maybe] == 2 * period[maybe])]
        found += zip(end[maybe].tolist(), period[maybe].tolist())
    runs, last_end, last_start = [], -1, 0
    for end, period in sorted(found):
        if end == last_end and end - 2 * period >= last_start:
            continue  # a multiple of the period just taken
        start = _run_start(codes, end, period)
        if end - start >= max(min_words, min_repeats * period):
            runs.append((start, end - start, period))
            last_end, last_start = end, start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _blocks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in blocks of whole texts."""
    block, size = [], 0
    for text in texts:
        words = text.encode("utf-8", "replace").split() if text else []
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def _collapse(block: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[dict]:
    """Runs and collapsed text of every document of a block."""
    codes, known = [], 0
    for words in block:  # no two documents share a code, so none is compared with another
        ids = dict(zip(dict.fromkeys(words), count(known)))
        codes.append(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
        known += len(ids)
    runs = find_runs(np.concatenate(codes), min_words, min_repeats)
    begin, k = 0, 0
    for words in block:
        mine = []
        while k < len(runs) and runs[k][0] < begin + len(words):
            mine.append((runs[k][0] - begin, *runs[k][1:]))
            k += 1
        begin += len(words)
        if mine:
            kept = np.ones(len(words), bool)
            for start, length, period in mine:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield {"runs": [dict(zip(("start", "length", "period"), r)) for r in mine],
               "collapsed": b" ".join(words).decode("utf-8")}


def collapse_repeats(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Per row: doc_id, the runs of its text, and the text with each run cut to its first period.

    Words are what ASCII white space separates, compared as they are.  A run is a stretch of
    at least `min_words` words and `min_repeats` times its smallest period (2 or more) in which
    words one period apart are equal, and which no neighbouring word continues.  `runs` holds
    (start, length, period) in words, by start and then period; `collapsed` the kept words,
    joined by single spaces.  A null or empty text has no runs and an empty collapsed text.
    Rows are judged one by one, so repeated ones each have a result, and other columns play no
    part.  Memory depends on the longest text, not on the number of rows.
    """
    if min_repeats < 2 or min_words < 1:
        raise ValueError("a run has at least one word and two periods")

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([row for block in _blocks(texts) for row in _collapse(block, min_words, min_repeats)],
                            columns=["runs", "collapsed"])

    return documents.select("doc_id", collapse("text").alias("_found")).select("doc_id", "_found.*")
