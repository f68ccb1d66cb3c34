"""Stretches of words that repeat with a period, found through suffix arrays.

Words in a stretch are equal to those one period before. A maximal stretch is a
run; its last square (two copies of one period) is followed by a word that
breaks the period. In the suffix array both halves of such a square start in
one LCP interval, whose depth is the period, but in different children of it.
So for each interval the suffixes of all children but the largest are looked up
one depth ahead and one depth back in the inverse suffix array. Squares found
are then rotated to the left as far as the period holds, which gives the run.

A run of 24 words or more with three copies of its period holds some 16 words
twice, so texts without such a repeat need no suffix array. The others of a
block share one array, in which suffixes of different texts never meet.

Defined cases: words are unbroken runs of anything but space and the control
characters from tab to carriage return; a NULL text has no words; rows that
share an id are judged each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.encoding import text_blocks

#: A run has at least this many words and copies of its period.
LEAST_WORDS, LEAST_COPIES = 24, 3

#: Texts searched together.
BLOCK_ROWS = 2_000

RUNS = "runs array<struct<start long, length long, period long>>"

_U = np.uint64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after the other, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    limits = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return words.filter(pa.array(real)), np.diff(np.append(0, np.cumsum(real))[limits])


def may_repeat(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which texts may hold some window twice that every run holds twice."""
    # A run and its copy one period on share at least this many words.
    window = min(max(LEAST_WORDS - q, (LEAST_COPIES - 1) * q) for q in range(1, LEAST_WORDS + 1))
    span, state = 1, codes.astype(_U) * _U(0x9E3779B97F4A7C15) + _U(1)
    while 2 * span <= window:
        ahead = np.append(state[span:], np.zeros(min(span, len(state)), _U))
        state = (state ^ (state >> _U(29))) * _U(0xBF58476D1CE4E5B9) + (ahead ^ (ahead >> _U(32))) * _U(0x94D049BB133111EB)
        span *= 2
    owner, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(codes))
    whole = place + span <= np.cumsum(sizes)[owner]
    keys = np.sort(((state ^ (state >> _U(31))) * _U(0xD6E8FEB86659FD93) & ~_U(0xFFFF) | owner.astype(_U) & _U(0xFFFF))[whole])
    twice = np.zeros(1 << 16, bool)
    twice[(keys[1:][keys[1:] == keys[:-1]] & _U(0xFFFF)).astype(np.int64)] = True
    return twice[np.arange(len(sizes)) & 0xFFFF]


class SuffixArray:
    """Sorted suffixes of several texts, text by text, with equality of stretches by doubling."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        n = len(codes)
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.end = np.cumsum(sizes)[self.text]
        self.begin = self.end - sizes[self.text]
        place = np.arange(n)
        rank = np.unique(self.text * (int(codes.max()) + 1) + codes, return_inverse=True)[1]
        #: ranks[j] orders the stretches of 2**j words, cut off at the end of their text.
        self.ranks = [rank.astype(np.int32)]
        while int(rank.max()) < n - 1:
            ahead = place + (1 << (len(self.ranks) - 1))
            follows = np.where(ahead < self.end, rank[np.minimum(ahead, n - 1)] + 1, 0)
            keys = rank.astype(np.int64) * (n + 1) + follows
            order = np.argsort(keys, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.append(0, np.cumsum(np.diff(keys[order]) != 0))
            self.ranks.append(rank.astype(np.int32))
        self.rank = rank
        self.order = np.argsort(rank, kind="stable")

    def common_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            size, rank = 1 << level, self.ranks[level]
            inside = np.maximum(a, b) + size <= np.minimum(self.end[np.minimum(a, len(rank) - 1)], self.end[np.minimum(b, len(rank) - 1)])
            equal = inside.copy()
            equal[inside] = rank[a[inside]] == rank[b[inside]]
            total += equal * size
            a, b = a + equal * size, b + equal * size
        return total

    def common_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, which is later in the same text."""
        begin, total = self.begin[a], np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            size, rank = 1 << level, self.ranks[level]
            inside = a - total - size >= begin
            equal = inside.copy()
            equal[inside] = rank[(a - total - size)[inside]] == rank[(b - total - size)[inside]]
            total += equal * size
        return total


def _interval_limits(lcp: list[int]) -> tuple[np.ndarray, ...]:
    """For each place between two suffixes: the interval's first suffix, the place after its last one, its first inner place and the next inner place or end."""
    n = len(lcp)
    left, right, first, following = [0] * n, [n] * n, list(range(n)), [0] * n
    held: list[int] = []
    for i, depth in enumerate(lcp):
        while held and lcp[held[-1]] > depth:
            j = held.pop()
            right[j] = i
            following[j] = following[j] or i
        if held and lcp[held[-1]] == depth:
            j = held[-1]
            following[j], left[i], first[i] = i, left[j], first[j]
        elif held:
            left[i] = held[-1]
        held.append(i)
    for j in held:
        following[j] = following[j] or n
    # Inner places of one interval end together; the last of them knows where.
    return tuple(np.array(x, np.int64) for x in (left, right, first, following))


def last_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word breaks."""
    order, rank, n = suffixes.order, suffixes.rank, len(suffixes.order)
    lcp = np.append(0, suffixes.common_ahead(order[:-1], order[1:]))
    left, right, first, following = _interval_limits(lcp.tolist())
    inner = np.flatnonzero(lcp > 0)
    opening = inner[first[inner] == inner]
    # Children of an interval: one before its first inner place, and one from each inner place to the next.
    interval = np.concatenate((opening, first[inner]))
    low, high = np.concatenate((left[opening], inner)), np.concatenate((opening, following[inner]))
    by_size = np.lexsort((high - low, interval))
    interval, low, high = interval[by_size], low[by_size], high[by_size]
    largest = np.append(interval[1:] != interval[:-1], True)[: len(interval)]
    interval, low, high = interval[~largest], low[~largest], high[~largest]
    size = high - low
    child = np.repeat(np.arange(len(size)), size)
    suffix = order[low[child] + np.arange(len(child)) - np.repeat(np.cumsum(size) - size, size)]
    depth = lcp[interval][child]
    squares = []
    for other, start, inside in (
        (suffix + depth, suffix, suffix + depth < suffixes.end[suffix]),
        (suffix - depth, suffix - depth, suffix - depth >= suffixes.begin[suffix]),
    ):
        at = rank[np.clip(other, 0, n - 1)]
        mine = child
        found = inside & (at >= left[interval][mine]) & (at < right[interval][mine]) & ((at < low[mine]) | (at >= high[mine]))
        squares.append((start[found], depth[found]))
    start, period = (np.concatenate(x) for x in zip(*squares))
    return start, period


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, by text, start and period."""
    none = np.empty(0, np.int64)
    chosen = np.flatnonzero(may_repeat(codes, sizes) & (sizes >= LEAST_WORDS))
    if not len(chosen):
        return none, none, none, none
    kept = np.isin(np.repeat(np.arange(len(sizes)), sizes), chosen)
    suffixes = SuffixArray(codes[kept], sizes[chosen])
    start, period = last_squares(suffixes)
    behind = suffixes.common_behind(start, start + period)
    start, length = start - behind, behind + 2 * period
    long = length >= np.maximum(LEAST_WORDS, LEAST_COPIES * period)
    start, length, period = start[long], length[long], period[long]
    # Squares of several periods lead to the same stretch; its own period is the smallest.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return chosen[suffixes.text[start]], start - suffixes.begin[start], length, period


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text of ``docs`` (doc_id, text), and the text with each run cut to its first period.

    Returns doc_id, runs (start in words, length, period; by start, then
    period) and collapsed, the words that are left, joined by single spaces.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for at in range(0, block.num_rows, BLOCK_ROWS):
                part = block.slice(at, BLOCK_ROWS)
                words, sizes = split_words(part.column(1))
                text, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)
                begin = np.cumsum(sizes) - sizes
                # +1 where a run's repeats begin and -1 where they end; words under no run are kept.
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begin[text] + start + period, 1)
                np.add.at(change, begin[text] + start + length, -1)
                kept = np.cumsum(change[:-1]) == 0
                ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes))]
                left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32()), found)
                yield pa.record_batch([part.column(0), runs, pc.binary_join(left, " ")], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, f"doc_id long, {RUNS}, collapsed string")
