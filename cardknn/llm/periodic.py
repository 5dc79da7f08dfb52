"""Periodic runs: stretches of a text that repeat the same few words.

A run with period q is a stretch of at least two periods in which words q apart
are equal, and which no neighbour extends. The search follows internal pattern
matching (Kociumaka et al., "Internal Pattern Matching Queries in a Text and
Applications", 2015):

1. Words are cut into blocks of 4, 8, 16, ... words. A run holds a whole block
   in its first period, and that block occurs again one period on.
2. Names of all repeated stretches of 4, 8, 16, ... words come from doubling,
   and with them a suffix array. The occurrences of a block are a range of it.
3. A wavelet tree over the suffix array finds the next occurrence from a given
   place on. Occurrences close together form a progression, which is taken at
   once. The distances from the block are the candidate periods.
4. Each candidate is extended to both sides as far as it holds.

Texts are searched in slices of a few megabytes. Words and stretches of four
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardknn.llm.byte_words import WHITE_SPACE_WORDS, find_words, mix, slices, window_hashes

MIN_WORDS = 12
#: Words of the shortest blocks.
BLOCK = 4

_RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


class WaveletTree:
    """Successor queries on ranges of an array that holds 0 to n - 1 once each."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one))))
            values = np.concatenate((values[~one], values[one]))

    def _below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range lie under its limit."""
        total = np.zeros_like(low)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b, one = zeros[low], zeros[high], limit >> bit & 1 == 1
            total += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return total

    def successors(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The smallest value at or over ``limit`` in each range ``[low, high)``, -1 without one."""
        n = self.zeros[0].size - 1
        order = self._below(low, high, np.minimum(limit, n - 1))
        exists = (limit < n) & (order < high - low)
        low, high, order = low[exists], high[exists], order[exists]
        value = np.zeros_like(low)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b = zeros[low], zeros[high]
            one = order >= b - a
            value |= one.astype(np.int64) << bit
            order = np.where(one, order - (b - a), order)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        found = np.full(len(exists), -1, dtype=np.int64)
        found[exists] = value
        return found


class Factors:
    """Stretches of 4, 8, 16, ... words that occur more than once in their text."""

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.words, self.text = words, text
        stretch = window_hashes(words, BLOCK)
        inside = np.flatnonzero(text[: len(stretch)] == text[BLOCK - 1 :]) if len(stretch) else np.zeros(0, dtype=np.int64)
        name, count = np.unique(mix(stretch[inside] ^ mix(text[inside].astype(np.uint64))), return_inverse=True, return_counts=True)[1:]
        #: Where the repeated stretches start, and which of them starts at a word.
        self.places = inside[count[name] > 1]
        self.index = np.full(len(words) + 1, -1, dtype=np.int64)
        self.index[self.places] = np.arange(len(self.places))
        #: For each length, a stretch's first place in the suffix array; equal for equal ones.
        self.ranks: list[np.ndarray] = []
        self._double(name[count[name] > 1])

    def _double(self, name: np.ndarray) -> None:
        order = np.argsort(name, kind="stable")
        first = np.concatenate(([True], np.diff(name[order]) != 0))[: len(order)]
        rank = np.empty(len(name), dtype=np.int64)
        rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        size, shared = BLOCK, np.arange(len(name))
        while len(shared):
            self.ranks.append(rank)
            # A stretch that occurs once gets a name of its own, from its place.
            after = np.minimum(self.places[shared] + size, len(self.words))
            known = self.index[after]
            follows = np.where(known < 0, len(rank) + after, rank[known])
            order = np.lexsort((follows, rank[shared]))
            shared, follows = shared[order], follows[order]
            before, at = rank[shared], np.arange(len(shared))
            group = np.concatenate(([True], before[1:] != before[:-1]))
            part = group | np.concatenate(([True], follows[1:] != follows[:-1]))
            rank = rank.copy()
            rank[shared] = before + np.maximum.accumulate(np.where(part, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
            alone = part & np.concatenate((part[1:], [True]))
            shared, size = shared[~alone], 2 * size
        self.suffixes = np.argsort(rank)

    def _equal(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.index[a], self.index[b]
        return (a >= 0) & (b >= 0) & (self.ranks[level][a] == self.ranks[level][b])

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, where ``a < b``."""
        start, text, n = b, self.text[a], len(self.words)
        for level in range(len(self.ranks) - 1, -1, -1):
            step = np.where(self._equal(level, a, b), BLOCK << level, 0)
            a, b = a + step, b + step
        for _ in range(BLOCK - 1):
            x, y = np.minimum(a, n - 1), np.minimum(b, n - 1)
            step = (b < n) & (self.text[y] == text) & (self.words[x] == self.words[y])
            a, b = a + step, b + step
        return b - start

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, where ``a < b``."""
        start, text = a, self.text[a]
        for level in range(len(self.ranks) - 1, -1, -1):
            size = BLOCK << level
            step = np.where((a >= size) & self._equal(level, np.maximum(a - size, 0), np.maximum(b - size, 0)), size, 0)
            a, b = a - step, b - step
        for _ in range(BLOCK - 1):
            x = np.maximum(a - 1, 0)
            step = (a > 0) & (self.text[x] == text) & (self.words[x] == self.words[b - 1])
            a, b = a - step, b - step
        return start - a


def _candidates(factors: Factors, tree: WaveletTree, level: int, stride: int, least: int, most: int) -> Iterator[np.ndarray]:
    """Blocks, and places ``least`` to ``most`` words on at which each occurs again."""
    places, size = factors.places, BLOCK << level
    rank = factors.ranks[level]
    low = rank[places % stride == 0]
    block, high = places[places % stride == 0], low + np.bincount(rank, minlength=len(rank))[low]
    low, block, high = low[high > low + 1], block[high > low + 1], high[high > low + 1]
    start = np.searchsorted(places, block + least)
    while len(block):
        found = tree.successors(low, high, start)
        stays = (found >= 0) & (places[found] <= block + most)
        low, high, block, found = low[stays], high[stays], block[stays], found[stays]
        again, steps, gap = places[found], np.zeros(len(found), dtype=np.int64), np.ones(len(found), dtype=np.int64)
        start, listed = found + 1, np.ones(len(found), dtype=bool)
        if least > size and len(found):
            following = tree.successors(low, high, start)
            gap = np.where(following >= 0, places[following] - again, size)
            dense = np.flatnonzero(gap <= size // 2)
            if len(dense):
                # Here the block has period gap, and so has the stretch around its next occurrences.
                x, y, p = block[dense], again[dense], gap[dense]
                end = y + p + factors.forward(y, y + p)
                steps[dense] = (np.minimum(end - size, x + most) - y) // p
                start[dense] = np.searchsorted(places, y + p * ((end - size - y) // p) + 1)
                # A stretch that reaches from the block to them has this shorter period itself.
                listed[dense] = x + p + factors.forward(x, x + p) != end
        times = np.where(listed, steps + 1, 0)
        count = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        yield np.stack((np.repeat(block, times), np.repeat(again, times) + count * np.repeat(gap, times)))


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of every run, in order.

    ``words`` has the hashes of the words of all texts, ``text`` the number of
    the text that each belongs to.
    """
    factors = Factors(words, text)
    if not factors.ranks:
        return np.zeros((0, 3), dtype=np.int64)
    tree = WaveletTree(factors.suffixes)
    # In twelve words, a block at every second place fits before a period of up to six.
    searches = [(0, BLOCK // 2, 1, 2 * BLOCK - 2)]
    searches += [(k, BLOCK << k, (2 * BLOCK << k) - 1, (4 * BLOCK << k) - 2) for k in range(len(factors.ranks))]
    runs = [np.zeros((0, 3), dtype=np.int64)]
    for search in searches:
        for block, again in _candidates(factors, tree, *search):
            start = block - factors.backward(block, again)
            end, period = again + factors.forward(block, again), again - block
            whole = end - start >= np.maximum(MIN_WORDS, 2 * period)
            runs.append(np.unique(np.stack((start, end, period), axis=1)[whole], axis=0))
    runs = np.unique(np.concatenate(runs), axis=0)
    # Multiples of a period hold over the same stretch.
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words, without those of a run behind its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return np.array(words, dtype=object)[np.cumsum(change[:-1]) == 0].tolist()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, at in slices(batch.column(1)):
            words = find_words(data, at, WHITE_SPACE_WORDS)
            runs = find_runs(words.hashes, np.repeat(np.arange(end - row), words.counts))
            first = np.searchsorted(runs[:, 0], words.first)
            content, collapsed = data.tobytes(), []
            for i in range(end - row):
                kept = content[at[i] : at[i + 1]].split()
                if first[i] < first[i + 1]:
                    kept = _collapse(kept, runs[first[i] : first[i + 1]] - np.array([1, 1, 0]) * words.first[i])
                collapsed.append(b" ".join(kept))
            start = runs[:, 0] - np.repeat(words.first[:-1], np.diff(first))
            fields = [pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end - row).cast(pa.int64()),
                    pa.array(words.counts),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed_text"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every document, and leave each only its first period.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored. Words are separated by white space. A run has at least twelve
    words and twice its smallest period. Returns one row per input row, also
    for repeated ones: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word
    number from 0, ``length``, ``period``; by start, then period) and
    ``collapsed_text``, the words that are in no run behind its first period,
    joined by single spaces. An empty or NULL text has no words. An empty table
    gives no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(_describe, _RUNS)
