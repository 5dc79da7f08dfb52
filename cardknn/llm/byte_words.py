"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

An Arrow column of texts is one buffer of bytes. Words are found and hashed
with a few passes over that buffer, without a Python object per word. Texts
are taken in slices of a few megabytes, so memory stays bounded by the slice
or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that its powers never vanish modulo 2^64


def byte_class(separators: str) -> np.ndarray:
    """For each byte value, whether it belongs to a word; ``separators`` are ASCII."""
    inside = np.ones(256, dtype=bool)
    inside[[ord(c) for c in separators]] = False
    return inside


#: Words are runs of anything but the space and the controls tab to return.
WHITE_SPACE_WORDS = byte_class(" \t\n\v\f\r")

SAME = np.arange(256, dtype=np.uint8)
#: ASCII capitals to small letters; all other bytes stay.
LOWER = SAME.copy()
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_LOW = _powers(1 << 16, _MULTIPLIER)
_HIGH_BASE = pow(_MULTIPLIER, 1 << 16, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a slice of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; NULL is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a text column: first row, end row, bytes and starts of the texts."""
    data, at = text_buffer(column)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def find_words(data: np.ndarray, at: np.ndarray, inside: np.ndarray, fold: np.ndarray = SAME) -> Words:
    """Words of the texts that start at ``at`` in ``data``.

    ``inside`` tells which bytes make up words; ``fold`` replaces bytes
    before hashing. A word never reaches over the end of its text.
    """
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[at] = True
    is_word = inside[data]
    padded = np.concatenate(([False], is_word, [False]))
    starts = np.flatnonzero(is_word & (~padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(is_word & (~padded[2:] | edge[1:])) + 1
    first = np.searchsorted(starts, at)
    return Words(data, starts, ends, first, hash_runs(fold[data[is_word]], ends - starts))


def hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash consecutive runs of ``data`` with the given lengths."""
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(begins, lengths)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _LOW[place & 0xFFFF]
    if (longest := int(lengths.max())) > 1 << 16:
        terms *= _powers((longest >> 16) + 1, _HIGH_BASE)[place >> 16]
    return mix(np.add.reduceat(terms, begins) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that start at each word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[k : k + n]
    return mix(total)
