"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a maximal run of bytes other than space and the ASCII controls 9 to 13, so
splitting UTF-8 bytes gives the same words as splitting characters. Each word gets a
64-bit hash from one prefix sum over the column's bytes; two different words share a
hash with a chance of about 2**-56, which no operator here can notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a single longer text is still handled whole.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Separators when only letters and digits count: every other ASCII character.
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_RADIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out, dtype=np.uint64)


_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` holds the texts' bytes back to back, ``text_ends`` their bounds (one more
    than texts). Word ``i`` covers ``data[starts[i]:ends[i]]``; the words of text ``t``
    are ``bounds[t]:bounds[t + 1]``. ``first`` is the row of the first text.
    """

    first: int
    data: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False, bare: bool = False) -> Iterator[Words]:
    """Words of every text of a column, in chunks of whole texts; null counts as empty.

    ``lower`` hashes A-Z as a-z. ``bare`` splits at ASCII punctuation as well.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield _split(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], lower,
                     _MARK if bare else _SPACE)
        row = last


def _split(first: int, data: np.ndarray, text_ends: np.ndarray, lower: bool, gaps: np.ndarray) -> Words:
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(first, data, text_ends, none, none, np.zeros(len(text_ends), np.int64),
                     np.zeros(0, np.uint64))
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~gaps[data]
    cut = np.zeros(size + 1, dtype=bool)
    cut[text_ends] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums = np.zeros(size + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _powers(_RADIX, size), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts] + _RADIX)
    return Words(first, data, text_ends, starts, ends, np.searchsorted(starts, text_ends), hashes)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words (order counts)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for place in range(size):
            total *= _RADIX
            total += hashes[place:place + count]
    return mix(total)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each of ``starts``, from one prefix sum over all words."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(hashes * _powers(_RADIX, len(hashes)), out=sums[1:])
        return mix((sums[starts + size] - sums[starts]) * _powers(_INVERSE, len(hashes))[starts])
