"""Words of many texts at once, as NumPy arrays.

The functions work on the buffers of an Arrow string column, so a batch of
documents is split, lower-cased and hashed without making a Python string.
A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; words never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One random-looking number for each byte value, and one more for symbols beyond them.
_BYTE_VALUES = mix(np.arange(1, 258, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class ByteHashes:
    """Hashes of any byte range of a buffer, after one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_MULTIPLIER, len(data)), out=self.sums[1:])

    def back(self) -> np.ndarray:
        """Factors that make the sum of a range independent of where it starts."""
        return _power_table(_INVERSE, len(self.sums))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each range [start, end); equal bytes give equal hashes."""
        back = self.back()
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts.

    ``first`` and ``count`` give each text's words as a range of ``hashes``;
    ``starts`` and ``ends`` are byte positions in ``data``, and ``ranges``
    hashes other parts of it.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    count: np.ndarray
    hashes: np.ndarray
    ranges: ByteHashes

    @cached_property
    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each character starts in ``data``, and for each byte how many start before it."""
        leads = (self.data & 0xC0) != 0x80
        return np.append(np.flatnonzero(leads), len(leads)), np.concatenate([[0], np.cumsum(leads)])

    def strings(self, chosen: np.ndarray) -> pa.Array:
        """The chosen words themselves."""
        ends = np.append(self.starts, len(self.data))  # each with the space after it, which is then trimmed
        words = pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(ends), pa.py_buffer(self.data))
        return pc.ascii_rtrim_whitespace(words.take(pa.array(chosen)))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(texts: pa.Array, most_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``most_bytes``: first and end row, their bytes, and text bounds in them."""
    data, bounds = text_buffers(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of the texts that lie end to end in ``data``."""
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, bounds)
    ranges = ByteHashes(data)
    return Words(data, bounds[:-1], starts, ends, first[:-1], np.diff(first), ranges.of(starts, ends), ranges)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the number for each text.

    A text of fewer words has one run, all of them; one without words has none.
    """
    n = len(words.hashes)
    joined = np.zeros(max(n - size + 1, 0), np.uint64)
    factor = 1
    for k in range(size):
        joined += words.hashes[k : k + len(joined)] * np.uint64(factor)
        factor = factor * _MULTIPLIER % (1 << 64)
    count = np.where(words.count >= size, words.count - size + 1, np.minimum(words.count, 1))
    before = np.cumsum(count) - count
    at = np.repeat(words.first - before, count) + np.arange(int(count.sum()))
    out = np.zeros(len(at), np.uint64)
    full = np.repeat(words.count >= size, count)
    out[full] = joined[at[full]]
    for text in np.flatnonzero((words.count > 0) & (words.count < size)):
        own, factor = 0, 1
        for h in words.hashes[words.first[text] : words.first[text] + words.count[text]].tolist():
            own, factor = (own + h * factor) % (1 << 64), factor * _MULTIPLIER % (1 << 64)
        out[before[text]] = (own + int(words.count[text])) % (1 << 64)
    return mix(out), count
