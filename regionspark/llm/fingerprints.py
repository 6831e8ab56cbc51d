"""Document fingerprints whose size grows with the text, so that unequal documents compare.

A fingerprint holds the hashes of a text's shingles (runs of 12 characters) that
lie below one fixed limit: 1 of 64 of them.  The same shingle is kept or left
out in every text, so the hashes of a sentence are also found in the
fingerprint of a book that quotes it, and the union of two fingerprints is the
fingerprint of both texts.  Short texts would keep next to nothing; they keep
at least their 32 smallest hashes, and two fingerprints are compared below the
limit up to which both are complete.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import PIECE_BYTES, ByteHashes

#: Characters in a shingle; a shorter text is one shingle.
SHINGLE = 12
#: Hashes have 48 bits, which is eight characters of a fingerprint.
BITS = 48
#: Hashes below this are always kept.
LIMIT = (1 << BITS) // 64
#: Hashes that even a short text keeps, if it has so many.
LEAST = 32


def _kept(hashes: np.ndarray) -> np.ndarray:
    """Those of a text's hashes that its fingerprint keeps, each once and in rising order."""
    reach = LIMIT
    while True:
        lowest = np.unique(hashes[hashes < reach])
        if len(lowest) >= LEAST or reach >= 1 << BITS:
            return lowest if reach == LIMIT else lowest[:LEAST]
        reach *= 4


def sketch(text: bytes) -> np.ndarray:
    """The kept shingle hashes of a UTF-8 text, in rising order; none for an empty text."""
    data = np.frombuffer(text, np.uint8)
    kept = np.zeros(0, np.uint64)
    bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    for first in range(0, max(len(bounds) - SHINGLE, min(len(data), 1)), PIECE_BYTES):
        # Long texts are hashed in pieces, each reaching a shingle's length into the next.
        piece = bounds[first : first + PIECE_BYTES + SHINGLE]
        size = min(SHINGLE, len(piece) - 1)
        starts, ends = piece[:-size] - piece[0], piece[size:] - piece[0]
        hashes = ByteHashes(data[piece[0] : piece[-1]]).of(starts, ends) >> np.uint64(64 - BITS)
        kept = merge(kept, _kept(hashes)) if first else _kept(hashes)
    return kept


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together, from their sketches."""
    return _kept(np.concatenate([a, b]))


def _complete_below(hashes: np.ndarray) -> int:
    """Up to where a sketch holds every hash of its text."""
    return 1 << BITS if len(hashes) < LEAST else max(LIMIT, int(hashes[-1]) + 1)


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too, from their sketches.

    1 for an empty text in another empty one; 0 where only one is empty, or
    where the first text is too short to have a hash that both would keep.
    """
    reach = min(_complete_below(a), _complete_below(b))
    a, b = a[: np.searchsorted(a, reach)], b[: np.searchsorted(b, reach)]
    if not len(a):
        return float(not len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a)


def encode(hashes: np.ndarray) -> str:
    """A sketch as text, eight characters for each hash."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BITS // 8 :].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The sketch that a fingerprint spells."""
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, BITS // 8)
    return np.pad(packed, ((0, 0), (8 - BITS // 8, 0))).view(">u8").ravel().astype(np.uint64)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column; null counts as an empty text, whose fingerprint is empty."""
    return pa.array([encode(sketch((text.as_py() or "").encode())) for text in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of the first fingerprint's text that the second one's has too; null for a null."""
    return pa.array([None if x is None or y is None else contained(decode(x), decode(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
