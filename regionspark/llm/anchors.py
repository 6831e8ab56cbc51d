"""Positions in texts that equal passages share.

Every window of ``length`` bytes is represented by the ``gram``-byte string in
it with the smallest hash, the first of equals.  Equal windows have the same
representative at the same place, so only windows whose anchors hold equal
strings need comparing.  Neighbouring windows mostly share their anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .words import ByteHashes


@dataclass
class Anchors:
    """For each anchor: its text, position, hash, and the first and last start of the windows that it represents."""

    text: np.ndarray
    position: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    last: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], onward[width - 1 : n])


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int, gram: int, hashes: ByteHashes) -> Anchors:
    """Anchors of all windows that lie within one text; ``bounds`` are the texts' ends in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Anchors(none, none, np.zeros(0, np.uint64), none, none)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    packed = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (sliding_minimum(packed, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(chosen)), "right") - 1
    valid = np.arange(len(chosen)) + length <= bounds[text + 1]
    starts = np.flatnonzero(valid)
    chosen, text = chosen[starts], text[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return Anchors(text[first], chosen[first], grams[chosen[first]], starts[first], starts[last])
