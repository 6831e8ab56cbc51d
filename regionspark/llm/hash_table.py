"""A fixed table from 64-bit hashes to row numbers, looked up many at a time."""

from __future__ import annotations

import numpy as np


class HashTable:
    """Rows of ``keys``, in order of importance, each found in one step.

    Of keys that fall into one slot only the first is ``kept``; looking up the
    others gives -1, as for unknown keys.
    """

    def __init__(self, keys: np.ndarray):
        self.slots = np.uint64(1 << (8 * len(keys)).bit_length())
        slot = (keys % self.slots).astype(np.int64)
        self.rows = np.full(int(self.slots), -1, np.int32)
        self.rows[slot[::-1]] = np.arange(len(keys))[::-1]
        self.kept = self.rows[slot] == np.arange(len(keys))
        self.keys = keys

    def __reduce__(self) -> tuple:
        return HashTable, (self.keys,)  # tasks get the keys alone and build the rest

    def find(self, keys: np.ndarray) -> np.ndarray:
        row = self.rows[(keys % self.slots).astype(np.int64)]
        return np.where((row >= 0) & (self.keys[row] == keys), row, -1) if len(self.keys) else row
