"""Two-stage suffix sorting of many short texts, and the strings that they repeat.

Only suffixes smaller than their successor (the suffix one symbol later) are
sorted directly.  Each of the others follows from its successor: scanning the
sorted buckets from the smallest first symbol on, the suffix before each one
found is the next of its own bucket.  Equal strings then are neighbours, and
the common prefix of neighbours tells where they are.
"""

from __future__ import annotations

import numpy as np

from .words import ByteHashes

#: The symbol after each text; bytes are shifted up by one.
END = 0


class _Comparer:
    """Common prefixes of suffixes, found by halving on their hashes."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray, hashes: ByteHashes):
        self.symbols, self.sums, self.back = symbols, hashes.sums, hashes.back()
        self.ends = ends  # for each text, the position after its end symbol

    def room(self, at: np.ndarray) -> np.ndarray:
        return self.ends[np.searchsorted(self.ends, at, "right")] - at

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), most.copy()
        sum_a, sum_b, back_a, back_b = self.sums[a], self.sums[b], self.back[a], self.back[b]
        while (low < high).any():
            half = (low + high + 1) // 2
            same = (self.sums[a + half] - sum_a) * back_a == (self.sums[b + half] - sum_b) * back_b
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _sort_directly(at: np.ndarray, text: _Comparer) -> np.ndarray:
    """The suffixes in order; equal ones in any order."""
    key = np.zeros(len(at), np.uint64)
    room = text.room(at)
    for k in range(7):
        inside = k < room
        key = key * np.uint64(512) + np.where(inside, text.symbols[np.where(inside, at + k, 0)], 0).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    at, key, room = at[order], key[order], room[order]
    group = np.cumsum(np.append(False, key[1:] != key[:-1])) if len(at) else key.astype(np.int64)
    done = np.zeros(len(at), bool)
    while True:
        # Suffixes that are still level are ordered by what they share with the middle one of them.
        size = np.bincount(group, minlength=1)
        left = np.flatnonzero(~done & (size[group] > 1))
        if not len(left):
            return at
        start = np.cumsum(size) - size
        x, pivot = at[left], at[(start + size // 2)[group[left]]]
        most = np.minimum(room[left], text.room(pivot))
        shared = text.common(x, pivot, most)
        equal = shared == most
        last = np.minimum(shared, most - 1)
        side = np.where(equal, 0, np.where(text.symbols[x + last] < text.symbols[pivot + last], -1, 1))
        rank = side * (1 << 30) - side * shared
        order = np.lexsort((rank, group[left]))
        at[left], room[left] = x[order], room[left][order]
        done[left] = equal[order]
        rank, own = rank[order], group[left]
        new = np.zeros(len(at), bool)
        new[1:] = group[1:] != group[:-1]
        inner = (own[1:] == own[:-1]) & (rank[1:] != rank[:-1])
        new[left[1:][inner]] = True
        group = np.cumsum(new)


def repeated_strings(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Which of the first ``wanted`` positions of each text start a string that starts elsewhere among them, too.

    The texts lie end to end in ``data`` between ``bounds``; each must reach
    ``length`` bytes beyond its last wanted position.  Returns one flag for each
    wanted position, text by text.
    """
    n = len(bounds) - 1
    starts = bounds[:-1] + np.arange(n)
    ends = bounds[1:] + np.arange(n) + 1
    symbols = np.zeros(len(data) + n, np.uint16)
    symbols[np.arange(len(data)) + np.repeat(np.arange(n), np.diff(bounds))] = data.astype(np.uint16) + 1

    # A suffix is smaller than its successor if the next different symbol is larger; an end symbol counts as such.
    change = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]), len(symbols) - 1)
    after = symbols[np.minimum(change + 1, len(symbols) - 1)]
    smaller = np.repeat(after > symbols[change], np.diff(change, prepend=-1))
    smaller[ends - 1] = True
    direct = np.flatnonzero(smaller)
    reach = direct[np.searchsorted(direct, starts + wanted)]  # the others follow from this one back
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, reach + 1, -1)
    used = np.cumsum(edges[:-1]) > 0

    text = _Comparer(symbols, ends, ByteHashes(symbols))
    direct = _sort_directly(np.flatnonzero(smaller & used), text)
    direct = np.split(direct, np.searchsorted(symbols[direct], np.arange(1, 257)))
    follows = used & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    ordered = []
    for symbol in range(257):
        found = waiting[symbol]
        front = np.concatenate(found) if found else np.zeros(0, np.int64)
        found = [front]
        while len(front):  # runs of this symbol
            front = front[front > 0] - 1
            front = front[follows[front] & (symbols[front] == symbol)]
            found.append(front)
        bucket = np.concatenate([*found, direct[symbol]])
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[follows[before] & (symbols[before] > symbol)]
        kinds = symbols[before]
        order = np.argsort(kinds, kind="stable")
        kinds, first = np.unique(kinds[order], return_index=True)
        for kind, part in zip(kinds.tolist(), np.split(before[order], first[1:])):
            waiting[kind].append(part)

    places = np.concatenate([np.arange(a, a + k) for a, k in zip(starts, wanted)]) if n else np.zeros(0, np.int64)
    target = np.zeros(len(symbols), bool)
    target[places] = True
    order = np.concatenate(ordered)
    order = order[target[order]]
    same = text.common(order[:-1], order[1:], np.full(max(len(order) - 1, 0), length)) == length
    repeated = np.zeros(len(symbols), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated[places]
