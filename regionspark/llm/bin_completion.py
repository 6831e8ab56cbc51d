"""Packing items into as few bins as possible, on counts of equal lengths.

Bins are filled one kind at a time.  Around the largest item left, the search
lists the fillings that no other filling dominates and branches over them, the
least wasteful first.  A branch ends when the bins used so far and a lower
bound for the rest reach the best packing known; the first such packing comes
from best fit.  A filling is repeated as often as the counts allow, so the work
depends on the number of different lengths, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

#: A filling: (length, how many) pairs, longest first.
Filling = tuple[tuple[int, int], ...]


def lower_bound(counts: np.ndarray) -> int:
    """Bins that any packing needs (counts[length] items; capacity len(counts) - 1).

    For each k up to half the capacity: items longer than capacity - k share a
    bin with none of length k or more, and those over half need a bin each.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    n, size = np.cumsum(counts), np.cumsum(counts * lengths)
    k = np.arange(1, capacity // 2 + 1)
    half = capacity // 2
    alone = n[-1] - n[capacity - k]
    large = n[capacity - k] - n[half]
    free = large * capacity - (size[capacity - k] - size[half])
    small = size[half] - size[k - 1]
    return int(max((alone + large + np.maximum(0, -((free - small) // capacity))).max(initial=0), -(-int(size[-1]) // capacity)))


def fillings(counts: np.ndarray, most: int) -> list[Filling]:
    """Up to ``most`` undominated fillings around the longest item, the fullest first."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts).tolist()
    longest = lengths[-1]
    found: list[tuple[int, Filling]] = []
    steps = 0

    def extend(room: int, upto: int, chosen: list[int]) -> Iterator[tuple[int, list[int]]]:
        nonlocal steps
        steps += 1
        fits = False
        for i in range(bisect_right(lengths, min(room, upto)) - 1, -1, -1):
            x = lengths[i]
            if chosen.count(x) + (x == longest) < counts[x]:
                fits = True
                yield from extend(room - x, x, [*chosen, x])
                if steps > 20 * most:
                    return
        if not fits and not any(chosen.count(x) + (x == longest) < counts[x] for x in lengths[: bisect_right(lengths, room)]):
            yield room, chosen

    for room, chosen in extend(capacity - longest, capacity, []):
        # Dominated: a longer item left over would fit in place of one of these.
        if not any(
            counts[y] > chosen.count(y) + (y == longest)
            for x in set(chosen)
            for y in lengths[bisect_right(lengths, x) : bisect_right(lengths, x + room)]
        ):
            items = [longest, *chosen]
            found.append((room, tuple((x, items.count(x)) for x in sorted(set(items), reverse=True))))
            if room == 0 or len(found) >= most:
                break
    return [f for _, f in sorted(found, key=lambda f: f[0])]


def _repeat(counts: np.ndarray, filling: Filling) -> int:
    return min(int(counts[x]) // k for x, k in filling)


def best_fit(counts: np.ndarray) -> list[tuple[Filling, int]]:
    """Fill each bin with the longest items that still fit."""
    counts, plan = counts.copy(), []
    lengths = np.flatnonzero(counts).tolist()
    while lengths:
        room, filling = len(counts) - 1, []
        i = len(lengths) - 1
        while i >= 0:
            x = lengths[i]
            k = min(int(counts[x]), room // x)
            if k:
                filling.append((x, k))
                room -= k * x
            i = min(i, bisect_right(lengths, room)) - 1
        times = _repeat(counts, tuple(filling))
        for x, k in filling:
            counts[x] -= k * times
        plan.append((tuple(filling), times))
        lengths = [x for x in lengths if counts[x]]
    return plan


def pack(counts: np.ndarray, most_nodes: int = 4000, branches: int = 6) -> list[tuple[Filling, int]]:
    """Fillings and how often to use each, so that all items are packed.

    ``counts[length]`` is the number of items of that length and
    ``len(counts) - 1`` the capacity.  The search stops at a packing that meets
    the lower bound, or after ``most_nodes`` fillings with the best one found.
    """
    counts = counts.astype(np.int64)
    best = best_fit(counts)
    bins, target = sum(t for _, t in best), lower_bound(counts)
    stack: list[tuple[np.ndarray, int, tuple | None]] = [(counts, 0, None)]
    nodes = 0
    while stack and bins > target and nodes < most_nodes:
        left, used, path = stack.pop()
        nodes += 1
        if not left.any():
            if used < bins:
                bins, best = used, []
                while path:
                    best.append(path[0])
                    path = path[1]
            continue
        if used + lower_bound(left) >= bins:
            continue
        for filling in reversed(fillings(left, branches)):
            times, rest = _repeat(left, filling), left.copy()
            for x, k in filling:
                rest[x] -= k * times
            stack.append((rest, used + times, ((filling, times), path)))
    return best
