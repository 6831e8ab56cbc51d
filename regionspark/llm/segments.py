"""Signatures of sets that similar sets must share.

The universe of tokens is cut into segments by hash.  If two sets differ in at
most h tokens, and there are more than h segments, they agree on one at least.
A segment can also be indexed with each of its tokens left out in turn; it then
matches despite one difference and counts for two.  How many segments are
indexed either way is decided by cost for each band of set sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, exp, floor, sqrt

import numpy as np

from .words import mix

#: Each size band reaches from its least size to this many times it.
BAND = 1.5
#: Chance that a token of one set is in an unrelated one, for the cost estimate; runs of several words are rarely shared.
COMMON = 0.01

@dataclass(frozen=True)
class Layout:
    """How sets of one size band are indexed: ``segments``, the first ``loose`` of them also with one token left out."""

    segments: int
    loose: int
    spare: int


def most_difference(a: float, b: float, least: int, of: int) -> int:
    """How many tokens sets of these sizes can differ in at a similarity of least / of."""
    return floor((of - least) * (a + b) / (of + least) + 1e-9)


def band_starts(most: int) -> list[int]:
    starts = [1]
    while starts[-1] <= most:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return starts


def layout(low: int, high: int, sets: int, least: int, of: int) -> Layout:
    """The cheapest layout for pairs whose larger set has low <= size < high, among ``sets`` of them."""
    differ = most_difference(high - 1, high - 1, least, of)
    # Segments beyond the need cover for the empty ones that most sets of the band may have.
    empty = (differ + 1) * exp(-low / (differ + 1))
    spare = ceil(empty + 3 * sqrt(empty)) if differ >= 3 else 0

    # To keep two sets apart, every segment must differ: by one token, or by two in a loose one.  A segment that is
    # empty in both sets isn't indexed and needs none, so it saves two tokens at most.  One that is empty in a single
    # set may need one token instead of two.  Each set has at most ``spare`` such segments, which saves 2 * spare
    # tokens in all, and only spare if no segment is loose.
    def need(loose: int) -> int:
        return differ + 1 + spare * (2 if loose else 1)

    def cost(loose: int) -> float:
        size = low / (need(loose) - loose)
        exact = (need(loose) - 2 * loose) * (1 + sets * COMMON**size)
        return exact + loose * (size + 1) * (1 + sets * COMMON ** max(size - 1, 0))

    loose = min(range(need(1) // 2 + 1), key=cost)
    return Layout(need(loose) - loose, loose, spare)


def signatures(tokens: np.ndarray, owner: np.ndarray, sets: int, plan: Layout, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the set each belongs to.

    ``tokens`` are distinct within a set and ``owner`` numbers their sets, from
    0 to below ``sets``.  An empty segment is indexed only in sets with more
    than ``spare`` of them: in others a full segment must agree, too.
    """
    m = plan.segments
    scrambled = mix(tokens + np.uint64(band))
    segment = ((scrambled >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
    cell = owner * m + segment
    values = mix(scrambled)
    order = np.argsort(cell, kind="stable")
    count = np.bincount(cell, minlength=sets * m)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[order], dtype=np.uint64)])
    ends = np.cumsum(count)
    sums = running[ends] - running[ends - count]
    empty = (count == 0).reshape(sets, m)
    kept = np.flatnonzero((~empty | (empty.sum(axis=1, keepdims=True) > plan.spare)).ravel())
    place = np.uint64(band * 1_000_003) + (np.arange(m, dtype=np.uint64) << np.uint64(24))
    found, of = [mix(sums[kept] ^ place[kept % m])], [kept // m]
    if plan.loose:
        without = np.flatnonzero(segment < plan.loose)
        found.append(mix((sums[cell[without]] - values[without]) ^ place[segment[without]]))
        of.append(owner[without])
    return np.concatenate(found), np.concatenate(of)
