"""Signatures of similar sets whose differences are placed as badly as possible."""

import numpy as np
import pytest

from regionspark.llm.segments import band_starts, layout, signatures
from regionspark.llm.words import mix


@pytest.mark.parametrize("sets", [1000, 10**7, 10**9])
def test_similar_sets_share_a_signature(sets):
    rng = np.random.default_rng(5)
    starts = band_starts(600)
    tried = 0
    for band, (low, high) in enumerate(zip(starts, starts[1:])):
        plan = layout(low, high, sets, 85, 100)
        for _ in range(20):
            tokens = np.unique(rng.integers(0, 1 << 62, 40 * high).astype(np.uint64))
            rng.shuffle(tokens)
            segment = ((mix(tokens + np.uint64(band)) >> np.uint64(32)) * np.uint64(plan.segments) >> np.uint64(32)).astype(int)
            # Loose segments come first: as many as allowed are empty in both sets.
            full = segment >= min(plan.spare, plan.segments - 1)
            larger, segment = tokens[full][: high - 1], segment[full][: high - 1]
            left, gone = int(0.15 * len(larger) + 1e-9), []
            for own in sorted((np.flatnonzero(segment == k) for k in np.unique(segment)), key=lambda x: (segment[x[0]] < plan.loose, len(x))):
                cost = 2 if segment[own[0]] < plan.loose else 1
                if cost <= min(left, len(own)):
                    gone += own[:cost].tolist()
                    left -= cost
            smaller = np.delete(larger, gone)
            found, of = signatures(np.concatenate([larger, smaller]), np.repeat([0, 1], [len(larger), len(smaller)]), 2, plan, band)
            assert set(found[of == 0]) & set(found[of == 1]), (low, plan)
            tried += bool(plan.loose and plan.spare)
    assert tried or sets == 1000
