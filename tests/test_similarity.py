"""Sample comparisons against NumPy; the matrix is made up, with two samples swapped."""

import itertools

import numpy as np
import pytest

from regionspark.operators.matrix import RegionMatrix
from regionspark.operators.similarity import label_resemblance, sample_correlation

NAMES = ["liver_1", "liver_2", "liver_3", "placenta_1", "placenta_2", "placenta_3", "lung_1", "flat_1"]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(3)
    tissue = rng.random((3, 60))
    v = np.array([tissue[k] + rng.normal(0, 0.05, 60) for k in (0, 0, 1, 1, 1, 0, 2)] + [np.full(60, 0.1)])
    v[rng.random(v.shape) < 0.1] = np.nan
    v[0, 5] = np.inf
    return v


@pytest.fixture(scope="module")
def matrix(spark, values):
    rows = [("chr1", 10 * i, 10 * i + 5, *map(float, column)) for i, column in enumerate(values.T)]
    return RegionMatrix.from_wide(spark.createDataFrame(rows, "chrom string, region_start long, region_end long, " + ", ".join(f"{n} double" for n in NAMES)))


def expected(x, y):
    both = np.isfinite(x) & np.isfinite(y)
    x, y = x[both], y[both]
    constant = len(x) < 2 or np.ptp(x) < 1e-12 or np.ptp(y) < 1e-12
    return len(x), None if constant else pytest.approx(np.corrcoef(x, y)[0, 1])


def test_every_pair_of_samples(matrix, values):
    got = {(r.sample_a, r.sample_b): (r.n_regions, r.correlation) for r in sample_correlation(matrix).collect()}
    assert got == {(a, b): expected(values[NAMES.index(a)], values[NAMES.index(b)]) for a, b in itertools.combinations(sorted(NAMES), 2)}


def test_swapped_samples_stand_out(matrix, values):
    rows = label_resemblance(matrix).collect()
    assert len(rows) == len(NAMES) * 4
    finite = np.where(np.isfinite(values), values, np.nan)
    for r in rows:
        others = [i for i, n in enumerate(NAMES) if n.startswith(r.profile_label) and n != r.sample_name]
        sums, counts = np.nansum(finite[others], axis=0), np.isfinite(finite[others]).sum(axis=0)
        profile = np.where(counts > 0, sums / np.maximum(counts, 1), np.nan)
        assert (r.n_regions, r.correlation) == expected(values[NAMES.index(r.sample_name)], profile)
    assert {("liver_3", "placenta"), ("placenta_3", "liver")} <= {(r.sample_name, r.profile_label) for r in rows if r.beats_own}
