"""Principal components and tissue shares of samples against NumPy; the matrix is made up."""

import itertools

import numpy as np
import pytest

from regionspark.errors import EmptyResultError
from regionspark.operators import tracks
from regionspark.operators.composition import nearest_shares, tissue_shares
from regionspark.operators.matrix import RegionMatrix
from regionspark.operators.variation import principal_components

NAMES = ["liver_1", "liver_2", "placenta_1", "placenta_2", "lung_1", "fetal_lung_1", "mix_1", "mix_2", "empty_1"]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    v = rng.random((len(NAMES), 80))
    v[6] = 0.3 * v[:2].mean(axis=0) + 0.7 * v[2:4].mean(axis=0)
    v[rng.random(v.shape) < 0.05] = np.nan
    v[2, 3], v[8] = np.inf, np.nan
    v[:7, 40] = np.nan
    return v


def matrix_of(spark, values):
    rows = [("chr1", 10 * i, 10 * i + 5, *map(float, column)) for i, column in enumerate(values.T)]
    return RegionMatrix.from_wide(spark.createDataFrame(rows, "chrom string, region_start long, region_end long, " + ", ".join(f"{n} double" for n in NAMES)))


def test_principal_components(spark, values):
    got = {}
    for r in principal_components(matrix_of(spark, values), 3).collect():
        got.setdefault(r.component, {})[r.sample_name] = (r.score, r.variance_share)
    x = np.where(np.isfinite(values), values, np.nan)[:8]
    x = x - np.nanmean(x, axis=0)
    u, s, _ = np.linalg.svd(np.nan_to_num(x), full_matrices=False)
    assert sorted(got) == [1, 2, 3]
    for k, found in got.items():
        scores = u[:, k - 1] * s[k - 1]
        scores *= np.sign(scores[np.argmax(np.abs(scores))])
        assert {n: v[0] for n, v in found.items()} == {n: pytest.approx(float(v), abs=1e-9) for n, v in zip(NAMES[:8], scores)}
        assert [v[1] for v in found.values()] == pytest.approx([s[k - 1] ** 2 / (s**2).sum()] * 8)


def test_equal_samples_have_no_components(spark):
    assert principal_components(matrix_of(spark, np.full((len(NAMES), 7), 0.1)), 5).count() == 0
    assert principal_components(matrix_of(spark, np.full((len(NAMES), 7), np.nan)), 5).count() == 0


def best_mix(products):
    """The least distance over all choices of profiles that take part, each solved by Lagrange's equations."""
    best = np.inf
    for k in range(1, len(products) + 1):
        for own in itertools.combinations(range(len(products)), k):
            system = np.block([[products[np.ix_(own, own)], np.ones((k, 1))], [np.ones((1, k)), np.zeros((1, 1))]])
            w = np.linalg.lstsq(system, np.append(np.zeros(k), 1.0), rcond=None)[0][:k]
            if (w >= -1e-12).all() and abs(w.sum() - 1) < 1e-9:
                best = min(best, w @ products[np.ix_(own, own)] @ w)
    return max(best, 0) ** 0.5


def test_nearest_shares_of_random_profiles():
    rng = np.random.default_rng(6)
    for trial in range(300):
        profiles = rng.random((30, int(rng.integers(1, 7))))
        if trial % 3 == 0:
            profiles[:, -1] = profiles[:, 0]
        level = profiles @ rng.dirichlet(np.full(profiles.shape[1], 0.4)) + rng.normal(0, 0.2, 30) * (trial % 2)
        products = (d := level[:, None] - profiles).T @ d / 30
        shares = nearest_shares(products)
        assert (shares >= 0).all() and shares.sum() == pytest.approx(1)
        assert max(shares @ products @ shares, 0) ** 0.5 <= best_mix(products) + 1e-6


def test_tissue_shares(spark, values):
    got = {(r.sample_name, r.label): r for r in tissue_shares(matrix_of(spark, values), {"mix_1", "mix_2", "empty_1"}).collect()}
    assert set(got) == set(itertools.product(("mix_1", "mix_2", "empty_1"), ("liver", "placenta", "lung")))
    x = np.where(np.isfinite(values), values, np.nan)
    x[:, 40] = np.nan
    sums, counts = (np.array([f(x[own]).sum(axis=0) for own in ([0, 1], [2, 3], [4])]) for f in (np.nan_to_num, np.isfinite))
    profiles = np.where(counts > 0, sums / np.maximum(counts, 1), np.nan)
    for name in ("mix_1", "mix_2"):
        level = x[NAMES.index(name)]
        both = np.isfinite(level) & np.isfinite(profiles).all(axis=0)
        d = (level - profiles)[:, both]
        shares = np.array([got[name, label].share for label in ("liver", "placenta", "lung")])
        rmse = got[name, "liver"].rmse
        assert got[name, "lung"].n_regions == both.sum() and shares.sum() == pytest.approx(1)
        assert rmse == pytest.approx(np.sqrt(np.mean((shares @ d) ** 2))) and rmse <= best_mix(d @ d.T / both.sum()) + 1e-6
    assert got["mix_1", "placenta"].share == pytest.approx(0.7, abs=0.1)
    assert (got["empty_1", "liver"].share, got["empty_1", "liver"].rmse, got["empty_1", "liver"].n_regions) == (None, None, 0)
    with pytest.raises(EmptyResultError):
        tissue_shares(matrix_of(spark, values), set(NAMES))


def test_tracks_do_not_overlap(spark, monkeypatch):
    monkeypatch.setattr(tracks, "STRETCH_BASES", 10)
    sites = [("liver_1", 5, 7, 0.5), ("liver_1", 5, 9, 1.0), ("liver_2", 5, 6, 0.25), ("liver_2", 8, 60, 1.0), ("liver_1", 47, 49, 0.0), ("liver_1", 50, 50, 1.0), ("lung_1", 6, 8, float("inf")), ("lung_1", 9, 11, 0.5)]
    values = tracks.position_values(spark.createDataFrame([(s, "chr1", *r) for s, *r in sites], "sample_name string, chrom string, site_start long, site_end long, rate double"))
    got = sorted(tuple(r) for r in tracks.label_tracks(values.where("value is not null")).collect())
    assert got == [("liver", "chr1", 5, 8, 0.5, 2), ("liver", "chr1", 8, 47, 1.0, 1), ("liver", "chr1", 47, 49, 0.0, 1), ("lung", "chr1", 9, 11, 0.5, 1)]
