"""Which tissues a sample is made of, by the profiles of known ones.

The shares of a sample are those whose mix of profiles comes nearest to its
levels.  As shares sum to 1, the distance depends only on how the sample
differs from every profile: each task sums the products of these differences
for every pair of profiles over its regions.  The sums are a small matrix per sample,
from which its shares follow exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..errors import EmptyResultError
from .matrix import LEVELS, RegionMatrix, array_mean
from .similarity import finite

#: Gains below this are rounding.
LEAST_GAIN = 1e-14


def nearest_shares(products: np.ndarray) -> np.ndarray:
    """The shares w >= 0 with sum 1 for which ``w @ products @ w`` is least.

    ``products`` are the mean products of differences.  Profiles join one by
    one while that brings the mix nearer, and leave when their share would
    fall below 0 (the active-set method for non-negative least squares).
    """
    # Least squares with one more equation, sum(u) = 1, give the shares but for their scale.
    system, n = products + 1.0, len(products)
    shares, inside = np.zeros(n), np.zeros(n, dtype=bool)
    for _ in range(10 * n):
        gain = np.where(inside, 0.0, 1.0 - system @ shares)
        if gain.max() <= LEAST_GAIN:
            break
        inside[np.argmax(gain)] = True
        while True:
            wanted = np.zeros(n)
            wanted[inside] = np.linalg.lstsq(system[np.ix_(inside, inside)], np.ones(inside.sum()), rcond=None)[0]
            below = inside & (wanted <= 0)
            if not below.any():
                break
            steps = shares[below] / np.maximum(shares[below] - wanted[below], np.finfo(float).tiny)
            shares = np.where(inside, shares + steps.min() * (wanted - shares), 0.0)
            inside &= shares > LEAST_GAIN
            shares[~inside] = 0.0
        shares = wanted
    return shares / shares.sum()


def _profiles(m: RegionMatrix, drop: tuple[str, ...], mixtures: set[str]) -> tuple[list[str], Column]:
    """Labels with a profile, in order, and each region's array of them."""
    known = m.select_samples([i for i, s in enumerate(m.samples) if s not in mixtures]).drop_labels(drop)
    place = {s: i for i, s in enumerate(m.samples)}
    members: dict[str, list[int]] = {}
    for sample, label in zip(known.samples, known.labels):
        members.setdefault(label, []).append(place[sample])
    measured = m.rows.select(F.posexplode(LEVELS).alias("place", "level")).where("level is not null").select("place").distinct()
    some = {r.place for r in measured.collect()}
    labels = sorted(label for label, own in members.items() if some & set(own))
    if not labels:
        raise EmptyResultError("no reference sample has a level")
    return labels, F.transform(F.lit([members[label] for label in labels]), lambda own: array_mean(F.transform(own, lambda i: F.get(LEVELS, i))))


def tissue_shares(m: RegionMatrix, mixtures: set[str], drop: tuple[str, ...] = ("fetal",)) -> DataFrame:
    """``sample_name, label, share, n_regions, rmse``: the tissue shares of every sample in ``mixtures``.

    All other samples are references.  A label's profile is their mean level in
    each region; labels that match ``drop`` or have no level get none.  Only
    regions where the sample and every profile have a level count; without any,
    ``share`` and ``rmse`` are null.  ``rmse`` is how far the mix stays from the sample.
    """
    m = m.with_rows(m.rows.select(*KEY, finite(F.col(LEVELS)).alias(LEVELS)))
    labels, profiles = _profiles(m, drop, mixtures)
    mixed = [i for i, s in enumerate(m.samples) if s in mixtures]
    names = [m.samples[i] for i in mixed]

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, products = np.zeros(len(names), np.int64), np.zeros((len(names), len(labels), len(labels)))
        for batch in batches:
            levels, profiles = (batch[c].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for c in ("mixed", "profiles"))
            complete = np.isfinite(profiles).all(axis=1)
            for k, level in enumerate(levels.T):
                own = complete & np.isfinite(level)
                apart = level[own, None] - profiles[own]
                n[k] += own.sum()
                products[k] += apart.T @ apart
        yield pa.RecordBatch.from_pydict({"sample_name": names, "n": n, "products": list(products.reshape(len(names), len(labels) ** 2))})

    def solve(sums: pd.DataFrame) -> pd.DataFrame:
        n = int(sums["n"].sum())
        out = pd.DataFrame({"sample_name": sums["sample_name"].iloc[0], "label": labels, "share": None, "n_regions": n, "rmse": None})
        if n:
            mean = np.sum(sums["products"].tolist(), axis=0).reshape(len(labels), -1) / n
            shares = nearest_shares(mean)
            out["share"], out["rmse"] = shares, max(shares @ mean @ shares, 0.0) ** 0.5
        return out

    compared = m.rows.select(m.values_at(mixed).alias("mixed"), profiles.alias("profiles"))
    # A row without regions for each sample, as the table may have none.
    none = m.spark.createDataFrame([(s, 0, [0.0] * len(labels) ** 2) for s in names], "sample_name string, n long, products array<double>")
    sums = compared.mapInArrow(differences, none.schema).unionByName(none)
    return sums.groupBy("sample_name").applyInPandas(solve, "sample_name string, label string, share double, n_regions long, rmse double")
