"""Tests for a level difference between one tissue and all others, region by region.

Each region is tested from its own row.  Only the false discovery rates look
across regions; they come from distributed ranks and one small row per block
of ranks, so no task sorts all regions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .. import KEY
from ..store import materialize
from .markers import DEFAULT_TARGET, split_samples
from .matrix import RegionMatrix, array_spread
from .ordinal import with_ordinal

#: Regions of neighbouring rank whose false discovery rates are found in one task.
BLOCK = 100_000
#: Terms of the continued fraction; its error falls below double precision long before.
TERMS = 300


def t_test_p_values(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Two-sided p-values of Student's t, as the regularised incomplete beta function I_x(freedom / 2, 1 / 2).

    The function's continued fraction converges fast below its mean; above it,
    the complement is taken.
    """
    a, b = freedom / 2, np.full_like(freedom, 0.5)
    x, y = freedom / (freedom + t * t), t * t / (freedom + t * t)
    log_beta = np.array([math.lgamma(v) + math.lgamma(0.5) - math.lgamma(v + 0.5) for v in a])
    with np.errstate(divide="ignore"):
        weight = np.exp(a * np.log(x) + b * np.log(y) - log_beta)
    swap = x > (a + 1) / (a + b + 2)
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, y, x)
    fraction = np.ones_like(x)
    for m in range(TERMS, -1, -1):
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd / fraction
        if m:
            fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    tail = weight / (a * fraction)
    return np.clip(np.where(swap, 1 - tail, tail), 0, 1)


@F.pandas_udf(DoubleType())
def _p_value(t: pd.Series, freedom: pd.Series) -> pd.Series:
    out, given = pd.Series(np.nan, t.index), t.notna() & freedom.notna()
    out[given] = t_test_p_values(t[given].to_numpy(float), freedom[given].to_numpy(float))
    return out.astype(object).where(given, None)


def _finite(values: Column) -> Column:
    return F.filter(values, lambda x: F.abs(x) < F.lit(float("inf")))


def _mean_variance(side: str) -> Column:
    """Variance of the side's mean; exactly 0 when its levels are all equal."""
    equal = F.col(f"{side}.min_level") == F.col(f"{side}.max_level")
    return F.when(F.col(f"{side}.n_values") > 1, F.when(equal, 0.0).otherwise(F.pow(f"{side}.sd_level", F.lit(2)) / F.col(f"{side}.n_values")))


def false_discovery_rates(tests: DataFrame) -> DataFrame:
    """Adds ``q_value`` (Benjamini-Hochberg) to rows with a ``p_value``; null where that is null.

    ``tests`` is read more than once, so it should be a written table.
    """
    ranked = with_ordinal(tests.where("p_value IS NOT NULL"), ["p_value"], "_rank")
    n = tests.where("p_value IS NOT NULL").count()
    bounds = ranked.withColumn("_bound", F.col("p_value") * (F.lit(float(n)) / (F.col("_rank") + 1))).withColumn("_block", F.floor(F.col("_rank") / BLOCK))
    following = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    later = bounds.groupBy("_block").agg(F.min("_bound").alias("_least")).select("_block", F.min("_least").over(following).alias("_later"))
    least = F.min("_bound").over(Window.partitionBy("_block").orderBy(F.desc("_rank")))
    rated = bounds.withColumn("_own", least).join(F.broadcast(later), "_block")
    rated = rated.select(*tests.columns, F.least(F.lit(1.0), "_own", "_later").alias("q_value"))
    return rated.unionByName(tests.where("p_value IS NULL").withColumn("q_value", F.lit(None).cast("double")))


def region_significance(m: RegionMatrix, target: str = DEFAULT_TARGET) -> DataFrame:
    """Welch's t-test of target against other samples in every region, with false discovery rates.

    Only finite levels count.  ``p_value`` is null when a side has fewer than
    two of them or when neither side varies.  Fails if a side has no sample.
    """
    target_at, rest_at = split_samples(m, target)
    sides = m.rows.select(*KEY, array_spread(_finite(m.values_at(target_at))).alias("a"), array_spread(_finite(m.values_at(rest_at))).alias("b"))
    parts = sides.select(
        *KEY, F.col("a.n_values").alias("n_target"), F.col("b.n_values").alias("n_rest"),
        (F.col("a.mean_level") - F.col("b.mean_level")).alias("mean_diff"), _mean_variance("a").alias("_a"), _mean_variance("b").alias("_b"),
    )
    total = F.col("_a") + F.col("_b")
    share = F.when(total > 0, F.col("_a") / total)
    freedom = 1 / (share * share / (F.col("n_target") - 1) + (1 - share) * (1 - share) / (F.col("n_rest") - 1))
    t = F.when(total > 0, F.col("mean_diff") / F.sqrt(total))
    tests = parts.select(*KEY, "n_target", "n_rest", "mean_diff", _p_value(t, freedom).alias("p_value"))
    return false_discovery_rates(materialize(m.spark, tests, "region_tests"))
