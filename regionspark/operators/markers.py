"""Preprocessing and one-versus-rest marker selection on a :class:`RegionMatrix`.

Each region's missingness and contrast are computed from its own row, so
these steps add no shuffle to the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..errors import EmptyResultError, TargetLabelError
from ..functions.labels import is_autosome
from ..functions.text import computed_once
from .matrix import LEVELS, RegionMatrix, array_mean, count_null

DEFAULT_TARGET = "placenta"
DEFAULT_MAX_MISSING = 0.1
DEFAULT_DROP = ("fetal",)
DEFAULT_THRESHOLD = 0.8


def target_missingness(m: RegionMatrix, target: str = DEFAULT_TARGET, max_missing: float = DEFAULT_MAX_MISSING) -> DataFrame:
    """Per region: target samples, their missing cells, the missing share and whether it passes."""
    idx = m.require_target(target)
    n = len(idx)
    missing = count_null(m.values_at(idx)).cast("long")
    frac = missing / F.lit(float(n))
    return m.rows.select(
        *KEY,
        F.lit(n).cast("long").alias("n_target"),
        missing.alias("n_missing"),
        frac.alias("missing_fraction"),
        (frac <= F.lit(max_missing)).alias("kept"),
    )


def filter_by_missingness(m: RegionMatrix, target: str = DEFAULT_TARGET, max_missing: float = DEFAULT_MAX_MISSING) -> RegionMatrix:
    idx = m.require_target(target)
    frac = count_null(m.values_at(idx)) / F.lit(float(len(idx)))
    return m.with_rows(m.rows.filter(frac <= F.lit(max_missing)))


@dataclass(frozen=True)
class Prepared:
    """The matrix after preprocessing, with what each stage left."""

    matrix: RegionMatrix
    autosomal: RegionMatrix
    passing: RegionMatrix
    target: str


def prepare(
    m: RegionMatrix,
    target: str = DEFAULT_TARGET,
    max_missing: float = DEFAULT_MAX_MISSING,
    drop=DEFAULT_DROP,
    check_empty: bool = True,
) -> Prepared:
    """Autosomes, target missingness (over all target samples), label drop, empty check."""
    auto = m.keep_autosomes()
    passing = filter_by_missingness(auto, target, max_missing)
    dropped = passing.drop_labels(drop)
    if check_empty and (not dropped.samples or dropped.rows.isEmpty()):
        raise EmptyResultError("no data left after filtering; check the filter parameters")
    return Prepared(dropped, auto, passing, target)


def split_samples(m: RegionMatrix, target: str) -> tuple[list[int], list[int]]:
    """Positions of the target's samples and of all others; an error if either has none."""
    t_idx = m.target_positions(target)
    r_idx = [i for i in range(len(m.samples)) if i not in set(t_idx)]
    if not t_idx:
        raise TargetLabelError(f"no remaining sample has the target label {target!r}")
    if not r_idx:
        raise TargetLabelError(f"no remaining sample outside the target label {target!r}")
    return t_idx, r_idx


def contrast_columns(m: RegionMatrix, target: str):
    """(target_mean, rest_mean, diff) expressions; rest pools all other samples."""
    t_idx, r_idx = split_samples(m, target)
    t_mean = array_mean(m.values_at(t_idx))
    r_mean = array_mean(m.values_at(r_idx))
    return t_mean, r_mean, F.abs(t_mean - r_mean)


def target_contrast(m: RegionMatrix, target: str = DEFAULT_TARGET, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per region: target mean, pooled mean of all other samples, |difference| and the marker flag."""
    t_mean, r_mean, _ = contrast_columns(m, target)
    out = m.rows.select(*KEY, t_mean.alias("target_mean"), r_mean.alias("rest_mean"))
    diff = F.abs(F.col("target_mean") - F.col("rest_mean"))
    return out.select(
        "*", diff.alias("diff"), F.coalesce(diff > F.lit(threshold), F.lit(False)).alias("is_marker")
    )


def select_markers(m: RegionMatrix, target: str = DEFAULT_TARGET, threshold: float = DEFAULT_THRESHOLD) -> RegionMatrix:
    """Regions whose target-versus-rest difference is strictly above the threshold."""
    _, _, diff = contrast_columns(m, target)
    return m.with_rows(m.rows.filter(F.coalesce(diff > F.lit(threshold), F.lit(False))))


def every_label_contrast(m: RegionMatrix, max_missing: float = DEFAULT_MAX_MISSING, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Markers of every label against all other samples: ``label``, the key, both means, ``diff`` and ``direction``.

    One pass over a region's levels keeps each label's sum, number of values and
    number of missing ones; the rest's mean comes from the other labels' sums.
    """
    schema = "label string, chrom string, region_start long, region_end long, target_mean double, rest_mean double, diff double, direction string"
    if len(set(m.labels)) < 2:
        return m.spark.createDataFrame([], schema)
    m, spans = m.by_label()

    def tally(span: Column) -> Column:
        values = F.array_compact(F.slice(LEVELS, span.first, span.n))
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(span.label.alias("label"), span.n.alias("n"), F.size(values).alias("found"), total.alias("total"))

    def against_rest(own: Column) -> Column:
        zero = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("found"))
        others = F.filter("_tallies", lambda other: other.label != own.label)
        rest = F.aggregate(others, zero, lambda acc, x: F.struct((acc.total + x.total).alias("total"), (acc.found + x.found).alias("found")))
        return F.struct(own.alias("own"), rest.alias("rest"))

    tallies = computed_once(m.rows.select(*KEY, LEVELS), _tallies=F.transform(spans, tally))
    sides = tallies.select(*KEY, F.inline(F.transform("_tallies", against_rest)))
    means = sides.where((F.col("own.n") - F.col("own.found")) / F.col("own.n") <= max_missing).select(
        F.col("own.label").alias("label"), *KEY,
        F.try_divide("own.total", "own.found").alias("target_mean"), F.try_divide("rest.total", "rest.found").alias("rest_mean"),
    )
    direction = F.when(F.col("target_mean") > F.col("rest_mean"), "hyper").otherwise("hypo")
    return means.select("*", F.abs(F.col("target_mean") - F.col("rest_mean")).alias("diff"), direction.alias("direction")).where(F.col("diff") > threshold)


def filter_summary(m: RegionMatrix, target: str = DEFAULT_TARGET, max_missing: float = DEFAULT_MAX_MISSING,
                   drop=DEFAULT_DROP, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Regions and samples left after each stage: matrix, autosomes, missingness, drop_labels, contrast.

    All five region counts come from one pass over the region rows.
    """
    t_all = m.require_target(target)
    kept_after_drop = m.drop_labels(drop)
    keep_idx = [m.samples.index(s) for s in kept_after_drop.samples]
    auto = is_autosome(F.col("chrom"))
    passing = auto & ((count_null(m.values_at(t_all)) / F.lit(float(len(t_all)))) <= F.lit(max_missing))
    t_idx = [i for i in keep_idx if m.labels[i] == target]
    r_idx = [i for i in keep_idx if m.labels[i] != target]
    if not t_idx or not r_idx:
        raise TargetLabelError("the contrast needs target samples and other samples")
    diff = F.abs(array_mean(m.values_at(t_idx)) - array_mean(m.values_at(r_idx)))
    marker = passing & F.coalesce(diff > F.lit(threshold), F.lit(False))
    counts = m.rows.agg(
        F.count("*").alias("matrix"),
        F.count_if(auto).alias("autosomes"),
        F.count_if(passing).alias("missingness"),
        F.count_if(marker).alias("contrast"),
    )
    n_all, n_kept = len(m.samples), len(keep_idx)

    def samples_if(n_regions: str, n_samples: int):
        return F.when(F.col(n_regions) > 0, F.lit(n_samples)).otherwise(F.lit(0)).cast("long")

    def stage(name: str, order: int, n_regions: Column, n_samples: Column) -> Column:
        return F.struct(
            F.lit(name).alias("stage"),
            F.lit(order).alias("stage_order"),
            n_regions.cast("long").alias("n_regions"),
            n_samples.alias("n_samples"),
        )

    after_drop = F.when(F.lit(n_kept) > 0, F.col("missingness")).otherwise(F.lit(0))
    stages = F.array(
        stage("matrix", 1, F.col("matrix"), samples_if("matrix", n_all)),
        stage("autosomes", 2, F.col("autosomes"), samples_if("autosomes", n_all)),
        stage("missingness", 3, F.col("missingness"), samples_if("missingness", n_all)),
        stage("drop_labels", 4, after_drop, samples_if("missingness", n_kept)),
        stage("contrast", 5, F.col("contrast"), samples_if("contrast", n_kept)),
    )
    return counts.select(F.inline(stages)).select(
        "stage", F.col("stage_order").cast("int"), F.col("n_regions").cast("long"), F.col("n_samples").cast("long")
    )
