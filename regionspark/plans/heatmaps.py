"""Heatmap jobs: sample rows, label separators, region vectors, distances,
average-linkage merges, leaf order, tiles, and the whole workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.layout import Heatmap, heatmap, in_row_order, label_boundaries as boundaries
from ..operators.layout import label_groups as groups
from ..operators.layout import order_samples
from ..operators.layout import region_vectors as vectors_of
from ..operators.cluster import average_linkage, region_distances as distances_of
from ..operators.markers import DEFAULT_DROP, DEFAULT_MAX_MISSING, DEFAULT_TARGET, DEFAULT_THRESHOLD, prepare, select_markers
from ..session import scratch_path
from ..sinks.files import level_manifest, write_bed, write_matrix, write_overlaps, write_region_levels, write_table
from ..store import materialize
from pyspark.sql import functions as F

from ..operators.levels import region_mean_rate, region_pooled_rate
from ..operators.overlap import overlap_join
from ..sources.bedgraph import parsed_lines
from ..sources.regions import read_regions
from ..sources.sheet import sample_name_conflicts as name_conflicts
from . import inputs
from ..operators.matrix import RegionMatrix
from .matrices import existing_matrix, grid_of, prepared_matrix
from .sites import on_one_scale, rate_scales


def sample_row_order(spark: SparkSession, base: str) -> DataFrame:
    """Prepared samples numbered 0..n-1 by (label, sample_name)."""
    return order_samples(prepared_matrix(spark, base))


def label_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Row positions where the tissue label changes."""
    return boundaries(sample_row_order(spark, base))


def label_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per label: first row, row count and text anchor."""
    return groups(sample_row_order(spark, base))


def region_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each prepared region's levels in row order, missing as 0, with its leaf id."""
    return vectors_of(in_row_order(prepared_matrix(spark, base)))


def region_distances(spark: SparkSession, base: str) -> DataFrame:
    """Euclidean distance of every pair of prepared region vectors."""
    v = materialize(spark, region_vectors(spark, base), "region-vectors")
    return distances_of(v)


def average_linkage_merges(spark: SparkSession, base: str) -> DataFrame:
    """The UPGMA dendrogram of the prepared regions."""
    return average_linkage(region_vectors(spark, base))


def dendrogram_leaf_order(spark: SparkSession, base: str) -> DataFrame:
    """Each prepared region's heatmap column from the dendrogram."""
    return heatmap(prepared_matrix(spark, base)).columns


def _write_layout(spark: SparkSession, h: Heatmap, out: str) -> DataFrame:
    write_table(h.tiles, f"{out}/tiles")
    write_table(h.boundaries, f"{out}/label_boundaries")
    write_table(h.groups, f"{out}/label_groups")
    return spark.read.parquet(f"{out}/tiles")


def matrix_heatmap(m: RegionMatrix, out: str, threshold: float | None = None, target: str = DEFAULT_TARGET,
                   max_missing: float = DEFAULT_MAX_MISSING, drop=DEFAULT_DROP, bed: str | None = None) -> DataFrame:
    """Heatmap tiles of any matrix under the given filter settings, written under ``out`` with separators and anchors.

    With a ``threshold`` only regions whose contrast exceeds it are drawn, and
    they are also written as BED, to ``bed`` or under ``out``.
    """
    p = prepare(m, target, max_missing, drop).matrix
    if threshold is not None:
        p = select_markers(p, target, threshold)
        write_bed(p.region_keys(), bed or f"{out}/markers.bed")
    return _write_layout(m.spark, heatmap(p), out)


def heatmap_from_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Tiles of the default heatmap of the existing matrix; separators and anchors written beside them."""
    return matrix_heatmap(existing_matrix(spark, base), scratch_path(spark, "heatmap_from_matrix"))


def marker_heatmap_from_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Tiles of the heatmap of marker regions only; the markers are written as BED."""
    return matrix_heatmap(existing_matrix(spark, base), scratch_path(spark, "marker_heatmap_from_matrix"), DEFAULT_THRESHOLD)


def heatmap_from_matrix_settings(spark: SparkSession, base: str) -> DataFrame:
    """The heatmap of liver markers: looser filters, and samples of fetal tissue and of anything from the cord left out."""
    out = scratch_path(spark, "heatmap_from_matrix_settings")
    return matrix_heatmap(existing_matrix(spark, base), out, 0.3, "liver", 0.5, ("fetal", "^cord"))


def workflow(spark: SparkSession, base: str, mode: str = "rate", threshold: float | None = None,
             target: str = DEFAULT_TARGET, max_missing: float = DEFAULT_MAX_MISSING, drop=DEFAULT_DROP,
             one_scale: bool = False) -> DataFrame:
    """The whole run from sheet, lines and regions to heatmap tiles, writing every stage's files.

    Lines are parsed once and joined once to the distinct region keys (with
    the number of rows listing each); that written pair table feeds both the
    overlap files (one line per listed region row) and the region levels.
    Writes the sample-name validation report first, then overlap files,
    per-sample level files and their manifest, the wide
    matrix, optionally the marker BED, and the layout tables.  With
    ``one_scale``, levels of samples whose rates are percentages are divided
    by 100 before anything is made of them.
    """
    out = scratch_path(spark, f"workflow-{mode}")
    write_table(name_conflicts(inputs.sheet(spark, base)), f"{out}/sample_name_conflicts")
    regions = read_regions(inputs.regions(spark, base))
    pairs = overlap_join(parsed_lines(inputs.current_lines(spark, base)), regions)
    pairs = materialize(spark, pairs, "workflow-pairs")
    listed = pairs.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("n_listed").cast("int")))).drop("_copy")
    write_overlaps(listed, f"{out}/overlaps")
    if mode == "rate":
        levels = region_mean_rate(pairs.filter("is_rate"))
    elif mode == "count":
        levels = region_pooled_rate(pairs.filter("is_count"))
    else:
        raise ValueError(f"mode must be 'rate' or 'count', not {mode!r}")
    if one_scale:
        scales = materialize(spark, rate_scales(spark, base), "scales")
        levels = on_one_scale(levels, scales).drop("scale")
    levels = materialize(spark, levels, f"levels_{mode}")
    write_region_levels(levels, f"{out}/levels")
    write_table(level_manifest(spark, f"{out}/levels"), f"{out}/manifest")
    m = grid_of(spark, base, levels)
    write_matrix(m, f"{out}/matrix.tsv")
    return matrix_heatmap(m, f"{out}/layout", threshold, target, max_missing, drop, f"{out}/markers.bed")


def heatmap_workflow(spark: SparkSession, base: str) -> DataFrame:
    """The default run: rate mode, no contrast filter."""
    return workflow(spark, base, "rate")


def heatmap_workflow_count_mode(spark: SparkSession, base: str) -> DataFrame:
    """The run with levels pooled from read counts."""
    return workflow(spark, base, "count")


def heatmap_workflow_markers(spark: SparkSession, base: str) -> DataFrame:
    """The run with a 0.8 contrast filter: only marker regions clustered, drawn and exported."""
    return workflow(spark, base, "rate", threshold=DEFAULT_THRESHOLD)


def heatmap_workflow_rescaled(spark: SparkSession, base: str) -> DataFrame:
    """The default run on one 0-1 scale, so that percentages don't saturate the colours."""
    return workflow(spark, base, "rate", one_scale=True)


def heatmap_workflow_settings(spark: SparkSession, base: str) -> DataFrame:
    """The run for another tissue: colon markers, with looser filters and both spellings of fetal dropped."""
    return workflow(spark, base, "rate", threshold=0.5, target="colon", max_missing=0.5, drop=("fetal", "Fetal"))
