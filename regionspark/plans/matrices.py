"""Jobs that build, read, filter and summarise the region-by-sample matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..functions.colors import level_color
from ..functions.labels import MATRIX_KEY_COLUMNS, is_autosome, matches_any, region_id, region_id_parts, tissue_label
from ..operators import significance, similarity
from ..operators.markers import (
    DEFAULT_DROP,
    DEFAULT_MAX_MISSING,
    DEFAULT_TARGET,
    DEFAULT_THRESHOLD,
    every_label_contrast,
    filter_summary,
    prepare,
    select_markers,
)
from ..operators.markers import target_contrast as contrast
from ..operators.markers import target_missingness as missingness
from ..operators.matrix import LEVELS, RegionMatrix, array_spread
from ..session import scratch_path
from ..sinks.files import write_bed, write_matrix, write_table
from ..sources import level_files as L
from . import inputs
from .sites import count_levels, rate_levels
from ..store import distinct_names, materialize

THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


# ---- the existing wide matrix -------------------------------------------

def existing_matrix(spark: SparkSession, base: str) -> RegionMatrix:
    return RegionMatrix.from_wide(inputs.tissue_matrix(spark, base))


def prepared_matrix(spark: SparkSession, base: str) -> RegionMatrix:
    return prepare(existing_matrix(spark, base)).matrix


def matrix_long_cells(spark: SparkSession, base: str) -> DataFrame:
    """The wide matrix in long form with labels; repeated keys collapse, NaN is NULL."""
    return existing_matrix(spark, base).cells()


def sample_labels(spark: SparkSession, base: str) -> DataFrame:
    """Tissue label of every sample name in the sheet, the manifest and the matrix columns."""
    matrix_cols = [c for c in inputs.tissue_matrix(spark, base).columns if c not in MATRIX_KEY_COLUMNS]
    names = (
        inputs.sheet(spark, base).select("sample_name")
        .unionByName(inputs.manifest(spark, base).select("sample_name"))
        .unionByName(spark.createDataFrame([(c,) for c in matrix_cols], "sample_name string"))
        .distinct()
    )
    return names.select("sample_name", tissue_label(F.col("sample_name")).alias("label"))


def keep_autosomes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct matrix regions on chr1..chr22 (exact names)."""
    return inputs.tissue_matrix(spark, base).select(*KEY).filter(is_autosome(F.col("chrom"))).distinct()


def region_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct matrix region with its ``chrom-start-end`` id."""
    keys = inputs.tissue_matrix(spark, base).select(*KEY).distinct()
    return keys.select(*KEY, region_id(F.col("chrom"), F.col("region_start"), F.col("region_end")).alias("region_id"))


def parse_region_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids built from the region list, parsed back into keys from the right."""
    ids = inputs.keys(spark, base).select(
        region_id(F.col("chrom"), F.col("region_start"), F.col("region_end")).alias("region_id")
    ).distinct()
    chrom, start, end = region_id_parts(F.col("region_id"))
    return ids.select("region_id", chrom.alias("chrom"), start.alias("region_start"), end.alias("region_end"))


def drop_label_samples(spark: SparkSession, base: str, patterns=DEFAULT_DROP) -> DataFrame:
    """Matrix samples whose label matches none of the drop patterns."""
    m = existing_matrix(spark, base)
    return m.sample_table().filter(~matches_any(F.col("label"), patterns)).select("sample_name", "label")


def target_missingness(spark: SparkSession, base: str) -> DataFrame:
    """Per autosomal region: share of target samples missing and whether it passes 0.1."""
    return missingness(existing_matrix(spark, base).keep_autosomes(), DEFAULT_TARGET, DEFAULT_MAX_MISSING)


def prepared_cells(spark: SparkSession, base: str) -> DataFrame:
    """The matrix preprocessed with the workflow defaults, in long form."""
    return prepared_matrix(spark, base).cells()


def target_contrast(spark: SparkSession, base: str) -> DataFrame:
    """Per prepared region: target mean, pooled rest mean, difference and marker flag."""
    return contrast(prepared_matrix(spark, base), DEFAULT_TARGET, DEFAULT_THRESHOLD)


def marker_regions_bed(spark: SparkSession, base: str) -> DataFrame:
    """Marker regions (difference above 0.8), written as a BED3 file."""
    markers = select_markers(prepared_matrix(spark, base), DEFAULT_TARGET, DEFAULT_THRESHOLD).region_keys()
    out = scratch_path(spark, "marker_regions_bed")
    write_bed(markers, f"{out}/markers.bed")
    return markers


def filter_stage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Regions and samples left after each preprocessing stage."""
    return filter_summary(existing_matrix(spark, base))


def markers_per_tissue(spark: SparkSession, base: str, drop=DEFAULT_DROP, max_missing: float = DEFAULT_MAX_MISSING,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One-versus-rest markers for every tissue label in turn, in one pass over the regions."""
    return every_label_contrast(existing_matrix(spark, base).keep_autosomes().drop_labels(drop), max_missing, threshold)


def marker_counts_by_threshold(spark: SparkSession, base: str, thresholds=THRESHOLDS) -> DataFrame:
    """Marker, hyper and hypo counts at several contrast thresholds, from one pass."""
    c = contrast(prepared_matrix(spark, base), DEFAULT_TARGET, DEFAULT_THRESHOLD)
    hyper = F.col("target_mean") > F.col("rest_mean")
    aggs = []
    for i, t in enumerate(thresholds):
        over = F.coalesce(F.col("diff") > F.lit(t), F.lit(False))
        aggs += [F.count_if(over).alias(f"m{i}"), F.count_if(over & hyper).alias(f"h{i}")]
    counts = c.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"m{i}").alias("n_markers"), F.col(f"h{i}").alias("n_hyper"))
        for i, t in enumerate(thresholds)
    ])
    return counts.select(F.inline(rows)).select(
        "threshold", F.col("n_markers").cast("long"), F.col("n_hyper").cast("long"),
        (F.col("n_markers") - F.col("n_hyper")).cast("long").alias("n_hypo"),
    )


def sample_missingness_qc(spark: SparkSession, base: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Per matrix sample: share of autosomal regions where its level is missing.

    Cells are exploded by sample position and counted per position; partial
    aggregation leaves one row per sample per task before the shuffle.
    """
    m = existing_matrix(spark, base).keep_autosomes()
    n_regions = m.rows.count()
    cells = m.rows.select(F.posexplode(F.col(LEVELS)).alias("sample_pos", "level"))
    missing = cells.groupBy("sample_pos").agg(F.count_if(F.col("level").isNull()).alias("n_missing"))
    samples = F.broadcast(m.sample_table())
    out = samples.join(missing, "sample_pos", "left")
    n_missing = F.coalesce(F.col("n_missing"), F.lit(0)).cast("long")
    return out.select(
        "sample_name", "label", F.lit(n_regions).cast("long").alias("n_regions"), n_missing.alias("n_missing"),
        (n_missing / F.lit(float(n_regions)) if n_regions else F.lit(None).cast("double")).alias("missing_fraction"),
        (F.col("label") == F.lit(target)).alias("is_target"),
    )


def heatmap_cell_colors(spark: SparkSession, base: str) -> DataFrame:
    """Every matrix cell with its heatmap colour."""
    cells = matrix_long_cells(spark, base)
    return cells.select(*KEY, "sample_name", F.col("level").isNull().alias("is_missing"), level_color(F.col("level")).alias("color"))


def tissue_level_spread(spark: SparkSession, base: str) -> DataFrame:
    """Per region and tissue label of the existing matrix: how far the label's samples agree.

    Counts samples and non-null levels, and gives min, max, mean and sample
    standard deviation of the non-null levels; all chromosomes, one pass over
    the region rows.
    """
    m = existing_matrix(spark, base)
    if not m.samples:
        return spark.createDataFrame([], "chrom string, region_start long, region_end long, label string, n_samples long, n_values long, min_level double, max_level double, mean_level double, sd_level double")
    m, spans = m.by_label()
    spread = F.transform(spans, lambda s: F.struct(
        s.label.alias("label"), s.n.cast("long").alias("n_samples"), array_spread(F.slice(LEVELS, s.first, s.n)).alias("s")))
    rows = m.rows.select(*KEY, F.inline(spread))
    return rows.select(*KEY, "label", "n_samples", "s.n_values", "s.min_level", "s.max_level", "s.mean_level", "s.sd_level")


def sample_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every pair of samples of the existing matrix, to spot swapped samples."""
    return similarity.sample_correlation(existing_matrix(spark, base))


def mislabelled_samples(spark: SparkSession, base: str) -> DataFrame:
    """Each sample of the existing matrix against every tissue's mean profile."""
    return similarity.label_resemblance(existing_matrix(spark, base))


def region_significance(spark: SparkSession, base: str) -> DataFrame:
    """Per prepared region: a t-test of placenta against all other samples, with false discovery rates."""
    return significance.region_significance(prepared_matrix(spark, base))


# ---- matrices built from level files and from raw sites ---------------------

def level_file_matrix(spark: SparkSession, base: str) -> RegionMatrix:
    levels = materialize(spark, L.read_level_files(inputs.manifest(spark, base), inputs.level_lines(spark, base)), "level_files")
    samples = distinct_names(levels)
    return RegionMatrix.from_levels(levels, inputs.keys(spark, base), samples).materialized("level-file-matrix")


def read_level_files(spark: SparkSession, base: str) -> DataFrame:
    """Typed levels of every manifest sample's level file."""
    return L.read_level_files(inputs.manifest(spark, base), inputs.level_lines(spark, base))


def skipped_level_samples(spark: SparkSession, base: str) -> DataFrame:
    """Manifest samples whose level file is missing or has no usable line."""
    return L.skipped_level_samples(inputs.manifest(spark, base), inputs.level_lines(spark, base))


def orphan_level_keys(spark: SparkSession, base: str) -> DataFrame:
    """Level-file keys that match no region of the list, per sample, written as a report."""
    levels = read_level_files(spark, base)
    report = (
        levels.join(inputs.keys(spark, base), list(KEY), "left_anti")
        .groupBy("sample_name", *KEY).agg(F.count("*").alias("n_lines"))
    )
    out = scratch_path(spark, "orphan_level_keys")
    write_table(report, out)
    return spark.read.parquet(out)


def _grid_cells(m: RegionMatrix) -> DataFrame:
    return m.cells().select(*KEY, "sample_name", "level")


def _with_matrix_file(spark: SparkSession, m: RegionMatrix, label: str) -> None:
    out = scratch_path(spark, label)
    write_matrix(m, f"{out}/matrix.tsv")


def matrix_from_level_files(spark: SparkSession, base: str) -> DataFrame:
    """Full region x sample grid from the earlier batch's level files; wide TSV and skip report written."""
    m = level_file_matrix(spark, base)
    _with_matrix_file(spark, m, "matrix_from_level_files")
    write_table(skipped_level_samples(spark, base), scratch_path(spark, "skipped_level_samples"))
    return _grid_cells(m)


def site_levels(spark: SparkSession, base: str, mode: str = "rate") -> DataFrame:
    """Region levels from raw lines, written once to the shared folder."""
    levels = rate_levels(spark, base) if mode == "rate" else count_levels(spark, base)
    return materialize(spark, levels, f"levels_{mode}")


def grid_of(spark: SparkSession, base: str, levels: DataFrame) -> RegionMatrix:
    """The grid of all region keys x samples that have at least one level."""
    return RegionMatrix.from_levels(levels, inputs.keys(spark, base), distinct_names(levels)).materialized("site-matrix")


def site_matrix(spark: SparkSession, base: str, mode: str = "rate") -> RegionMatrix:
    """The grid of all region keys x samples with at least one level, from raw lines."""
    return grid_of(spark, base, site_levels(spark, base, mode))


def methylation_cells_rate(spark: SparkSession, base: str) -> DataFrame:
    """Dense grid of rate-mode levels, all chromosomes; wide TSV written."""
    m = site_matrix(spark, base, "rate")
    _with_matrix_file(spark, m, "methylation_cells_rate")
    return _grid_cells(m)


def methylation_cells_count(spark: SparkSession, base: str) -> DataFrame:
    """Dense grid of count-mode levels, all chromosomes; wide TSV written."""
    m = site_matrix(spark, base, "count")
    _with_matrix_file(spark, m, "methylation_cells_count")
    return _grid_cells(m)


def wide_matrix_export(spark: SparkSession, base: str) -> DataFrame:
    """The rate-mode grid as the wide matrix: one row per region, one column per sample."""
    m = site_matrix(spark, base, "rate")
    _with_matrix_file(spark, m, "wide_matrix_export")
    return m.wide()


def sites_to_marker_bed(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines to the BED of placenta marker regions in one run."""
    m = site_matrix(spark, base, "rate")
    p = prepare(m, DEFAULT_TARGET, DEFAULT_MAX_MISSING, DEFAULT_DROP, check_empty=False).matrix
    markers = select_markers(p, DEFAULT_TARGET, DEFAULT_THRESHOLD).region_keys()
    out = scratch_path(spark, "sites_to_marker_bed")
    write_bed(markers, f"{out}/markers.bed")
    return markers
