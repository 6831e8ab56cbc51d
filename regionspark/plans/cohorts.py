"""Jobs that bring studies together or start one without a region list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import KEY
from ..operators.composition import tissue_shares
from ..operators.levels import region_levels
from ..operators.markers import DEFAULT_TARGET, DEFAULT_THRESHOLD, prepare, target_contrast
from ..operators.matrix import RegionMatrix
from ..operators.tracks import label_tracks, position_values
from ..operators.variation import principal_components
from ..session import scratch_path
from ..sinks.files import write_bed, write_matrix, write_tracks
from ..sources.tables import broadcast_if_small
from ..store import distinct_names, materialize
from . import inputs, matrices, sites

#: Bases in each window in which markers are looked for.
WINDOW_BASES = 1000


def marker_replication(spark: SparkSession, base: str, target: str = DEFAULT_TARGET, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Whether the existing matrix's markers show the same difference in the samples of the new run.

    ``replicated`` needs a difference of the same sign beyond the threshold;
    ``untested`` markers have no comparable levels in the new run.
    """
    signed = F.col("target_mean") - F.col("rest_mean")
    known = target_contrast(matrices.prepared_matrix(spark, base), target, threshold).where("is_marker").select(*KEY, signed.alias("matrix_diff"))
    levels = materialize(spark, sites.rescaled_levels(spark, base), "rescaled_levels")
    fresh = prepare(matrices.grid_of(spark, base, levels), target, check_empty=False).matrix
    new = target_contrast(fresh, target, threshold).select(*KEY, signed.alias("new_diff"))
    holds = (F.abs("new_diff") > threshold) & (F.signum("new_diff") == F.signum("matrix_diff"))
    status = F.when(F.col("new_diff").isNull(), "untested").when(holds, "replicated").otherwise("not_replicated")
    return known.join(new, list(KEY), "left").select(*KEY, "matrix_diff", "new_diff", status.alias("status"))


def _prefixed(chrom: Column) -> Column:
    """``chr1`` for ``1`` and so on, ``chrM`` for ``MT``; other names stay."""
    return F.when(chrom == "MT", "chrM").when(chrom.rlike(r"\A([1-9]|1[0-9]|2[0-2]|X|Y)\z"), F.concat(F.lit("chr"), chrom)).otherwise(chrom)


def _cohort(spark: SparkSession, base: str) -> tuple[RegionMatrix, dict[str, str]]:
    """The joined matrix of all studies, and the source of each sample."""
    keys = inputs.keys(spark, base)
    named = sites.parse_rate_sites(spark, base).withColumn("chrom", _prefixed(F.col("chrom")))
    scales = materialize(spark, sites.rate_scales(spark, base), "scales")
    run = materialize(spark, sites.on_one_scale(region_levels(named, keys), scales), "run_levels")
    files = materialize(spark, matrices.read_level_files(spark, base), "file_levels")
    old = matrices.existing_matrix(spark, base)
    source_of: dict[str, str] = {}
    for source, names in (("sites", distinct_names(run)), ("level_files", distinct_names(files)), ("matrix", old.samples)):
        for name in names:
            source_of.setdefault(name, source)
    samples = _sources(spark, source_of)
    parts = [levels.select("sample_name", *KEY, "level", F.lit(source).alias("source")) for source, levels in (("sites", run), ("level_files", files), ("matrix", old.cells()))]
    levels = parts[0].unionByName(parts[1]).unionByName(parts[2]).join(samples, ["sample_name", "source"], "left_semi")
    return RegionMatrix.from_levels(levels, keys, source_of).materialized("cohort-matrix"), source_of


def _sources(spark: SparkSession, source_of: dict[str, str]) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(source_of.items()), "sample_name string, source string"))


def cohort_matrix(spark: SparkSession, base: str) -> DataFrame:
    """One matrix of the new run's samples, the earlier batch's level files and the existing matrix.

    A sample that several of them hold is taken from the first.  Chromosome
    names and rate scales of the new run are brought in line with the others.
    The wide matrix file is written too.
    """
    m, source_of = _cohort(spark, base)
    write_matrix(m, f"{scratch_path(spark, 'cohort_matrix')}/matrix.tsv")
    return m.cells().join(_sources(spark, source_of), "sample_name").select(*KEY, "sample_name", "source", "level")


def cohort_pca(spark: SparkSession, base: str) -> DataFrame:
    """Every sample's place on the first five axes of variation of the joined cohort.

    Samples that lie together by ``source`` and not by ``label`` point to a
    difference between the runs.
    """
    m, source_of = _cohort(spark, base)
    found = principal_components(m.keep_autosomes(), 5)
    return found.join(_sources(spark, source_of), "sample_name").select("sample_name", "source", "label", "component", "score", "variance_share")


def tissue_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Which tissues each sample of the new run is made of, with all stored samples as profiles."""
    m, source_of = _cohort(spark, base)
    return tissue_shares(m.keep_autosomes(), {s for s, source in source_of.items() if source == "sites"})


def tissue_methylomes(spark: SparkSession, base: str) -> DataFrame:
    """One genome-wide methylation track per tissue of the new run, also written as bedGraph files.

    Every sample of a tissue weighs the same, whatever its depth.  Percentages
    are divided by 100 and chromosome names brought into one form.
    """
    named = sites.parse_rate_sites(spark, base).withColumn("chrom", _prefixed(F.col("chrom")))
    values = materialize(spark, position_values(named), "position_values")
    percent = values.groupBy("sample_name").agg((F.max("top") > 1).alias("percent"))
    scaled = values.where("value is not null").join(broadcast_if_small(percent), "sample_name")
    scaled = scaled.withColumn("value", F.when(F.col("percent"), F.col("value") / 100).otherwise(F.col("value")))
    tracks = materialize(spark, label_tracks(scaled), "tracks")
    write_tracks(tracks, f"{scratch_path(spark, 'tissue_methylomes')}/tracks")
    return tracks


def discover_marker_regions(spark: SparkSession, base: str, target: str = DEFAULT_TARGET, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Marker regions of the whole genome from sample files alone, also written as a BED file.

    Levels are taken in fixed windows; marker windows that touch and differ in
    the same direction become one region.
    """
    start = F.floor(F.col("site_start") / WINDOW_BASES) * WINDOW_BASES
    windows = sites.parse_rate_sites(spark, base).groupBy("sample_name", "chrom", start.cast("long").alias("region_start"))
    windows = windows.agg(F.avg("rate").alias("level"), F.max("rate").alias("top")).withColumn("region_end", F.col("region_start") + WINDOW_BASES)
    windows = materialize(spark, windows, "window_levels")
    scales = windows.groupBy("sample_name").agg(F.when(F.max("top") > 1, "percent").otherwise("fraction").alias("scale"))
    levels = sites.on_one_scale(windows, scales)
    grid = RegionMatrix.from_levels(levels, windows.select(*KEY).distinct(), distinct_names(windows)).materialized("window-matrix")
    found = target_contrast(prepare(grid, target, check_empty=False).matrix, target, threshold).where("is_marker")
    found = found.withColumn("direction", F.when(F.col("target_mean") > F.col("rest_mean"), "hyper").otherwise("hypo"))
    # Within a run of touching windows, start and number grow in step.  A chromosome's length bounds its windows.
    place = F.row_number().over(Window.partitionBy("chrom", "direction").orderBy("region_start"))
    runs = found.withColumn("_run", F.col("region_start") - place * WINDOW_BASES).groupBy("chrom", "direction", "_run")
    regions = runs.agg(F.min("region_start").alias("region_start"), F.max("region_end").alias("region_end"), F.count("*").alias("n_windows"), F.max("diff").alias("max_diff"))
    regions = materialize(spark, regions.select(*KEY, "direction", "n_windows", "max_diff"), "marker_regions")
    write_bed(regions, f"{scratch_path(spark, 'discover_marker_regions')}/markers.bed")
    return regions
