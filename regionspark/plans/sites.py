"""Jobs over the sample sheet and the raw bedGraph lines: parsing, quarantine,
file status, overlap extraction, region levels and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.labels import tissue_label
from ..operators.levels import region_levels, region_mean_rate, region_pooled_rate
from ..operators.overlap import overlap_join
from ..session import scratch_path
from ..sinks.files import level_manifest, write_overlaps, write_region_levels, write_table
from ..sources import bedgraph as B
from ..sources.overlap_files import parse_overlap_lines
from ..sources.regions import read_regions as regions_with_counts
from ..sources.sheet import read_sample_sheet as resolve_sheet
from ..sources.sheet import sample_name_conflicts as name_conflicts
from ..sources.tables import broadcast_if_small
from ..store import materialize
from . import inputs


def read_sample_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sheet rows; ``is_current`` marks each name's latest submission."""
    return resolve_sheet(inputs.sheet(spark, base))


def sample_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Names that would clash as matrix columns; the report is written before any matrix is built."""
    report = name_conflicts(inputs.sheet(spark, base))
    out = scratch_path(spark, "sample_name_conflicts")
    write_table(report, out)
    return spark.read.parquet(out)


def read_regions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid region keys with the number of rows listing each."""
    return regions_with_counts(inputs.regions(spark, base))


def parse_rate_sites(spark: SparkSession, base: str) -> DataFrame:
    """Typed rate sites of every current sample."""
    return B.rate_sites(inputs.current_lines(spark, base))


def parse_count_sites(spark: SparkSession, base: str) -> DataFrame:
    """Typed count sites (6-field lines) of every current sample."""
    return B.count_sites(inputs.current_lines(spark, base))


def site_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines of current samples, each with its reason, written to a quarantine table."""
    rejects = B.rate_line_rejects(inputs.current_lines(spark, base))
    out = scratch_path(spark, "site_line_rejects")
    write_table(rejects, out)
    return spark.read.parquet(out)


def bedgraph_file_status(spark: SparkSession, base: str) -> DataFrame:
    """Per current sample: whether its file exists and how its lines split into headers, sites and rejects."""
    samples = inputs.current(spark, base)
    status = B.line_status(inputs.current_lines(spark, base))
    joined = samples.join(status, "sample_name", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    n_header = F.coalesce(F.col("n_header"), F.lit(0)).cast("long")
    n_sites = F.coalesce(F.col("n_sites"), F.lit(0)).cast("long")
    return joined.select(
        "sample_name",
        "bedgraph_file_path",
        n_lines.alias("n_lines"),
        n_header.alias("n_header"),
        n_sites.alias("n_sites"),
        (n_lines - n_header - n_sites).alias("n_rejected"),
        F.when(n_lines == 0, F.lit("missing")).when(n_sites == 0, F.lit("no_sites")).otherwise(F.lit("ok")).alias("status"),
    )


def sample_rate_scale(spark: SparkSession, base: str) -> DataFrame:
    """Per current sample: whether its rates look like fractions (0-1) or percentages (0-100)."""
    sites = parse_rate_sites(spark, base).filter(F.col("rate").isNotNull())
    agg = sites.groupBy("sample_name").agg(
        F.count("*").alias("n_rates"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count_if((F.col("rate") < 0) | (F.col("rate") > 100)).alias("n_out_of_range"),
    )
    return agg.select(
        "sample_name",
        "n_rates",
        "min_rate",
        "max_rate",
        F.when(F.col("max_rate") > 1, F.lit("percent")).otherwise(F.lit("fraction")).alias("scale"),
        F.col("n_out_of_range").cast("long"),
    )


def region_site_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Site lines of current samples joined to every valid region row, values unparsed."""
    sites = B.interval_lines(inputs.current_lines(spark, base))
    return overlap_join(sites, inputs.regions_valid(spark, base).select(*KEY)).select(
        "sample_name", "line_no", "chrom", "site_start", "site_end", "value_fields", "region_start", "region_end"
    )


def extract_region_sites(spark: SparkSession, base: str) -> DataFrame:
    """Overlaps of site lines with region rows, both unclipped; one overlap file folder per sample."""
    pairs = region_site_pairs(spark, base)
    out = scratch_path(spark, "extract_region_sites")
    write_table(pairs, f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_overlaps(table, f"{out}/overlaps")
    return table


def _levels_with_files(spark: SparkSession, levels: DataFrame, label: str) -> DataFrame:
    out = scratch_path(spark, label)
    write_table(levels, f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_region_levels(table, f"{out}/levels")
    write_table(level_manifest(spark, f"{out}/levels"), f"{out}/manifest")
    return table


def rate_levels(spark: SparkSession, base: str) -> DataFrame:
    """Rate-mode levels (lazy plan, nothing written)."""
    return region_levels(B.rate_sites(inputs.current_lines(spark, base)), inputs.keys(spark, base), "rate")


def count_levels(spark: SparkSession, base: str) -> DataFrame:
    """Count-mode levels (lazy plan, nothing written)."""
    return region_levels(B.count_sites(inputs.current_lines(spark, base)), inputs.keys(spark, base), "count")


def dmr_levels_rate(spark: SparkSession, base: str) -> DataFrame:
    """Mean site rate per (sample, region); writes per-sample level files and their manifest."""
    return _levels_with_files(spark, rate_levels(spark, base), "dmr_levels_rate")


def dmr_levels_count(spark: SparkSession, base: str) -> DataFrame:
    """Pooled count level per (sample, region); writes per-sample level files and their manifest."""
    return _levels_with_files(spark, count_levels(spark, base), "dmr_levels_count")


def levels_from_overlap_files(spark: SparkSession, base: str) -> DataFrame:
    """The level step run on its own over written overlap files, fields read by position."""
    out = scratch_path(spark, "levels_from_overlap_files")
    write_overlaps(region_site_pairs(spark, base), f"{out}/overlaps", value_parts=1)
    levels = materialize(spark, region_mean_rate(parse_overlap_lines(_overlap_files(spark, out), "rate")), "rate_levels")
    write_region_levels(levels, f"{out}/levels")
    return levels


def levels_from_count_overlap_files(spark: SparkSession, base: str) -> DataFrame:
    """The level step in count mode over written overlap files that hold read counts.

    Overlaps with fewer than three value fields have no counts and are not written.
    """
    out = scratch_path(spark, "levels_from_count_overlap_files")
    counted = region_site_pairs(spark, base).where(F.size(F.split("value_fields", "\t")) >= 3)
    write_overlaps(counted, f"{out}/overlaps", value_parts=3)
    levels = materialize(spark, region_pooled_rate(parse_overlap_lines(_overlap_files(spark, out), "count")), "count_levels")
    write_region_levels(levels, f"{out}/levels")
    return levels


def _overlap_files(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("line string, sample_name string").text(f"{out}/overlaps")


def _coverage(spark: SparkSession, base: str):
    """Parsed sites, their overlaps with regions, and each (sample, region)'s level; lines are parsed once."""
    sites = B.rate_sites(inputs.current_lines(spark, base))
    sites = materialize(spark, sites.select("sample_name", "line_no", "chrom", "site_start", "site_end", "rate"), "coverage-sites")
    ov = overlap_join(sites, inputs.keys(spark, base))
    per_level = ov.groupBy("sample_name", *KEY).agg(F.avg("rate").alias("level"), F.count("*").alias("n_lines"))
    return sites, ov, per_level


def sample_coverage_qc(spark: SparkSession, base: str) -> DataFrame:
    """Per current sample: parsed sites, sites inside any region, regions covered, regions with a level."""
    sites, ov, per_level = _coverage(spark, base)
    n_sites = sites.groupBy("sample_name").agg(F.count("*").alias("n_sites"))
    in_regions = ov.groupBy("sample_name").agg(F.count_distinct("line_no").alias("n_sites_in_regions"))
    covered = per_level.groupBy("sample_name").agg(
        F.count("*").alias("n_regions_covered"), F.count("level").alias("n_regions_with_level")
    )
    out = inputs.current(spark, base).select("sample_name")
    for part in (n_sites, in_regions, covered):
        out = out.join(part, "sample_name", "left")
    cols = ["n_sites", "n_sites_in_regions", "n_regions_covered", "n_regions_with_level"]
    return out.select("sample_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def region_coverage_qc(spark: SparkSession, base: str, target: str = "placenta") -> DataFrame:
    """Per region: overlapping site lines, samples reaching it, samples (and target samples) with a level."""
    _, _, per_level = _coverage(spark, base)
    has_level = F.col("level").isNotNull()
    agg = per_level.groupBy(*KEY).agg(
        F.sum("n_lines").alias("n_site_lines"),
        F.count("*").alias("n_samples"),
        F.count_if(has_level).alias("n_samples_with_level"),
        F.count_if(has_level & (tissue_label(F.col("sample_name")) == F.lit(target))).alias("n_target_with_level"),
    )
    cols = ["n_site_lines", "n_samples", "n_samples_with_level", "n_target_with_level"]
    return inputs.keys(spark, base).join(agg, list(KEY), "left").select(
        *KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


STORED_LEVELS = "chrom string, region_start long, region_end long, level double, bedgraph_file_path string, sample_name string"


def store_levels(path: str, levels: DataFrame, samples: DataFrame) -> None:
    """Put the levels of some samples into the level table at ``path``, in place of all that it holds of them.

    The table has one folder per sample and only those of ``samples`` are
    written.  A sample without levels leaves a row without a region, so that its
    earlier levels go too.  Storing the same levels twice changes nothing.
    """
    fields = ("chrom", "region_start", "region_end", "level", "bedgraph_file_path")
    named = samples.select("sample_name").distinct().join(levels, "sample_name", "left").select(*fields, "sample_name")
    order = ("sample_name", *KEY)
    rows = named.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sample_name").parquet(path)


def stored_levels(spark: SparkSession, path: str) -> DataFrame:
    """``sample_name``, the region key, ``level`` and ``bedgraph_file_path`` of a table that :func:`store_levels` wrote."""
    rows = spark.read.schema(STORED_LEVELS).parquet(path)
    return rows.where("chrom is not null").select("sample_name", *KEY, "level", "bedgraph_file_path")


def resubmission_upsert(spark: SparkSession, base: str) -> DataFrame:
    """A stored level table kept current as sheet rows are applied in submission order.

    Every listed file is parsed once.  Rows are applied in ``(submitted_at,
    bedgraph_file_path)`` order, in generations (a name's first row, its second
    row, ...): the names within one are distinct, so storing a whole generation at
    once equals storing its rows one by one.
    """
    rows = resolve_sheet(inputs.sheet(spark, base)).select("sample_name", "bedgraph_file_path", "submitted_at")
    w = Window.partitionBy("sample_name").orderBy(F.col("submitted_at").asc_nulls_first(), F.col("bedgraph_file_path").asc())
    rows = materialize(spark, rows.withColumn("generation", F.row_number().over(w)), "submissions")
    files = rows.select(F.col("bedgraph_file_path").alias("sample_name"), "bedgraph_file_path").distinct()
    sites = B.rate_sites(B.sample_lines(inputs.bedgraph_lines(spark, base), files))
    of_file = region_levels(sites, inputs.keys(spark, base), "rate").withColumnRenamed("sample_name", "bedgraph_file_path")
    of_file = materialize(spark, of_file, "file-levels")
    path = scratch_path(spark, "resubmission_upsert")
    store_levels(path, spark.createDataFrame([], STORED_LEVELS), rows.limit(0))
    for generation, in rows.select("generation").distinct().orderBy("generation").collect():
        batch = rows.where(F.col("generation") == generation).select("sample_name", "bedgraph_file_path")
        store_levels(path, of_file.join(broadcast_if_small(batch), "bedgraph_file_path"), batch)
    return stored_levels(spark, path)


def rate_scales(spark: SparkSession, base: str) -> DataFrame:
    """Per current sample: ``percent`` when any rate exceeds 1, else ``fraction``."""
    return sample_rate_scale(spark, base).select("sample_name", "scale")


def rescaled_levels(spark: SparkSession, base: str) -> DataFrame:
    """Rate-mode levels on one 0-1 scale: samples whose rates are percentages are divided by 100.

    The scale of each sample is detected from all of its parsed rates; a
    sample with no non-null rate keeps its (all-null) levels as ``fraction``.
    """
    return on_one_scale(rate_levels(spark, base), materialize(spark, rate_scales(spark, base), "scales"))


def on_one_scale(levels: DataFrame, scales: DataFrame) -> DataFrame:
    """Levels with those of ``percent`` samples divided by 100, and each sample's ``scale``."""
    scales = broadcast_if_small(scales)
    joined = levels.join(scales, "sample_name", "left").withColumn("scale", F.coalesce(F.col("scale"), F.lit("fraction")))
    level = F.when(F.col("scale") == "percent", F.col("level") / 100.0).otherwise(F.col("level"))
    return joined.select("sample_name", *KEY, level.alias("level"), "scale")
