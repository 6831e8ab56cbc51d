"""Per-sample region-level files of an earlier batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .bedgraph import sample_lines
from .sheet import manifest_samples


def parse_levels(lines: DataFrame) -> DataFrame:
    """Kept level lines: ``sample_name, line_no, chrom, region_start, region_end, level``.

    A line needs 4 fields, decimal-digit coordinates and a 4th field that is a
    number or a missing token (NULL level).  Keys are not checked here.
    """
    df = T.computed_once(lines, _f=T.split_fields(F.col("line")), _header=T.is_header(F.col("line")))
    f = F.col("_f")
    value = T.field(f, 3)
    parsed = T.computed_once(
        df,
        chrom=T.field(f, 0),
        region_start=T.to_coordinate(T.field(f, 1)),
        region_end=T.to_coordinate(T.field(f, 2)),
        level=T.to_value(value),
        _ok=(F.size(f) >= 4) & T.is_value(value),
    )
    keep = ~F.col("_header") & F.col("_ok") & F.col("region_start").isNotNull() & F.col("region_end").isNotNull()
    return parsed.filter(keep).select("sample_name", "line_no", "chrom", "region_start", "region_end", "level")


def read_level_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed levels of every manifest sample."""
    return parse_levels(sample_lines(lines, manifest_samples(manifest)))


def skipped_level_samples(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest samples without a usable level line: ``missing`` file or ``no_levels``."""
    samples = manifest_samples(manifest)
    present = lines.select(F.col("file_path").alias("bedgraph_file_path")).distinct().withColumn("_present", F.lit(True))
    kept = read_level_files(manifest, lines).select("sample_name").distinct()
    return (
        samples.join(kept, "sample_name", "left_anti")
        .join(present, "bedgraph_file_path", "left")
        .select(
            "sample_name",
            "bedgraph_file_path",
            F.when(F.col("_present"), F.lit("no_levels")).otherwise(F.lit("missing")).alias("reason"),
        )
    )
