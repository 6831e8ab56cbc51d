"""File sinks in the formats the workflow's steps exchange.

Each writer produces a Spark output folder (part files written in parallel);
per-sample outputs are partitioned by ``sample_name`` so that each sample gets
its own folder.  Doubles are written in Java's shortest round-trip form.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..operators.matrix import LEVELS, RegionMatrix


def _tsv(df: DataFrame, path: str, partition_by=None, null_value: str | None = None) -> None:
    w = df.write.mode("overwrite").option("sep", "\t")
    # Names and labels keep the white space at their ends.
    w = w.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if null_value is not None:
        w = w.option("nullValue", null_value).option("emptyValue", "")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def _first_values(values: Column, value_parts: int | None) -> Column:
    return values if value_parts is None else F.array_join(F.slice(F.split(values, "\t"), 1, value_parts), "\t")


def overlap_lines(overlaps: DataFrame, value_parts: int | None = None) -> DataFrame:
    """Overlap file lines: site chrom, start, end, value fields, region chrom, start, end.

    ``value_parts`` keeps only the first n value fields (1 gives the 7-column
    rate layout); None keeps them all.
    """
    values = _first_values(F.col("value_fields"), value_parts)
    return overlaps.select(
        "sample_name",
        F.concat_ws(
            "\t",
            "chrom",
            F.col("site_start").cast("string"),
            F.col("site_end").cast("string"),
            values,
            F.col("chrom"),
            F.col("region_start").cast("string"),
            F.col("region_end").cast("string"),
        ).alias("value"),
    )


def write_overlaps(overlaps: DataFrame, path: str, value_parts: int | None = None) -> None:
    """One folder of overlap lines per sample, in site order.

    Rows are range-partitioned on sample and position, so the number of files
    follows the amount of data and not tasks times samples, and a sample with
    many overlaps is spread over several tasks.  Only what the lines hold is shuffled.
    """
    order = ("sample_name", "chrom", "site_start", "site_end", "region_start", "region_end")
    written = overlaps.select(*order, _first_values(F.col("value_fields"), value_parts).alias("value_fields"))
    ordered = written.repartitionByRange(*order).sortWithinPartitions(*order)
    overlap_lines(ordered).write.mode("overwrite").partitionBy("sample_name").text(path)


def write_region_levels(levels: DataFrame, path: str) -> None:
    """One headerless 4-column level file folder per sample, rows in key order.

    Rows are range-partitioned on (sample, key), so a sample with many levels
    is spread over several tasks; its part files, read in name order, are in
    key order.
    """
    ordered = levels.repartitionByRange("sample_name", *KEY).sortWithinPartitions("sample_name", *KEY)
    _tsv(ordered.select("sample_name", *KEY, "level"), path, partition_by=["sample_name"], null_value="")


def write_tracks(tracks: DataFrame, path: str) -> None:
    """One folder of headerless bedGraph lines per label, in position order over its part files."""
    order = ("label", "chrom", "site_start")
    ordered = tracks.repartitionByRange(*order).sortWithinPartitions(*order)
    _tsv(ordered.select("label", "chrom", "site_start", "site_end", "level"), path, partition_by=["label"])


def level_manifest(spark, path: str) -> DataFrame:
    """Sample sheet of written level files: ``sample_name`` and the folder that holds all of its part files."""
    schema = "chrom string, region_start long, region_end long, level double, sample_name string"
    df = spark.read.schema(schema).option("sep", "\t").option("basePath", path).csv(path)
    # The metadata column has the path as a URI; a plus sign stands for itself there.
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    return df.select("sample_name", F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("bedgraph_file_path")).distinct()


def write_matrix(m: RegionMatrix, path: str) -> None:
    """Wide TSV with header ``chr start end <samples>``, NA for missing, rows in key order.

    Lines are built from the level arrays, so sample names stand in the header
    exactly as they are, also those that differ only in case.  Every part file
    starts with the header.
    """
    header = io.StringIO()
    csv.writer(header, delimiter="\t", lineterminator="\n", doublequote=False, escapechar="\\").writerow(["chr", "start", "end", *m.samples])
    levels = F.transform(F.col(LEVELS), lambda x: F.coalesce(x.cast("string"), F.lit("NA")))
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in KEY], levels)
    # The lower 33 bits number the rows of a task, and each task writes one file.
    opens_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = m.rows.orderBy(*KEY).select(F.concat(F.when(opens_file, F.lit(header.getvalue())).otherwise(F.lit("")), line).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_bed(regions: DataFrame, path: str) -> None:
    """Headerless BED3 of distinct regions, in key order."""
    _tsv(regions.select(*KEY).distinct().orderBy(*KEY), path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
