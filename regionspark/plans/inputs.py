"""The input tables of a run, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.bedgraph import sample_lines
from ..sources.regions import region_keys, valid_regions
from ..sources.sheet import current_samples
from ..sources.tables import read_table, spread


def sheet(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sample_sheet")


def current(spark: SparkSession, base: str) -> DataFrame:
    """The current ``(sample_name, bedgraph_file_path)`` of every sample."""
    return current_samples(sheet(spark, base))


def bedgraph_lines(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "bedgraph_lines"))


def current_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of current sample files, tagged with their sample."""
    return sample_lines(bedgraph_lines(spark, base), current(spark, base))


def regions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dmr_regions")


def regions_valid(spark: SparkSession, base: str) -> DataFrame:
    return valid_regions(regions(spark, base))


def keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid region keys."""
    return region_keys(regions(spark, base))


def manifest(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "level_manifest")


def level_lines(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "level_lines"))


def tissue_matrix(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tissue_matrix")
