"""Region lists (BED intervals)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY


def valid_regions(regions: DataFrame) -> DataFrame:
    """Region rows with ``region_end >= region_start``, repeated rows kept."""
    return regions.filter(F.col("region_end") >= F.col("region_start"))


def read_regions(regions: DataFrame) -> DataFrame:
    """Distinct valid region keys with ``n_listed``, the number of rows listing each."""
    return valid_regions(regions).groupBy(*KEY).agg(F.count("*").alias("n_listed"))


def region_keys(regions: DataFrame) -> DataFrame:
    """Distinct valid region keys only."""
    return valid_regions(regions).select(*KEY).distinct()
