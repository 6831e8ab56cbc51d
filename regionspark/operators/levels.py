"""Region levels: one value per (sample, region) from the overlapping sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from .overlap import DEFAULT_BIN_WIDTH, overlap_join

LEVEL_COLUMNS = ("sample_name", *KEY, "level")


def region_mean_rate(overlaps: DataFrame) -> DataFrame:
    """Rate mode: the plain mean of the non-null site rates; NULL when all are NULL."""
    return overlaps.groupBy("sample_name", *KEY).agg(F.avg("rate").alias("level"))


def region_pooled_rate(overlaps: DataFrame) -> DataFrame:
    """Count mode: summed methylated over summed total counts, 0.0 when the total is not positive.

    A NULL count adds 0, so a line with one missing count still adds the other.
    """
    sums = overlaps.groupBy("sample_name", *KEY).agg(
        F.sum(F.coalesce(F.col("meth_count"), F.lit(0.0))).alias("_m"),
        F.sum(F.coalesce(F.col("unmeth_count"), F.lit(0.0))).alias("_u"),
    )
    total = F.col("_m") + F.col("_u")
    return sums.select(
        "sample_name", *KEY, F.when(total > 0, F.col("_m") / total).otherwise(F.lit(0.0)).alias("level")
    )


def site_overlaps(sites: DataFrame, region_keys: DataFrame, bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Sites joined to distinct region keys."""
    return overlap_join(sites, region_keys.select(*KEY), bin_width)


def region_levels(sites: DataFrame, region_keys: DataFrame, mode: str = "rate", bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Levels of every (sample, region) with at least one overlapping site.

    ``mode='rate'`` takes rate sites (mean rate); ``mode='count'`` takes count
    sites (pooled counts).
    """
    ov = site_overlaps(sites, region_keys, bin_width)
    if mode == "rate":
        return region_mean_rate(ov)
    if mode == "count":
        return region_pooled_rate(ov)
    raise ValueError(f"mode must be 'rate' or 'count', not {mode!r}")
