"""One methylation track per tissue from the sites of its samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import tissue_label

#: Positions of one label are ordered in stretches of so many bases, so that no task holds a chromosome.
STRETCH_BASES = 1 << 20


def position_values(sites: DataFrame) -> DataFrame:
    """Each sample's mean rate and greatest end at every position, and ``top``, its greatest rate there.

    Only finite rates of sites with a length count towards ``value``; it is null where there
    are none.  ``top`` takes all rates, to tell percentages from fractions.
    """
    usable = (F.abs("rate") < float("inf")) & (F.col("site_end") > F.col("site_start"))
    return sites.groupBy("sample_name", "chrom", "site_start").agg(
        F.avg(F.when(usable, F.col("rate"))).alias("value"), F.max(F.when(usable, F.col("site_end"))).alias("site_end"), F.max("rate").alias("top")
    )


def label_tracks(values: DataFrame) -> DataFrame:
    """``label, chrom, site_start, site_end, level, n_samples``: the plain mean of a label's samples at each position.

    ``values`` has one row per sample and position, with ``value`` and
    ``site_end``.  A row ends where its label's next one starts, if not before.
    """
    place = ("label", "chrom")
    rows = values.groupBy(tissue_label(F.col("sample_name")).alias("label"), "chrom", "site_start").agg(
        F.max("site_end").alias("site_end"), F.avg("value").alias("level"), F.count("*").alias("n_samples")
    )
    rows = rows.withColumn("_stretch", F.expr(f"site_start div {STRETCH_BASES}"))
    firsts = rows.groupBy(*place, "_stretch").agg(F.min("site_start").alias("_first"))
    # The position after a stretch's last one is the first of the next stretch that has any.
    onward = firsts.select(*place, "_stretch", F.lead("_first").over(Window.partitionBy(*place).orderBy("_stretch")).alias("_after"))
    following = F.lead("site_start").over(Window.partitionBy(*place, "_stretch").orderBy("site_start"))
    placed = rows.withColumn("_next", following).join(onward, [*place, "_stretch"])
    end = F.least("site_end", F.coalesce("_next", "_after"))
    return placed.select(*place, "site_start", end.alias("site_end"), "level", "n_samples")
