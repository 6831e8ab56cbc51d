"""Interval overlap join of sites and regions.

Spark has no interval index, and a join on ``chrom`` alone compares every site
with every region of its chromosome.  Both sides are therefore cut into
position bins and joined on ``(chrom, bin width, bin)``; the exact overlap test
is a residual predicate, and each pair is kept only in the bin holding the
larger of the two starts, so a pair that shares several bins is emitted once
and real repeated rows stay repeated.

An interval too long for the finest bins takes wider ones, so that even one
that spans a whole chromosome makes few rows.  A pair meets at the wider of its
two widths.  The regions' bins are broadcast when they are counted to be few,
so sites stay where they were parsed; beyond that both sides are shuffled.  Then
a bitmap of the cells that regions touch, 64 to a bin, is broadcast first, and
only sites in such cells take part in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..store import materialize

DEFAULT_BIN_WIDTH = 4096
#: Each bin width is this many times the one before; an interval of up to so many bins uses them.
WIDEN = 4096
#: Widths in use: with the default ones, the widest serves every 64-bit coordinate.
WIDTHS = 5
#: Most rows of region bins to broadcast, each a few numbers and a chromosome name.
BROADCAST_BINS = 500_000
#: Most bins with a bitmap to broadcast, each a chromosome name and two numbers; a human genome has 760,000.
BROADCAST_BITMAPS = 1_500_000
#: Cells in a bin, one for each bit of a long.
CELLS = 64


def _match_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    """A zero-length interval [s, s) matches as [max(s - 1, 0), s + 1)."""
    empty = end == start
    lo = F.when(empty, F.greatest(start - 1, F.lit(0))).otherwise(start)
    hi = F.when(empty, end + 1).otherwise(end)
    return lo, hi


def _with_bounds(df: DataFrame, start: str, end: str, tag: str, width: int) -> DataFrame:
    """Add the bounds to match by and ``_own``, the number of the finest width that suits the interval."""
    lo, hi = _match_bounds(F.col(start), F.col(end))
    own = F.lit(WIDTHS - 1)
    for k in reversed(range(WIDTHS - 1)):
        own = F.when(hi - lo <= width * WIDEN ** (k + 1), k).otherwise(own)
    return df.withColumns({f"_lo_{tag}": lo, f"_hi_{tag}": hi, f"_own_{tag}": own})


def _bin(position: Column, level: Column, width: int) -> Column:
    return F.floor(position / (F.lit(float(width)) * F.pow(F.lit(float(WIDEN)), level)))


def _binned(df: DataFrame, levels: Column, tag: str, width: int) -> DataFrame:
    """One row for each bin that the interval touches, at each of the given widths."""
    first, last = (_bin(c, F.col("_level"), width) for c in (F.col(f"_lo_{tag}"), F.col(f"_hi_{tag}") - 1))
    return df.withColumn("_level", F.explode(levels)).withColumn("_bin", F.explode(F.sequence(first, last)))


def _touched_cells(regions: DataFrame, width: int) -> DataFrame:
    """``chrom, _bin, _cells``: for each finest bin, a bitmap of the cells where a short site that overlaps a region can start."""
    cell = -(-width // CELLS)
    # A site of up to a cell's length starts less than that before the region's end of it.
    reach = regions.select("chrom", F.greatest(F.col("_lo_r") - cell, F.lit(0)).alias("_from"), (F.col("_hi_r") - 1).alias("_to"))
    bins = reach.withColumn("_bin", F.explode(F.sequence(F.expr(f"_from div {width}"), F.expr(f"_to div {width}"))))
    first = F.expr(f"cast(greatest(_from - _bin * {width}, 0) div {cell} as int)")
    last = F.expr(f"cast(least(_to - _bin * {width}, {width - 1}) div {cell} as int)")
    run = bins.select("chrom", "_bin", first.alias("_first"), last.alias("_last"))
    bits = F.expr(f"shiftleft(shiftrightunsigned(-1L, {CELLS - 1} - (_last - _first)), _first)")
    return run.groupBy("chrom", "_bin").agg(F.bit_or(bits).alias("_cells"))


def near_regions(sites: DataFrame, cells: DataFrame, width: int) -> DataFrame:
    """The sites that may overlap a region by its bitmap, and all that are longer than a cell."""
    cell = -(-width // CELLS)
    placed = sites.withColumn("_bin", F.expr(f"_lo_s div {width}")).join(F.broadcast(cells), ["chrom", "_bin"], "left")
    touched = F.getbit(F.coalesce("_cells", F.lit(0).cast("long")), F.expr(f"cast(_lo_s % {width} div {cell} as int)")) == 1
    return placed.where((F.col("_hi_s") - F.col("_lo_s") > cell) | touched).drop("_bin", "_cells")


def overlap_join(sites: DataFrame, regions: DataFrame, bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Inner interval join: every (site, region) pair on the same chrom that overlaps.

    ``sites`` needs ``chrom, site_start, site_end`` and ``regions`` needs
    ``chrom, region_start, region_end``, both with ``end >= start``; other
    columns of both sides are carried through.  Overlap means
    ``site_start < region_end and region_start < site_end`` (half-open
    intervals, touching ends do not overlap); zero-length intervals are widened
    by one base on each side for matching only.
    """
    s = _with_bounds(sites, "site_start", "site_end", "s", bin_width)
    r = _with_bounds(regions, "region_start", "region_end", "r", bin_width)
    # Regions appear at their own width and all wider ones, sites only at widths that can match.
    whole = r
    r = _binned(r, F.sequence(F.col("_own_r"), F.lit(WIDTHS - 1)), "r", bin_width)
    counts = r.groupBy("_own_r").count().collect()
    used = F.array(*[F.lit(row["_own_r"]) for row in counts]).cast("array<int>")
    wider = F.filter(used, lambda level: level > F.col("_own_s"))
    few = sum(row["count"] for row in counts) <= BROADCAST_BINS
    # Regions that need wider bins cover so much that a bitmap would hardly drop a site.
    if not few and all(row["_own_r"] == 0 for row in counts):
        cells = materialize(sites.sparkSession, _touched_cells(whole, bin_width), "region-cells")
        if cells.count() <= BROADCAST_BITMAPS:
            s = near_regions(s, cells, bin_width)
    s = _binned(s, F.concat(F.array("_own_s"), wider), "s", bin_width)
    if few:
        r = F.broadcast(r)
    joined = s.join(r, ["chrom", "_level", "_bin"], "inner")
    cond = (
        (F.col("_lo_s") < F.col("_hi_r"))
        & (F.col("_lo_r") < F.col("_hi_s"))
        & (F.col("_level") == F.greatest("_own_s", "_own_r"))
        & (F.col("_bin") == _bin(F.greatest("_lo_s", "_lo_r"), F.col("_level"), bin_width))
    )
    return joined.filter(cond).drop("_level", "_bin", *[f"_{name}_{tag}" for name in ("lo", "hi", "own") for tag in "sr"])
