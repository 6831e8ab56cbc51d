"""Overlap files (site fields followed by region fields), read by position.

Rate layout: site chrom, start, end, rate, then region chrom, start, end.
Count layout: site chrom, start, end, an ignored field, methylated and
unmethylated counts, then region chrom, start, end.  Later fields are ignored.
A value that is a number is kept, a missing token gives NULL and keeps the
line, anything else drops the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T

# Field positions (0-based) of the values and the region key in each layout.
LAYOUTS = {
    "rate": {"values": {"rate": 3}, "region": (4, 5, 6)},
    "count": {"values": {"meth_count": 4, "unmeth_count": 5}, "region": (6, 7, 8)},
}


def parse_overlap_lines(lines: DataFrame, mode: str = "rate") -> DataFrame:
    """``sample_name, chrom, region_start, region_end`` and the mode's value columns."""
    if mode not in LAYOUTS:
        raise ValueError(f"mode must be 'rate' or 'count', not {mode!r}")
    layout = LAYOUTS[mode]
    c, s, e = layout["region"]
    df = T.computed_once(lines, _f=T.split_fields(F.col("line")))
    f = F.col("_f")
    ok = F.size(f) >= e + 1
    for pos in layout["values"].values():
        ok = ok & T.is_value(T.field(f, pos))
    values = {name: T.to_value(T.field(f, pos)) for name, pos in layout["values"].items()}
    parsed = T.computed_once(
        df,
        chrom=T.field(f, c),
        region_start=T.to_coordinate(T.field(f, s)),
        region_end=T.to_coordinate(T.field(f, e)),
        _ok=ok,
        **values,
    )
    keep = F.col("_ok") & F.col("region_start").isNotNull() & F.col("region_end").isNotNull()
    return parsed.filter(keep).select("sample_name", "chrom", "region_start", "region_end", *values)
