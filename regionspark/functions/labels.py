"""Sample labels, chromosome sets and region ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 human autosomes, exactly as named in UCSC-style files.
AUTOSOMES = tuple(f"chr{i}" for i in range(1, 23))

# A label is the text before the first underscore that is followed by a digit.
LABEL_SPLIT = "_[0-9]"

# Columns of a matrix that are not samples, and names a sample may not take.
MATRIX_KEY_COLUMNS = ("chrom", "region_start", "region_end")
RESERVED_NAMES = ("chr", "chrom", "start", "end", "region_start", "region_end", "label", "sample_name")

# A region id read from the right: chrom, then '-start-end'.
REGION_ID_PATTERN = r"^(.*)-([0-9]+)-([0-9]+)$"


def tissue_label(name: Column) -> Column:
    """``cord_blood_1`` -> ``cord_blood``; ``lung_1_fetal`` -> ``lung``; ``heart`` stays."""
    return F.split(name, LABEL_SPLIT, 2).getItem(0)


def is_autosome(chrom: Column) -> Column:
    return chrom.isin(*AUTOSOMES)


def region_id(chrom: Column, start: Column, end: Column) -> Column:
    return F.concat_ws("-", chrom, start.cast("string"), end.cast("string"))


def region_id_parts(rid: Column) -> tuple[Column, Column, Column]:
    """Inverse of :func:`region_id`: numbers from the right, so chrom may hold hyphens."""
    return (
        F.regexp_extract(rid, REGION_ID_PATTERN, 1),
        F.regexp_extract(rid, REGION_ID_PATTERN, 2).try_cast("bigint"),
        F.regexp_extract(rid, REGION_ID_PATTERN, 3).try_cast("bigint"),
    )


def matches_any(label: Column, patterns) -> Column:
    """True when the label contains a match of any regular expression."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | label.rlike(p)
    return cond
