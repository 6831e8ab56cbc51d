"""bedGraph lines of each sample, parsed into typed sites.

Input lines are a table ``(file_path, line_no, line)``; the sheet says which
file belongs to which sample.  Parsing is a projection of built-in
expressions, so it runs where the lines are read and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .tables import BROADCAST_MAX_ROWS, broadcast_if_small

LINE_COLUMNS = ("file_path", "line_no", "line")


def sample_lines(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Lines of the listed samples: ``sample_name, file_path, line_no, line``.

    ``samples`` holds ``(sample_name, bedgraph_file_path)``; a line belongs to a
    sample when its ``file_path`` equals the sample's path exactly.  The
    per-sample side is broadcast when small, so a file holding a large share
    of all lines is never funnelled into one shuffle partition.
    """
    files = samples.select("sample_name", F.col("bedgraph_file_path").alias("file_path"))
    return join_to_files(lines.select(*LINE_COLUMNS), files)


# Salts per file when the per-file side is too large to broadcast.
FILE_SALTS = 64


def join_to_files(lines: DataFrame, files: DataFrame, salts: int = FILE_SALTS, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of lines to a per-file table on ``file_path``.

    The per-file table is broadcast when its size is proven small.  Otherwise
    each line gets a salt from its line number and the per-file rows are
    repeated once per salt, so the lines of one large file are spread over
    ``salts`` shuffle partitions instead of one.
    """
    small = broadcast_if_small(files, broadcast_rows)
    if small is not files:
        return lines.join(small, "file_path")
    salted_lines = lines.withColumn("_salt", F.pmod(F.xxhash64("line_no"), F.lit(salts)))
    salted_files = files.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<long>")))
    return salted_lines.join(salted_files, ["file_path", "_salt"]).drop("_salt")


def _fields(df: DataFrame) -> DataFrame:
    return T.computed_once(df, _f=T.split_fields(F.col("line")), _header=T.is_header(F.col("line")))


def classify_rate_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_header``, the parsed site columns and ``reason`` (NULL for a kept line).

    Reasons, the first that applies: ``few_fields`` (under 4 fields),
    ``bad_coordinate`` (start or end not decimal digits), ``end_before_start``,
    ``bad_value`` (4th field neither a number nor a missing token).
    """
    df = _fields(lines)
    f = F.col("_f")
    start, end, value = T.field(f, 1), T.field(f, 2), T.field(f, 3)
    site_start, site_end = T.to_coordinate(start), T.to_coordinate(end)
    reason = (
        F.when(F.col("_header"), F.lit(None))
        .when(F.size(f) < 4, F.lit("few_fields"))
        .when(site_start.isNull() | site_end.isNull(), F.lit("bad_coordinate"))
        .when(site_end < site_start, F.lit("end_before_start"))
        .when(~T.is_value(value), F.lit("bad_value"))
    )
    return T.computed_once(
        df,
        chrom=T.field(f, 0),
        site_start=site_start,
        site_end=site_end,
        rate=T.to_value(value),
        reason=reason.cast("string"),
    )


def rate_sites(lines: DataFrame) -> DataFrame:
    """Kept lines of the rate layout: ``sample_name, line_no, chrom, site_start, site_end, rate``.

    The rate is the 4th field as written (0-1 or 0-100); later fields are
    ignored, missing tokens give a NULL rate.
    """
    c = classify_rate_lines(lines)
    return c.filter(~F.col("_header") & F.col("reason").isNull()).select(
        "sample_name", "line_no", "chrom", "site_start", "site_end", "rate"
    )


def rate_line_rejects(lines: DataFrame) -> DataFrame:
    """Non-header lines that the rate parse drops, with the first reason that applies."""
    c = classify_rate_lines(lines)
    return c.filter(F.col("reason").isNotNull()).select("sample_name", "file_path", "line_no", "line", "reason")


def count_sites(lines: DataFrame) -> DataFrame:
    """Kept lines of the 6-field coverage layout, with methylated and unmethylated counts.

    The 4th field is ignored; the 5th and 6th are numbers or missing tokens
    (NULL), anything else drops the line.  Lines with fewer than 6 fields are
    dropped, so 4-field files give no rows.
    """
    df = _fields(lines)
    f = F.col("_f")
    site_start, site_end = T.to_coordinate(T.field(f, 1)), T.to_coordinate(T.field(f, 2))
    meth, unmeth = T.field(f, 4), T.field(f, 5)
    parsed = T.computed_once(
        df,
        chrom=T.field(f, 0),
        site_start=site_start,
        site_end=site_end,
        meth_count=T.to_value(meth),
        unmeth_count=T.to_value(unmeth),
        _ok=(F.size(f) >= 6) & T.is_value(meth) & T.is_value(unmeth),
    )
    keep = (
        ~F.col("_header")
        & F.col("_ok")
        & F.col("site_start").isNotNull()
        & F.col("site_end").isNotNull()
        & (F.col("site_end") >= F.col("site_start"))
    )
    return parsed.filter(keep).select(
        "sample_name", "line_no", "chrom", "site_start", "site_end", "meth_count", "unmeth_count"
    )


def interval_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least 3 fields and valid coordinates, values kept as text.

    ``value_fields`` is the fields after the third, re-joined with one tab.
    This is what the site extraction step needs: it does not parse values.
    """
    df = _fields(lines)
    f = F.col("_f")
    parsed = T.computed_once(
        df,
        chrom=T.field(f, 0),
        site_start=T.to_coordinate(T.field(f, 1)),
        site_end=T.to_coordinate(T.field(f, 2)),
        _n=F.size(f),
    )
    keep = (
        ~F.col("_header")
        & (F.col("_n") >= 3)
        & F.col("site_start").isNotNull()
        & F.col("site_end").isNotNull()
        & (F.col("site_end") >= F.col("site_start"))
    )
    return parsed.filter(keep).select(
        "sample_name",
        "line_no",
        "chrom",
        "site_start",
        "site_end",
        F.array_join(F.slice(F.col("_f"), 4, F.greatest(F.col("_n") - 3, F.lit(0))), "\t").alias("value_fields"),
    )


def line_status(lines: DataFrame) -> DataFrame:
    """Per sample: counts of lines, header lines and kept rate sites."""
    c = classify_rate_lines(lines)
    return c.groupBy("sample_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("_header")).alias("n_header"),
        F.count_if(~F.col("_header") & F.col("reason").isNull()).alias("n_sites"),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """One parse of every line for all uses: interval, rate and count views together.

    Columns: ``sample_name, line_no, chrom, site_start, site_end,
    value_fields, rate, is_rate, meth_count, unmeth_count, is_count``, for the
    lines with valid coordinates and at least 3 fields (the lines the overlap
    extraction keeps).  ``is_rate`` / ``is_count`` mark lines the rate / count
    parse keeps.
    """
    c = classify_rate_lines(lines)
    f = F.col("_f")
    meth, unmeth = T.field(f, 4), T.field(f, 5)
    parsed = T.computed_once(
        c,
        _n=F.size(f),
        meth_count=T.to_value(meth),
        unmeth_count=T.to_value(unmeth),
        _count_ok=(F.size(f) >= 6) & T.is_value(meth) & T.is_value(unmeth),
    )
    valid = (
        ~F.col("_header")
        & (F.col("_n") >= 3)
        & F.col("site_start").isNotNull()
        & F.col("site_end").isNotNull()
        & (F.col("site_end") >= F.col("site_start"))
    )
    return parsed.filter(valid).select(
        "sample_name",
        "line_no",
        "chrom",
        "site_start",
        "site_end",
        F.array_join(F.slice(f, 4, F.greatest(F.col("_n") - 3, F.lit(0))), "\t").alias("value_fields"),
        "rate",
        F.col("reason").isNull().alias("is_rate"),
        "meth_count",
        "unmeth_count",
        F.col("_count_ok").alias("is_count"),
    )
