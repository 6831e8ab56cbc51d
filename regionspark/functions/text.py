"""Expressions that parse tab-separated text lines into typed values.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from the edges of lines and fields: space, tab, CR, LF, FF, VT.
EDGE_SPACE_CHARS = " \t\r\n\f\u000b"

# Prefixes of bedGraph header lines (after trimming), besides the empty line.
HEADER_PREFIXES = ("track", "browser", "#")

# A number: optional sign, digits with an optional decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Tokens that stand for a missing value and keep their line.
MISSING_TOKENS = ("", "NA", "NaN", "nan")

# A coordinate: decimal digits only.
DIGITS_PATTERN = r"^[0-9]+$"


def trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(EDGE_SPACE_CHARS))


def is_header(line: Column) -> Column:
    """True for blank lines and track, browser or comment lines."""
    t = trimmed(line)
    cond = t == F.lit("")
    for prefix in HEADER_PREFIXES:
        cond = cond | t.startswith(prefix)
    return cond


def split_fields(line: Column) -> Column:
    """The tab-separated fields of a line, each trimmed."""
    return F.transform(F.split(line, "\t"), lambda x: trimmed(x))


def computed_once(df, **columns):
    """Add columns that later filters and projections read without recomputing them.

    The values are produced by a generator over a one-element array; Catalyst
    never pushes a filter below a generator or inlines generator output, so a
    costly parse runs once per row, after any repartitioning, instead of once
    per use inside pushed-down filters.
    """
    names = list(columns)
    return df.select("*", F.inline(F.array(F.struct(*[columns[n].alias(n) for n in names]))))


def field(fields: Column, i: int) -> Column:
    """The i-th (0-based) field, or NULL when the line is shorter."""
    return F.get(fields, F.lit(i))


def is_missing_token(c: Column) -> Column:
    return c.isin(*MISSING_TOKENS)


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def is_value(c: Column) -> Column:
    """A field that is a number or a missing token."""
    return is_number(c) | is_missing_token(c)


def to_value(c: Column) -> Column:
    """The number in a field, NULL for a missing token (or anything else)."""
    return F.when(is_number(c), c.try_cast("double"))


def is_coordinate(c: Column) -> Column:
    return c.rlike(DIGITS_PATTERN) & c.try_cast("bigint").isNotNull()


def to_coordinate(c: Column) -> Column:
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def nan_to_null(c: Column) -> Column:
    """Spark keeps NaN apart from NULL; the library treats NaN as missing."""
    return F.when(~F.isnan(c), c)
