"""Sample sheets: which file holds each sample, resolving resubmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..errors import MissingColumnError
from ..functions.labels import RESERVED_NAMES

SHEET_COLUMNS = ("sample_name", "bedgraph_file_path")


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_sample_sheet(sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows, with ``is_current`` marking each name's latest submission.

    The latest ``submitted_at`` wins; ties go to the greater path.  Names and
    paths are kept exactly as written.
    """
    require_columns(sheet, SHEET_COLUMNS, "sample sheet")
    cols = ["sample_name", "bedgraph_file_path"]
    if "submitted_at" in sheet.columns:
        cols.append("submitted_at")
        order = [F.col("submitted_at").desc_nulls_last(), F.col("bedgraph_file_path").desc()]
    else:
        sheet = sheet.withColumn("submitted_at", F.lit(None).cast("timestamp"))
        cols.append("submitted_at")
        order = [F.col("bedgraph_file_path").desc()]
    rows = sheet.select(*cols).distinct()
    w = Window.partitionBy("sample_name").orderBy(*order)
    return rows.withColumn("is_current", F.row_number().over(w) == 1)


def current_samples(sheet: DataFrame) -> DataFrame:
    """One ``(sample_name, bedgraph_file_path)`` row per name: its latest submission."""
    return read_sample_sheet(sheet).filter("is_current").select("sample_name", "bedgraph_file_path")


def manifest_samples(manifest: DataFrame) -> DataFrame:
    """Samples of a level manifest; a repeated name uses its greatest path."""
    require_columns(manifest, SHEET_COLUMNS, "level manifest")
    return manifest.groupBy("sample_name").agg(F.max("bedgraph_file_path").alias("bedgraph_file_path"))


def sample_name_conflicts(sheet: DataFrame) -> DataFrame:
    """Names that cannot safely become matrix columns.

    Reports names listed on several rows, names equal to another name ignoring
    case, names with edge white space and names equal (ignoring case) to a key
    or reserved column.
    """
    require_columns(sheet, SHEET_COLUMNS, "sample sheet")
    names = sheet.groupBy("sample_name").agg(F.count("*").alias("n_rows"))
    lowered = names.withColumn("lower", F.lower("sample_name"))
    per_lower = lowered.groupBy("lower").agg(F.count("*").alias("n_same_lower"))
    out = (
        lowered.join(per_lower, "lower")
        .select(
            "sample_name",
            "n_rows",
            (F.col("n_same_lower") > 1).alias("case_clash"),
            (F.col("sample_name") != F.regexp_replace("sample_name", r"^\s+|\s+$", "")).alias("space_clash"),
            F.col("lower").isin(*RESERVED_NAMES).alias("key_clash"),
        )
    )
    return out.filter((F.col("n_rows") > 1) | F.col("case_clash") | F.col("space_clash") | F.col("key_clash"))
