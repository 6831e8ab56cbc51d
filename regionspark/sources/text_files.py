"""Readers for the workflow's text files, and an import into the table layout.

The jobs in :mod:`regionspark.plans` read a folder of Parquet tables.  These
readers build those tables from the files a run starts from: a sample sheet
CSV, the bedGraph (or coverage) files it lists, plain or gzip-compressed, a
BED file of regions, a level manifest and its level files, and a wide matrix
TSV.  Files are read by Spark's text source in parallel splits; only the list
of file paths passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.labels import MATRIX_KEY_COLUMNS
from .sheet import require_columns

LINES_SCHEMA = "file_path string, line_no long, line string"


def _canonical_uri(c: Column) -> Column:
    """``file:///x`` and ``file:/x`` name the same local file."""
    return F.regexp_replace(c, "^file:/+", "file:/")


def qualify_paths(spark: SparkSession, paths, base_dir: str | None = None) -> list[tuple[str, str, str]]:
    """``(path as given, qualified path, its URI)`` for every listed path that exists.

    Relative paths are resolved against ``base_dir`` when given.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    found = []
    for given in dict.fromkeys(paths):
        p = jvm.org.apache.hadoop.fs.Path(given)
        if base_dir and not p.isAbsolute():
            p = jvm.org.apache.hadoop.fs.Path(base_dir, given)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            continue
        # A folder stands for the part files in it.
        for status in fs.listStatus(p):
            if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
                q = fs.makeQualified(status.getPath())
                found.append((given, q.toString(), q.toUri().toString()))
    return found


def read_lines(spark: SparkSession, paths, base_dir: str | None = None) -> DataFrame:
    """Lines of text files: ``file_path`` (as listed), ``line_no``, ``line``.

    Missing paths contribute no lines.  ``line_no`` is unique and increases in
    file order within each input split (a gzip file is always one split).
    """
    found = qualify_paths(spark, paths, base_dir)
    if not found:
        return spark.createDataFrame([], LINES_SCHEMA)
    files = spark.createDataFrame([(g, u) for g, _, u in found], "file_path string, _uri string").select(
        "file_path", _canonical_uri(F.col("_uri")).alias("_uri")
    )
    text = spark.read.option("lineSep", "\n").text([q for _, q, _ in found]).select(
        _canonical_uri(F.col("_metadata.file_path")).alias("_uri"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    return text.join(F.broadcast(files), "_uri").select("file_path", "line_no", "line")


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sample sheet CSV with header: ``sample`` (or ``sample_name``) and ``bedgraph_file_path``.

    An optional ``submitted_at`` column orders resubmissions; other columns are ignored.
    """
    df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    if "sample_name" not in df.columns and "sample" in df.columns:
        df = df.withColumnRenamed("sample", "sample_name")
    require_columns(df, ("sample_name", "bedgraph_file_path"), "sample sheet")
    submitted = F.col("submitted_at").try_cast("timestamp") if "submitted_at" in df.columns else F.lit(None).cast("timestamp")
    return df.select("sample_name", "bedgraph_file_path", submitted.alias("submitted_at"))


def read_bed(spark: SparkSession, path: str) -> DataFrame:
    """A BED file: ``chrom, region_start, region_end, name, score, strand``.

    Header lines are skipped; lines without two decimal coordinates are dropped.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    df = T.computed_once(lines, _f=T.split_fields(F.col("line")), _header=T.is_header(F.col("line")))
    f = F.col("_f")
    parsed = T.computed_once(
        df,
        chrom=T.field(f, 0),
        region_start=T.to_coordinate(T.field(f, 1)),
        region_end=T.to_coordinate(T.field(f, 2)),
        name=T.field(f, 3),
        score=T.to_value(T.field(f, 4)),
        strand=T.field(f, 5),
    )
    return parsed.filter(~F.col("_header") & F.col("region_start").isNotNull() & F.col("region_end").isNotNull()).select(
        "chrom", "region_start", "region_end", "name", "score", "strand"
    )


def read_matrix_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A wide matrix TSV (header ``chr start end <samples>``, ``NA`` missing) as a wide DataFrame."""
    df = spark.read.option("sep", "\t").option("header", "true").option("nullValue", "NA").csv(path)
    renamed = {"chr": "chrom", "start": "region_start", "end": "region_end"}
    cols = []
    for c in df.columns:
        name = renamed.get(c, c)
        if name in MATRIX_KEY_COLUMNS:
            cast = F.col(f"`{c}`") if name == "chrom" else T.to_coordinate(F.col(f"`{c}`"))
        else:
            cast = T.to_value(F.col(f"`{c}`"))
        cols.append(cast.alias(name))
    return df.select(*cols)


def import_run(spark: SparkSession, sheet_csv: str, bed: str, out: str, base_dir: str | None = None) -> None:
    """Write ``sample_sheet``, ``bedgraph_lines`` and ``dmr_regions`` tables for a run into ``out``."""
    sheet = read_sheet_csv(spark, sheet_csv)
    paths = [r[0] for r in sheet.select("bedgraph_file_path").distinct().collect()]
    sheet.write.mode("overwrite").parquet(f"{out}/sample_sheet.parquet")
    read_lines(spark, paths, base_dir).write.mode("overwrite").parquet(f"{out}/bedgraph_lines.parquet")
    read_bed(spark, bed).write.mode("overwrite").parquet(f"{out}/dmr_regions.parquet")


def import_level_files(spark: SparkSession, manifest_csv: str, out: str, base_dir: str | None = None) -> None:
    """Write ``level_manifest`` and ``level_lines`` tables for an earlier batch into ``out``."""
    manifest = read_sheet_csv(spark, manifest_csv).select("sample_name", "bedgraph_file_path")
    paths = [r[0] for r in manifest.select("bedgraph_file_path").distinct().collect()]
    manifest.write.mode("overwrite").parquet(f"{out}/level_manifest.parquet")
    read_lines(spark, paths, base_dir).write.mode("overwrite").parquet(f"{out}/level_lines.parquet")
