"""Streaming jobs over arriving line tables.

Lines arrive as Parquet files of ``(file_path, line_no, line)`` in a folder;
the sheet, manifest and region list are static.  Each job is a streaming
query with a checkpoint folder, writing every micro-batch under its batch id
with ``overwrite``, so a batch replayed after a restart replaces its own output
and nothing is lost or written twice.  Aggregating jobs keep their running
aggregates in Spark's state store and emit the keys each batch updated; the
table's current value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..operators.matrix import RegionMatrix
from ..operators.overlap import overlap_join
from ..session import is_file, path_exists, scratch_path
from ..sources import bedgraph as B
from ..sources.level_files import parse_levels
from ..sources.sheet import current_samples, manifest_samples
from ..sources.tables import read_table, table_path
from ..store import distinct_names
from ..sources.regions import region_keys

LINE_SCHEMA = "file_path string, line_no long, line string"


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line rows from the Parquet files arriving in ``folder``, or from a table that is one file."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if is_file(spark, folder):  # a stream reads folders only
        folder, name = folder.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _tagged(lines: DataFrame, samples: DataFrame) -> DataFrame:
    files = samples.select("sample_name", F.col("bedgraph_file_path").alias("file_path"))
    return B.join_to_files(lines, files)


def _run(query, once: bool):
    if once:
        query.awaitTermination()
    return query


def start_site_ingest(lines: DataFrame, samples: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Parse arriving lines into ``{out}/sites`` and quarantine rejects in ``{out}/rejects``."""
    classified = B.classify_rate_lines(_tagged(lines, samples))
    # A batch is held while its two parts are written, so it carries the text of rejected lines only.
    rejected = F.col("reason").isNotNull()
    classified = classified.where(~F.col("_header")).select(
        "sample_name", "line_no", "chrom", "site_start", "site_end", "rate", "reason",
        *[F.when(rejected, F.col(c)).alias(c) for c in ("file_path", "line")],
    )

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        kept = df.filter(F.col("reason").isNull()).select(
            "sample_name", "line_no", "chrom", "site_start", "site_end", "rate"
        )
        rejects = df.filter(F.col("reason").isNotNull()).select("sample_name", "file_path", "line_no", "line", "reason")
        kept.write.mode("overwrite").parquet(f"{out}/sites/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        df.unpersist()

    w = classified.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return _run(w.start(), once)


def ingested_sites(spark: SparkSession, out: str) -> DataFrame:
    schema = "sample_name string, line_no long, chrom string, site_start long, site_end long, rate double, batch_id long"
    return spark.read.schema(schema).parquet(f"{out}/sites").drop("batch_id")


def ingested_rejects(spark: SparkSession, out: str) -> DataFrame:
    schema = "sample_name string, file_path string, line_no long, line string, reason string, batch_id long"
    return spark.read.schema(schema).parquet(f"{out}/rejects").drop("batch_id")


def _write_updates(out: str):
    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    return write_batch


def latest(spark: SparkSession, out: str, schema: str, key) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    updates = spark.read.schema(schema + ", batch_id long").parquet(f"{out}/updates")
    value_cols = [c for c in updates.columns if c not in (*key, "batch_id")]
    best = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return updates.groupBy(*key).agg(best.alias("_v")).select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def start_level_stream(lines: DataFrame, samples: DataFrame, keys: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Running rate-mode levels per (sample, region) as lines arrive."""
    sites = B.rate_sites(_tagged(lines, samples))
    ov = overlap_join(sites, keys.select(*KEY))
    agg = ov.groupBy("sample_name", *KEY).agg(F.avg("rate").alias("level"))
    w = agg.writeStream.outputMode("update").foreachBatch(_write_updates(out)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return _run(w.start(), once)


LEVEL_SCHEMA = "sample_name string, chrom string, region_start long, region_end long, level double"


def streamed_levels(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, out, LEVEL_SCHEMA, ("sample_name", *KEY))


def _grow_grid(out: str, keys: DataFrame):
    """foreachBatch handler: store the batch's level updates and the grid rows they change.

    A sample seen for the first time adds one row per region key (NULL where
    it has no level); a known sample changes only the cells it updated.  The
    samples seen before a batch are read from earlier batches only, so a
    replayed batch writes the same rows again.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        updates.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")
        seen_schema = "sample_name string, batch_id long"
        if path_exists(spark, f"{out}/samples"):
            seen = spark.read.schema(seen_schema).parquet(f"{out}/samples").filter(F.col("batch_id") < batch_id).select("sample_name")
        else:
            seen = spark.createDataFrame([], "sample_name string")
        names = updates.select("sample_name").distinct()
        new = names.join(seen, "sample_name", "left_anti")
        new.write.mode("overwrite").parquet(f"{out}/samples/batch_id={batch_id}")
        new_names = distinct_names(spark.read.parquet(f"{out}/samples/batch_id={batch_id}"))
        known = updates.filter(~F.col("sample_name").isin(*new_names)) if new_names else updates
        delta = known.join(keys.select(*KEY), list(KEY)).select(*KEY, "sample_name", "level")
        if new_names:
            first = updates.filter(F.col("sample_name").isin(*new_names))
            fresh = RegionMatrix.from_levels(first, keys, new_names).cells()
            delta = delta.unionByName(fresh.select(*KEY, "sample_name", "level"))
        delta.write.mode("overwrite").parquet(f"{out}/grid/batch_id={batch_id}")
        updates.unpersist()

    return write_batch


def start_level_file_stream(lines: DataFrame, manifest: DataFrame, keys: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Running per-(sample, key) level (largest non-null) as level-file lines arrive; the grid grows per batch."""
    levels = parse_levels(_tagged(lines, manifest_samples(manifest)))
    agg = levels.groupBy("sample_name", *KEY).agg(F.max("level").alias("level"))
    w = agg.writeStream.outputMode("update").foreachBatch(_grow_grid(out, keys)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return _run(w.start(), once)


GRID_SCHEMA = "chrom string, region_start long, region_end long, sample_name string, level double, batch_id long"


def streamed_grid(spark: SparkSession, out: str) -> DataFrame:
    """The long grid of region keys x samples seen so far: each cell's row from its latest batch."""
    rows = spark.read.schema(GRID_SCHEMA).parquet(f"{out}/grid")
    cell = [*KEY, "sample_name"]
    return rows.groupBy(*cell).agg(F.max_by(F.col("level"), F.col("batch_id")).alias("level"))


# ---- jobs over a folder of tables -----------------------------------------

def streaming_site_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the bedGraph line table into typed sites and a reject quarantine."""
    out = scratch_path(spark, "streaming_site_ingest")
    samples = current_samples(read_table(spark, base, "sample_sheet"))
    start_site_ingest(line_stream(spark, table_path(base, "bedgraph_lines")), samples, f"{out}/data", f"{out}/checkpoint")
    return ingested_sites(spark, f"{out}/data")


def streaming_dmr_levels(spark: SparkSession, base: str) -> DataFrame:
    """Stream the bedGraph line table into running rate-mode region levels."""
    out = scratch_path(spark, "streaming_dmr_levels")
    samples = current_samples(read_table(spark, base, "sample_sheet"))
    keys = region_keys(read_table(spark, base, "dmr_regions"))
    start_level_stream(line_stream(spark, table_path(base, "bedgraph_lines")), samples, keys, f"{out}/data", f"{out}/checkpoint")
    return streamed_levels(spark, f"{out}/data")


def streaming_level_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stream level-file lines into the growing long region x sample grid."""
    out = scratch_path(spark, "streaming_level_matrix")
    manifest = read_table(spark, base, "level_manifest")
    keys = region_keys(read_table(spark, base, "dmr_regions"))
    start_level_file_stream(line_stream(spark, table_path(base, "level_lines")), manifest, keys, f"{out}/data", f"{out}/checkpoint")
    return streamed_grid(spark, f"{out}/data")
