"""Streaming jobs: arrival in several files, a stop, a restart, and the batch result at the end."""

import tempfile

from pyspark.sql import functions as F

from regionspark.plans import inputs, matrices, sites
from regionspark.sources.regions import region_keys
from regionspark.sources.sheet import current_samples
from regionspark.streaming import ingest as S

from .compare import assert_same_rows


def split_into_files(spark, df, folder, parts=4):
    """Write the rows as ``parts`` Parquet files, in shuffled order."""
    shuffled = df.withColumn("_p", (F.abs(F.hash("file_path", "line_no")) % parts)).orderBy(F.rand(5))
    for p in range(parts):
        shuffled.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_site_ingest_survives_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-test-")
    arrivals = f"{work}/arrivals"
    split_into_files(spark, inputs.bedgraph_lines(spark, base), f"{work}/staged")
    samples = current_samples(inputs.sheet(spark, base))
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    import shutil, glob

    staged = sorted(glob.glob(f"{work}/staged/part*/*.parquet"))
    import os

    os.makedirs(arrivals)
    for i, f in enumerate(staged[:2]):
        shutil.copy(f, f"{arrivals}/p{i}.parquet")
    S.start_site_ingest(S.line_stream(spark, arrivals, max_files_per_trigger=1), samples, out, ckpt)
    for i, f in enumerate(staged[2:], start=2):
        shutil.copy(f, f"{arrivals}/p{i}.parquet")
    S.start_site_ingest(S.line_stream(spark, arrivals, max_files_per_trigger=1), samples, out, ckpt)
    # A third start with nothing new must not change the result.
    S.start_site_ingest(S.line_stream(spark, arrivals, max_files_per_trigger=1), samples, out, ckpt)
    assert_same_rows(S.ingested_sites(spark, out), sites.parse_rate_sites(spark, base).toPandas())
    assert_same_rows(S.ingested_rejects(spark, out), sites.site_line_rejects(spark, base).toPandas())


def test_level_stream_survives_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-test-")
    split_into_files(spark, inputs.bedgraph_lines(spark, base), f"{work}/staged", parts=3)
    import glob, os, shutil

    staged = sorted(glob.glob(f"{work}/staged/part*/*.parquet"))
    arrivals = f"{work}/arrivals"
    os.makedirs(arrivals)
    samples = current_samples(inputs.sheet(spark, base))
    keys = region_keys(inputs.regions(spark, base))
    for i, f in enumerate(staged):
        shutil.copy(f, f"{arrivals}/p{i}.parquet")
        S.start_level_stream(S.line_stream(spark, arrivals, max_files_per_trigger=1), samples, keys, f"{work}/out", f"{work}/ckpt")
    assert_same_rows(S.streamed_levels(spark, f"{work}/out"), sites.rate_levels(spark, base).toPandas())


def test_level_matrix_stream(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = S.streaming_level_matrix(spark, base)
    assert_same_rows(got, matrices.matrix_from_level_files(spark, base).toPandas())


def test_level_grid_grows_across_batches_and_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-test-")
    split_into_files(spark, inputs.level_lines(spark, base), f"{work}/staged", parts=4)
    import glob, os, shutil

    staged = sorted(glob.glob(f"{work}/staged/part*/*.parquet"))
    arrivals = f"{work}/arrivals"
    os.makedirs(arrivals)
    manifest = inputs.manifest(spark, base)
    keys = region_keys(inputs.regions(spark, base))
    for step in (staged[:2], staged[2:]):
        for f in step:
            shutil.copy(f, f"{arrivals}/{os.path.basename(os.path.dirname(f))}.parquet")
        S.start_level_file_stream(S.line_stream(spark, arrivals, max_files_per_trigger=1), manifest, keys, f"{work}/out", f"{work}/ckpt")
    assert_same_rows(S.streamed_grid(spark, f"{work}/out"), matrices.matrix_from_level_files(spark, base).toPandas())


def test_streams_read_tables_of_several_files(spark, data_dir):
    base, work = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="stream-test-")
    for name in ("sample_sheet", "dmr_regions", "bedgraph_lines", "level_manifest", "level_lines"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{work}/{name}.parquet")
    assert_same_rows(S.streaming_site_ingest(spark, work), sites.parse_rate_sites(spark, base).toPandas())
    assert_same_rows(S.streaming_dmr_levels(spark, work), sites.rate_levels(spark, base).toPandas())
    assert_same_rows(S.streaming_level_matrix(spark, work), matrices.matrix_from_level_files(spark, base).toPandas())


def test_site_ingest_holds_the_text_of_rejected_lines_only(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="stream-test-")
    lines = [("a.bed", 1, "track name=a"), ("a.bed", 2, "chr1\t1\t2\t0.5"), ("a.bed", 3, "chr1\t1\tx\t0.5")]
    spark.createDataFrame(lines, S.LINE_SCHEMA).write.parquet(f"{work}/lines")
    samples = spark.createDataFrame([("a", "a.bed")], "sample_name string, bedgraph_file_path string")
    held = []
    frame = type(samples)
    persist = frame.persist

    def watched(df, *args):
        held.append((set(df.columns), sorted((r.line_no, r.line) for r in df.select("line_no", "line").collect())))
        return persist(df, *args)

    monkeypatch.setattr(frame, "persist", watched)
    S.start_site_ingest(S.line_stream(spark, f"{work}/lines"), samples, f"{work}/out", f"{work}/ckpt")
    (columns, rows), = held
    assert "_f" not in columns and rows == [(2, None), (3, "chr1\t1\tx\t0.5")]
