"""File sinks read back into the values they were written from."""

import csv
import glob
import tempfile

from regionspark.store import materialize
from regionspark.operators.matrix import RegionMatrix
from regionspark.sinks.files import level_manifest, write_bed, write_matrix, write_region_levels
from regionspark.sources import level_files as L
from regionspark.sources.text_files import import_level_files, read_matrix_tsv

from .compare import assert_same_rows


def test_level_files_round_trip(spark):
    """Samples spread over several part files, and names with spaces, come back in full through an import."""
    rows = [("run 7", "chr2", 1, 3, 1e-4), ("kidney_2 ", "chr1", 4, 6, 0.5), ("kidney_2", "chr1", 4, 6, 0.25), ("placenta_1", "chr1", 1, 3, None)]
    rows += [("placenta_1", "chr1", 10 * i, 10 * i + 5, i / 500) for i in range(1, 400)]
    levels = spark.createDataFrame(rows, "sample_name string, chrom string, region_start long, region_end long, level double")
    folder = tempfile.mkdtemp(prefix="sink-test-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_region_levels(levels, f"{folder}/levels")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{folder}/levels/sample_name=placenta_1/part-*")) > 1
    manifest = level_manifest(spark, f"{folder}/levels").collect()
    assert len(manifest) == 4
    with open(f"{folder}/sheet.csv", "w", newline="") as sheet:
        csv.writer(sheet, quoting=csv.QUOTE_ALL).writerows([("sample_name", "bedgraph_file_path"), *manifest])
    import_level_files(spark, f"{folder}/sheet.csv", folder)
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("level_manifest", "level_lines")]
    assert_same_rows(L.read_level_files(*tables).drop("line_no"), levels.toPandas())


def test_matrix_header_keeps_exact_names(spark):
    names = ("kidney_2 ", "kidney_2", "Placenta_3", "placenta_3")
    rows = spark.createDataFrame([("chr1", 3, 4, [0.5, 0.25, None, 1e-5])], "chrom string, region_start long, region_end long, levels array<double>")
    folder = tempfile.mkdtemp(prefix="sink-test-")
    write_matrix(RegionMatrix(rows, names, names), f"{folder}/m.tsv")
    lines = open(glob.glob(f"{folder}/m.tsv/part-*")[0]).read().splitlines()
    assert lines == ["chr\tstart\tend\tkidney_2 \tkidney_2\tPlacenta_3\tplacenta_3", "chr1\t3\t4\t0.5\t0.25\tNA\t1.0E-5"]


def test_matrix_in_several_files_reads_back_in_full(spark):
    rows = [("chr1", i, i + 1, i / 7, None if i % 3 else 0.5) for i in range(500)]
    wide = spark.createDataFrame(rows, "chrom string, region_start long, region_end long, a_1 double, b_1 double")
    folder = tempfile.mkdtemp(prefix="sink-test-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_matrix(RegionMatrix.from_wide(wide), f"{folder}/m.tsv")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{folder}/m.tsv/part-*")) > 1
    assert_same_rows(read_matrix_tsv(spark, f"{folder}/m.tsv"), wide.toPandas())


def test_matrix_and_bed_files(spark):
    rows = [("chr2", 1, 2, 0.5, None), ("chr1", 3, 4, None, 0.25)]
    wide = spark.createDataFrame(rows, "chrom string, region_start long, region_end long, a_1 double, b_1 double")
    folder = tempfile.mkdtemp(prefix="sink-test-")
    write_matrix(RegionMatrix.from_wide(wide), f"{folder}/m.tsv")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{folder}/m.tsv/part-*")))
    assert text.splitlines()[0] == "chr\tstart\tend\ta_1\tb_1"
    assert "chr1\t3\t4\tNA\t0.25" in text.splitlines()
    write_bed(wide, f"{folder}/r.bed")
    bed = "".join(open(p).read() for p in sorted(glob.glob(f"{folder}/r.bed/part-*"))).splitlines()
    assert bed == ["chr1\t3\t4", "chr2\t1\t2"]


def test_intermediate_tables_are_written_small(spark):
    stored = materialize(spark, spark.range(5), "numbers")
    assert all(f.endswith(".zstd.parquet") for f in stored.inputFiles())
    assert sorted(r.id for r in stored.collect()) == [0, 1, 2, 3, 4]
