"""Reading the workflow's text files and running a job on the imported tables.

All files are written by the test; sample names and values are made up.
"""

import gzip
import os
import tempfile

import pytest

from regionspark.errors import MissingColumnError
from regionspark.plans import sites
from regionspark.sources.text_files import import_run, read_bed, read_matrix_tsv, read_sheet_csv


def write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


def test_import_and_levels(spark):
    d = tempfile.mkdtemp(prefix="text-test-")
    write(f"{d}/run 7/placenta_1.bedGraph", "track type=bedGraph\nchr1\t100\t102\t0.5\nchr1\t150\t152\t1.0\nchr2\t5\t7\tNA\n")
    write(f"{d}/liver_1.bedGraph.gz", "chr1\t120\t122\t0.25\n# inside comment\nchr1\t500\t502\t0.75\n", compress=True)
    write(f"{d}/sheet.csv", f"sample,bedgraph_file_path\nplacenta_1,{d}/run 7/placenta_1.bedGraph\nliver_1,liver_1.bedGraph.gz\nheart_1,{d}/absent.bedGraph\n")
    write(f"{d}/regions.bed", "browser position chr1\nchr1\t90\t200\tdmr1\t5.5\t+\nchr1\t90\t200\tdmr1_again\t.\t.\nchr2\t0\t10\nchr3\tx\t10\n")
    out = f"{d}/tables"
    import_run(spark, f"{d}/sheet.csv", f"{d}/regions.bed", out, base_dir=d)
    assert spark.read.parquet(f"{out}/dmr_regions.parquet").count() == 3
    got = {(r["sample_name"], r["chrom"]): r["level"] for r in sites.dmr_levels_rate(spark, out).collect()}
    assert got == {("placenta_1", "chr1"): 0.75, ("placenta_1", "chr2"): None, ("liver_1", "chr1"): 0.25}
    status = {r["sample_name"]: r["status"] for r in sites.bedgraph_file_status(spark, out).collect()}
    assert status == {"placenta_1": "ok", "liver_1": "ok", "heart_1": "missing"}


def test_sheet_needs_columns(spark):
    d = tempfile.mkdtemp(prefix="text-test-")
    write(f"{d}/bad.csv", "name,path\na,b\n")
    with pytest.raises(MissingColumnError):
        read_sheet_csv(spark, f"{d}/bad.csv")


def test_bed_and_matrix(spark):
    d = tempfile.mkdtemp(prefix="text-test-")
    write(f"{d}/r.bed", "chr1\t1\t5\nchr1\t1\t5\tname\t12\t-\n")
    rows = [tuple(r) for r in read_bed(spark, f"{d}/r.bed").collect()]
    assert rows == [("chr1", 1, 5, None, None, None), ("chr1", 1, 5, "name", 12.0, "-")]
    write(f"{d}/m.tsv", "chr\tstart\tend\tplacenta_1\tlung_1_fetal\nchr1\t1\t5\t0.5\tNA\nchr2\t3\t9\tNaN\t1\n")
    wide = read_matrix_tsv(spark, f"{d}/m.tsv")
    assert wide.columns == ["chrom", "region_start", "region_end", "placenta_1", "lung_1_fetal"]
    assert [tuple(r) for r in wide.orderBy("chrom").collect()] == [("chr1", 1, 5, 0.5, None), ("chr2", 3, 9, None, 1.0)]
