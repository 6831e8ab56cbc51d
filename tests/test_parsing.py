"""Line parsing: headers, field checks, missing tokens and junk values."""

from pyspark.sql import functions as F

from regionspark.sources import bedgraph as B
from regionspark.sources.level_files import parse_levels


def lines(spark, rows):
    return spark.createDataFrame(
        [("s1", "f1", i, line) for i, line in enumerate(rows)], "sample_name string, file_path string, line_no long, line string"
    )


def test_rate_lines_keep_drop_and_reasons(spark):
    rows = [
        "track type=bedGraph name=x",   # header
        "browser position chr1",        # header
        "# comment",                    # header
        "   ",                          # blank counts as header
        "chr1\t10\t12\t0.5",            # kept
        "chr1\t10\t12\tNA",             # kept, null rate
        "chr1\t10\t12\t",               # kept, empty field is missing
        "chr1\t10\t12\tnan\textra\tmore",  # kept, trailing fields ignored
        "chr1\t10\t12\t0.25\r",         # kept, trailing carriage return trimmed
        "chr1\t10",                     # few_fields
        "chr1\tx\t12\t0.5",             # bad_coordinate
        "chr1\t-1\t12\t0.5",            # bad_coordinate
        "chr1\t12\t10\t0.5",            # end_before_start
        "chr1\t10\t12\t0,75",           # bad_value
        "chr1\t10\t12\tn.d.",           # bad_value
        "chr1\t10\t12\t0.5.1",          # bad_value
        "chr1\t10\t12\t.",              # bad_value
        "chr1\t10\t10\t1e-1",           # kept, zero length, exponent
    ]
    df = lines(spark, rows)
    kept = {r["line_no"]: r["rate"] for r in B.rate_sites(df).collect()}
    assert kept == {4: 0.5, 5: None, 6: None, 7: None, 8: 0.25, 17: 0.1}
    reasons = {r["line_no"]: r["reason"] for r in B.rate_line_rejects(df).collect()}
    assert reasons == {
        9: "few_fields", 10: "bad_coordinate", 11: "bad_coordinate", 12: "end_before_start",
        13: "bad_value", 14: "bad_value", 15: "bad_value", 16: "bad_value",
    }
    status = B.line_status(df).collect()[0]
    assert (status["n_lines"], status["n_header"], status["n_sites"]) == (18, 4, 6)


def test_count_lines(spark):
    rows = [
        "chr1\t10\t12\t0.5\t5\t0",
        "chr1\t10\t12\tNA\t0\t0",
        "chr1\t10\t12\t0.5\tNA\t5",
        "chr1\t10\t12\t0.5\tjunk\t5",
        "chr1\t10\t12\t0.5",
        "chr1\t10\t12\t0.5\t3\t4\textra",
    ]
    got = {r["line_no"]: (r["meth_count"], r["unmeth_count"]) for r in B.count_sites(lines(spark, rows)).collect()}
    assert got == {0: (5.0, 0.0), 1: (0.0, 0.0), 2: (None, 5.0), 5: (3.0, 4.0)}


def test_interval_lines_keep_value_text(spark):
    rows = ["chr1\t5\t7\t0.5\t1\t2", "chr1\t5\t7", "chr1\t7\t5\t1"]
    got = {r["line_no"]: r["value_fields"] for r in B.interval_lines(lines(spark, rows)).collect()}
    assert got == {0: "0.5\t1\t2", 1: ""}


def test_level_lines(spark):
    rows = ["chr1\t100\t200\t0.5", "chr1\t100\t200\t", "chr1\t100\t200\tNA", "chr1\t300\t200\t0.1", "chr1\t100\t200\tx"]
    got = {r["line_no"]: r["level"] for r in parse_levels(lines(spark, rows)).collect()}
    assert got == {0: 0.5, 1: None, 2: None, 3: 0.1}


def test_labels(spark):
    from regionspark.functions.labels import tissue_label

    names = ["heart", "brain_2b", "liver_rep1", "_1", "cord_blood_1", "lung_1_fetal", "kidney_2 "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(tissue_label(F.col("n"))).collect()]
    assert got == ["heart", "brain", "liver_rep1", "", "cord_blood", "lung", "kidney"]


def test_region_id_round_trip(spark):
    from regionspark.functions.labels import region_id, region_id_parts

    rows = [("chr1", 2390, 3146), ("HLA-A-1", 5, 9), ("chrUn_gl-000", 0, 0)]
    df = spark.createDataFrame(rows, "chrom string, s long, e long")
    ids = df.select(region_id(F.col("chrom"), F.col("s"), F.col("e")).alias("rid"))
    c, s, e = region_id_parts(F.col("rid"))
    back = [tuple(r) for r in ids.select(c, s, e).collect()]
    assert back == rows
    assert ids.collect()[0][0] == "chr1-2390-3146"


def test_overlap_file_layouts(spark):
    from regionspark.sources.overlap_files import parse_overlap_lines

    rate = lines(spark, ["chr1\t5\t7\t0.5\tchr1\t0\t100", "chr1\t5\t7\tNA\tchr1\t0\t100\textra", "chr1\t5\t7\tjunk\tchr1\t0\t100", "chr1\t5\t7\t0.5"])
    got = sorted((r["region_end"], r["rate"]) for r in parse_overlap_lines(rate, "rate").collect() if r["rate"] is not None)
    assert got == [(100, 0.5)] and parse_overlap_lines(rate, "rate").count() == 2
    count = lines(spark, ["chr1\t5\t7\t.\t3\t1\tchr1\t0\t100", "chr1\t5\t7\t.\tNA\t1\tchr1\t0\t100", "chr1\t5\t7\t.\tx\t1\tchr1\t0\t100"])
    rows = sorted((r["meth_count"] if r["meth_count"] is not None else -1, r["unmeth_count"]) for r in parse_overlap_lines(count, "count").collect())
    assert rows == [(-1, 1.0), (3.0, 1.0)]


def test_salted_file_join_equals_broadcast_join(spark):
    from regionspark.sources.bedgraph import join_to_files

    rows = [("hot", i, f"l{i}") for i in range(300)] + [("cold", i, "c") for i in range(5)] + [("unlisted", 1, "u")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    files = spark.createDataFrame([("a_1", "hot"), ("b_1", "cold"), ("c_1", "hot")], "sample_name string, file_path string")
    cols = ["sample_name", "file_path", "line_no", "line"]
    broadcast = sorted(tuple(r) for r in join_to_files(lines, files).select(*cols).collect())
    salted = sorted(tuple(r) for r in join_to_files(lines, files, salts=7, broadcast_rows=1).select(*cols).collect())
    assert salted == broadcast
    assert len(broadcast) == 605
