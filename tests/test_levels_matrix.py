"""Region levels, the grid, preprocessing and contrast on small hand-built inputs.

The sample names and values are made up for the tests.
"""

import pytest

from regionspark.errors import EmptyResultError, TargetLabelError
from regionspark.operators.levels import region_levels
from regionspark.operators.markers import every_label_contrast, filter_by_missingness, filter_summary, prepare, select_markers, target_contrast, target_missingness
from regionspark.operators.matrix import RegionMatrix

REGIONS = [("chr1", 100, 200), ("chr1", 150, 300), ("chr2", 0, 100), ("chr10", 500, 600), ("chrX", 100, 200), ("chr3", 100, 200)]
SITES = [
    ("placenta_1", "chr1", 99, 100, 0.0), ("placenta_1", "chr1", 100, 101, 1.0), ("placenta_1", "chr1", 160, 161, 0.75),
    ("placenta_1", "chr1", 200, 201, 0.25), ("placenta_1", "chr2", 10, 11, 0.0), ("placenta_1", "chr10", 510, 511, 0.5),
    ("placenta_1", "chrX", 110, 111, 1.0), ("placenta_2", "chr1", 120, 121, 1.0), ("placenta_2", "chr1", 250, 251, 0.5),
    ("placenta_2", "chr2", 10, 11, 0.125), ("liver_1", "chr1", 120, 121, 0.0), ("liver_1", "chr1", 250, 251, 0.5),
    ("liver_1", "chr2", 10, 11, 1.0), ("liver_1", "chr10", 510, 511, 0.5), ("cord_blood_1", "chr1", 120, 121, 0.125),
    ("cord_blood_1", "chr2", 10, 11, 0.75), ("fetal_liver_1", "chr1", 120, 121, 1.0),
]
SAMPLES = ["cord_blood_1", "fetal_liver_1", "liver_1", "placenta_1", "placenta_2"]


@pytest.fixture(scope="module")
def matrix(spark):
    sites = spark.createDataFrame(SITES, "sample_name string, chrom string, site_start long, site_end long, rate double")
    keys = spark.createDataFrame(REGIONS, "chrom string, region_start long, region_end long")
    levels = region_levels(sites, keys, "rate")
    return RegionMatrix.from_levels(levels, keys, SAMPLES)


def grid(m):
    return {(r["chrom"], r["region_start"], r["sample_name"]): r["level"] for r in m.cells().collect()}


def test_worked_grid(matrix):
    g = grid(matrix)
    assert len(g) == 30
    assert g[("chr1", 100, "placenta_1")] == 0.875
    assert g[("chr1", 150, "placenta_1")] == 0.5
    assert g[("chr1", 150, "cord_blood_1")] is None
    assert g[("chr2", 0, "liver_1")] == 1.0
    assert g[("chrX", 100, "placenta_1")] == 1.0
    assert all(g[("chr3", 100, s)] is None for s in SAMPLES)


def test_preparation_and_contrast(matrix):
    miss = {r["chrom"] + ":" + str(r["region_start"]): r["missing_fraction"] for r in target_missingness(matrix.keep_autosomes()).collect()}
    assert miss == {"chr1:100": 0.0, "chr1:150": 0.0, "chr2:0": 0.0, "chr10:500": 0.5, "chr3:100": 1.0}
    p = prepare(matrix)
    assert p.matrix.samples == ("cord_blood_1", "liver_1", "placenta_1", "placenta_2")
    c = {r["region_start"]: r["diff"] for r in target_contrast(p.matrix).collect()}
    assert c == pytest.approx({100: 0.875, 150: 0.0, 0: 0.8125})
    assert sorted(r["region_start"] for r in select_markers(p.matrix, threshold=0.8).rows.collect()) == [0, 100]
    assert [r["region_start"] for r in select_markers(p.matrix, threshold=0.8125).rows.collect()] == [100]
    loose = prepare(matrix, max_missing=0.5).matrix
    assert ("chr10", 500) in {(r["chrom"], r["region_start"]) for r in loose.rows.collect()}


def test_summary(matrix):
    rows = {r["stage"]: (r["stage_order"], r["n_regions"], r["n_samples"]) for r in filter_summary(matrix).collect()}
    assert rows == {
        "matrix": (1, 6, 5), "autosomes": (2, 5, 5), "missingness": (3, 3, 5), "drop_labels": (4, 3, 4), "contrast": (5, 2, 4),
    }


def test_errors(matrix):
    with pytest.raises(TargetLabelError):
        prepare(matrix, target="kidney")
    with pytest.raises(EmptyResultError):
        prepare(matrix, drop=(".",))


def test_count_mode(spark):
    rows = [
        ("a_1", "chr1", 10, 11, 1.0, 0.0), ("a_1", "chr1", 12, 13, 1.0, 8.0),   # pooled 2/10
        ("a_1", "chr2", 10, 11, 0.0, 0.0),                                     # total 0 gives 0.0
        ("a_1", "chr3", 10, 11, 5.0, 0.0), ("a_1", "chr3", 12, 13, None, 5.0),  # 5/10
        ("a_1", "chr4", 10, 11, None, None),                                   # only missing: 0.0
    ]
    sites = spark.createDataFrame(rows, "sample_name string, chrom string, site_start long, site_end long, meth_count double, unmeth_count double")
    keys = spark.createDataFrame([(c, 0, 100) for c in ("chr1", "chr2", "chr3", "chr4")], "chrom string, region_start long, region_end long")
    got = {r["chrom"]: r["level"] for r in region_levels(sites, keys, "count").collect()}
    assert got == pytest.approx({"chr1": 0.2, "chr2": 0.0, "chr3": 0.5, "chr4": 0.0})


def test_rate_mean_skips_missing(spark):
    rows = [("a_1", "chr1", 10, 11, 0.5), ("a_1", "chr1", 12, 13, None), ("a_1", "chr1", 14, 15, 1.0), ("a_1", "chr2", 1, 2, None)]
    sites = spark.createDataFrame(rows, "sample_name string, chrom string, site_start long, site_end long, rate double")
    keys = spark.createDataFrame([("chr1", 0, 100), ("chr2", 0, 100)], "chrom string, region_start long, region_end long")
    got = {r["chrom"]: r["level"] for r in region_levels(sites, keys, "rate").collect()}
    assert got == {"chr1": 0.75, "chr2": None}


def test_wide_round_trip(spark, matrix):
    wide = matrix.wide()
    back = RegionMatrix.from_wide(wide)
    assert back.samples == matrix.samples
    assert grid(back) == grid(matrix)


def test_from_wide_collapses_repeats_and_nan(spark):
    rows = [("chr1", 1, 2, float("nan"), 0.5), ("chr1", 1, 2, 0.25, None), ("chr2", 1, 2, None, None)]
    wide = spark.createDataFrame(rows, "chrom string, region_start long, region_end long, placenta_1 double, lung_1_fetal double")
    m = RegionMatrix.from_wide(wide)
    assert m.labels == ("placenta", "lung")
    g = grid(m)
    assert g == {("chr1", 1, "placenta_1"): 0.25, ("chr1", 1, "lung_1_fetal"): 0.5, ("chr2", 1, "placenta_1"): None, ("chr2", 1, "lung_1_fetal"): None}


def test_storing_replaces_whole_samples_and_is_idempotent(spark, tmp_path):
    from regionspark.plans.sites import store_levels, stored_levels

    schema = "sample_name string, chrom string, region_start long, region_end long, level double, bedgraph_file_path string"
    path = str(tmp_path / "levels")
    stored = spark.createDataFrame(
        [("a_1", "chr1", 0, 10, 0.1, "old"), ("a_1", "chr1", 20, 30, 0.2, "old"), ("b_1", "chr1", 0, 10, 0.3, "b"), ("7", "chr2", 0, 10, None, "n")], schema
    )
    store_levels(path, stored, stored)
    untouched = {f: f.stat().st_mtime_ns for f in (tmp_path / "levels" / "sample_name=b_1").iterdir()}
    batch = spark.createDataFrame([("a_1", "chr1", 0, 10, 0.9, "new")], schema)
    names = spark.createDataFrame([("a_1",), ("c_1",), ("7",)], "sample_name string")
    for _ in range(2):
        store_levels(path, batch, names)
        found = sorted(tuple(r) for r in stored_levels(spark, path).collect())
        assert found == sorted([("a_1", "chr1", 0, 10, 0.9, "new"), ("b_1", "chr1", 0, 10, 0.3, "b")])
    assert untouched == {f: f.stat().st_mtime_ns for f in (tmp_path / "levels" / "sample_name=b_1").iterdir()}


def many_samples(n):
    """Invented names, three of them equal but for case, and a level for two of three cells."""
    names = [f"tissue{i % 5}_{i}" for i in range(n - 3)] + ["lung_1", "LUNG_1", "Lung_1"]
    cells = {("chr1", 10 * r, 10 * r + 5): [((7 * i + r) % 10) / 10 if (i + r) % 3 else None for i in range(n)] for r in range(4)}
    return names, cells


def test_more_samples_than_one_block(spark):
    names, cells = many_samples(150)
    rows = [(names[i], *key, v) for key, values in cells.items() for i, v in enumerate(values)]
    levels = spark.createDataFrame([*rows, *[(s, c, a, b, -1.0) for s, c, a, b, _ in rows[:200]]], "sample_name string, chrom string, region_start long, region_end long, level double")
    keys = spark.createDataFrame([*cells, ("chr9", 1, 2)], "chrom string, region_start long, region_end long")
    m = RegionMatrix.from_levels(levels.where("sample_name != 'LUNG_1'"), keys, names)
    found = {tuple(r)[:3]: r.levels for r in m.rows.collect()}
    assert found.pop(("chr9", 1, 2)) == [None] * 150
    low = {(s, c, a, b) for s, c, a, b, _ in rows[:200]}
    for key, values in cells.items():
        expected = [None if n == "LUNG_1" else -1.0 if v is None and (n, *key) in low else v for n, v in zip(names, values)]
        assert found[key] == expected
    aggregate = m.rows._jdf.queryExecution().optimizedPlan().toString()
    assert aggregate.count("max(") < 150

    wide = m.wide()
    assert wide.columns[-3:] == ["lung_1", "LUNG_1 (2)", "Lung_1 (3)"]
    back = RegionMatrix.from_wide(wide.union(wide.limit(1)))
    assert {tuple(r)[:3]: r.levels for r in back.rows.collect()} == found | {("chr9", 1, 2): [None] * 150}


def test_every_label_against_the_rest_matches_one_target_at_a_time(spark):
    names, cells = many_samples(40)
    rows = [(*key, *values) for key, values in cells.items()]
    columns = ", ".join(f"`{n}_{i}` double" for i, n in enumerate(names))
    m = RegionMatrix.from_wide(spark.createDataFrame(rows, f"chrom string, region_start long, region_end long, {columns}"))
    found = {(r.label, r.region_start): (r.target_mean, r.rest_mean, r.direction) for r in every_label_contrast(m, 0.4, 0.02).collect()}
    expected = {}
    for label in sorted(set(m.labels)):
        kept = filter_by_missingness(m, label, 0.4)
        for r in target_contrast(kept, label, 0.02).where("is_marker").collect():
            expected[label, r.region_start] = (pytest.approx(r.target_mean), pytest.approx(r.rest_mean), "hyper" if r.target_mean > r.rest_mean else "hypo")
    assert found == expected and len(found) > 5
    assert every_label_contrast(m.select_samples([0])).count() == 0
