"""Whole runs on one small made-up study, from raw lines to heatmap tiles and written files."""

import glob
import os
import tempfile

import numpy as np
import pytest

from regionspark.operators.significance import false_discovery_rates, t_test_p_values
from regionspark.plans import cohorts, heatmaps, matrices, sites

#: Levels of three regions in each sample, as fractions; liver_2's file holds percentages.
LEVELS = {
    "placenta_1": (1.0, 0.0, 0.5), "placenta_2": (1.0, 0.0, 0.25), "liver_1": (0.0, 1.0, 0.5),
    "liver_2": (0.0, 1.0, 0.5), "Liver_1": (0.0, 0.875, 0.5), "fetal_liver_1": (0.5, 0.5, 0.5),
}
REGIONS = [("chr1", 100, 200), ("chr1", 300, 400), ("chr2", 100, 200)]


@pytest.fixture(scope="module")
def study(spark):
    folder = tempfile.mkdtemp(prefix="study-")
    sheet = [(name, f"{name}.bed", "2024-01-01 00:00:00") for name in LEVELS]
    spark.createDataFrame(sheet, "sample_name string, bedgraph_file_path string, submitted_at string").selectExpr(
        "sample_name", "bedgraph_file_path", "timestamp(submitted_at) as submitted_at"
    ).write.parquet(f"{folder}/sample_sheet.parquet")
    lines = [
        (f"{name}.bed", i, f"{chrom}\t{start + 10}\t{start + 12}\t{level * (100 if name == 'liver_2' else 1)}\t{round(level * 8)}\t{8 - round(level * 8)}")
        for name, levels in LEVELS.items()
        for i, ((chrom, start, _), level) in enumerate(zip(REGIONS, levels))
    ]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{folder}/bedgraph_lines.parquet")
    spark.createDataFrame(REGIONS, "chrom string, region_start long, region_end long").write.parquet(f"{folder}/dmr_regions.parquet")
    # An earlier batch (liver_1 is in both) and an existing matrix whose third region is no marker.
    earlier = [("liver_1", "liver_1.lv"), ("skin_1", "skin_1.lv")]
    spark.createDataFrame(earlier, "sample_name string, bedgraph_file_path string").write.parquet(f"{folder}/level_manifest.parquet")
    spark.createDataFrame([(path, 1, "chr1\t100\t200\t0.25") for _, path in earlier], "file_path string, line_no long, line string").write.parquet(f"{folder}/level_lines.parquet")
    matrix = [("chr1", 100, 200, 1.0, 0.9, 0.0, 0.1), ("chr1", 300, 400, 0.95, 0.95, 0.05, 0.05), ("chr1", 500, 600, 0.5, 0.7, 0.6, None)]
    names = ("placenta_8", "placenta_9", "skin_1", "skin_9")
    spark.createDataFrame(matrix, "chrom string, region_start long, region_end long, " + ", ".join(f"{n} double" for n in names)).write.parquet(f"{folder}/tissue_matrix.parquet")
    return folder


def tiles(df):
    return {(r.sample_name, r.chrom, r.region_start): r for r in df.collect()}


def test_default_run_on_one_scale(spark, study):
    got = tiles(heatmaps.heatmap_workflow_rescaled(spark, study))
    rows = ["Liver_1", "liver_1", "liver_2", "placenta_1", "placenta_2"]  # capitals sort first
    assert {k: r.level for k, r in got.items()} == {(s, c, a): LEVELS[s][i] for s in rows for i, (c, a, _) in enumerate(REGIONS)}
    assert all(r.row_pos == rows.index(r.sample_name) and not r.is_missing for r in got.values())
    assert {r.col_pos for r in got.values()} == {0, 1, 2}
    assert got["placenta_1", "chr1", 100].color == "#FFD700"


def test_run_writes_its_files(spark, study):
    heatmaps.workflow(spark, study, threshold=0.8, one_scale=True)
    out = max(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/workflow-rate-*"), key=os.path.getmtime)
    header = open(glob.glob(f"{out}/matrix.tsv/part-*")[0]).readline().rstrip("\n").split("\t")
    assert header == ["chr", "start", "end", *sorted(LEVELS)]
    bed = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/markers.bed/part-*")))
    assert bed == "chr1\t100\t200\nchr1\t300\t400\n"
    assert spark.read.parquet(f"{out}/manifest").count() == len(LEVELS)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/layout/label_boundaries").orderBy("row_pos").collect()] == [(1, "liver"), (3, "placenta")]


def test_run_with_own_settings(spark, study):
    got = tiles(heatmaps.workflow(spark, study, threshold=0.5, target="liver", drop=("fetal", "Liver"), one_scale=True))
    assert {s for s, _, _ in got} == {"liver_1", "liver_2", "placenta_1", "placenta_2"}
    assert {(c, a) for _, c, a in got} == {("chr1", 100), ("chr1", 300)}


def test_heatmap_of_a_matrix_with_own_settings(spark, study, tmp_path):
    m = matrices.existing_matrix(spark, study)
    got = tiles(heatmaps.matrix_heatmap(m, str(tmp_path), 0.1, "skin", 0.5, ("_none",)))
    assert {(r.row_pos, s) for (s, _, _), r in got.items()} == set(enumerate(["placenta_8", "placenta_9", "skin_1", "skin_9"]))
    assert {a for _, _, a in got} == {100, 300}  # the third region's means are both 0.6
    assert "".join(open(p).read() for p in sorted(glob.glob(f"{tmp_path}/markers.bed/part-*"))) == "chr1\t100\t200\nchr1\t300\t400\n"
    assert {a for _, _, a in tiles(heatmaps.matrix_heatmap(m, str(tmp_path), None, "skin", 0.4))} == {100, 300}
    assert {a for _, _, a in tiles(heatmaps.matrix_heatmap(m, str(tmp_path), None, "skin", 0.5))} == {100, 300, 500}


def test_markers_from_raw_lines(spark, study):
    # liver_2's percentages pull the rest's mean over region 2 up to 34, and that over region 3 to 17.
    assert sorted(r.region_start for r in matrices.sites_to_marker_bed(spark, study).collect()) == [100, 100, 300]


def test_count_levels_from_written_overlaps(spark, study):
    got = {(r.sample_name, r.chrom, r.region_start): r.level for r in sites.levels_from_count_overlap_files(spark, study).collect()}
    assert got == {(s, c, a): levels[i] for s, levels in LEVELS.items() for i, (c, a, _) in enumerate(REGIONS)}


def test_markers_hold_in_new_samples(spark, study):
    got = {(r.region_start, r.status, round(r.matrix_diff, 6), round(r.new_diff, 6)) for r in cohorts.marker_replication(spark, study).collect()}
    # Region 2 differs in the other direction in the new run: 0 against (1 + 1 + 0.875) / 3.
    assert got == {(100, "replicated", 0.9, 1.0), (300, "not_replicated", 0.9, -0.958333)}


def test_cohort_takes_each_sample_from_its_first_source(spark, study):
    got = {(r.sample_name, r.chrom, r.region_start): (r.source, r.level) for r in cohorts.cohort_matrix(spark, study).collect()}
    expected = {(s, c, a): ("sites", levels[i]) for s, levels in LEVELS.items() for i, (c, a, _) in enumerate(REGIONS)}
    others = {"skin_1": ("level_files", 0.25, None), "placenta_8": ("matrix", 1.0, 0.95), "placenta_9": ("matrix", 0.9, 0.95), "skin_9": ("matrix", 0.1, 0.05)}
    for name, (source, first, second) in others.items():
        expected |= {(name, c, a): (source, level) for (c, a, _), level in zip(REGIONS, (first, second, None))}
    assert got == expected


def test_markers_found_without_a_region_list(spark, study):
    # Regions 1 and 2 share a window, in which they cancel out; nothing else differs.
    assert cohorts.discover_marker_regions(spark, study).count() == 0
    wide = tempfile.mkdtemp(prefix="study-")
    spark.read.parquet(f"{study}/sample_sheet.parquet").write.parquet(f"{wide}/sample_sheet.parquet")
    starts = {999: 1, 1000: 1, 2500: 1, 3000: 0, 5000: 1}  # the placenta's level at each site; the others' is the opposite
    lines = [(f"{s}.bed", i, f"chr1\t{at}\t{at + 1}\t{(level if 'placenta' in s else 1 - level) * (100 if s == 'liver_2' else 1)}") for s in LEVELS for i, (at, level) in enumerate(starts.items())]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{wide}/bedgraph_lines.parquet")
    got = sorted(tuple(r) for r in cohorts.discover_marker_regions(spark, wide).collect())
    assert got == [("chr1", 0, 3000, "hyper", 3, 1.0), ("chr1", 3000, 4000, "hypo", 1, 1.0), ("chr1", 5000, 6000, "hyper", 1, 1.0)]


def test_significance(spark, study):
    np.testing.assert_allclose(t_test_p_values(np.array([1.0, 2.0, -2.0, 0.0, 12.706204736]), np.array([1.0, 10.0, 10.0, 3.0, 1.0])), [0.5, 0.07338803477, 0.07338803477, 1, 0.05], rtol=1e-8)
    got = {r.region_start: r for r in matrices.region_significance(spark, study).collect()}
    assert {a: (r.n_target, r.n_rest) for a, r in got.items()} == {100: (2, 2), 300: (2, 2), 500: (2, 1)}
    # Equal spread on both sides: t = 0.9 / sqrt(0.005) with 2 degrees of freedom, whose p-value is 1 - t / sqrt(2 + t * t).
    t = 0.9 / 0.005 ** 0.5
    assert got[100].p_value == pytest.approx(1 - t / (2 + t * t) ** 0.5) == got[100].q_value
    assert got[300].p_value is got[300].q_value is got[500].p_value is None


def test_false_discovery_rates(spark):
    p = [0.01, 0.04, 0.03, 0.04, 0.9, None]
    got = {r.id: r.q_value for r in false_discovery_rates(spark.createDataFrame(list(enumerate(p)), "id int, p_value double")).collect()}
    assert got == {0: pytest.approx(0.05), 1: pytest.approx(0.05), 2: pytest.approx(0.05), 3: pytest.approx(0.05), 4: pytest.approx(0.9), 5: None}


def test_markers_of_every_tissue(spark, study):
    got = {(r.label, r.region_start, r.direction) for r in matrices.markers_per_tissue(spark, study).collect()}
    assert got == {("placenta", 100, "hyper"), ("placenta", 300, "hyper"), ("skin", 100, "hypo"), ("skin", 300, "hypo")}


def test_resubmitted_sample_replaces_its_levels(spark, study):
    again = tempfile.mkdtemp(prefix="study-")
    for table in ("bedgraph_lines", "dmr_regions"):
        spark.read.parquet(f"{study}/{table}.parquet").write.parquet(f"{again}/{table}.parquet")
    sheet = spark.read.parquet(f"{study}/sample_sheet.parquet").where("sample_name IN ('liver_1', 'placenta_1')")
    later = sheet.where("sample_name = 'liver_1'").selectExpr("sample_name", "'placenta_2.bed' AS bedgraph_file_path", "submitted_at + INTERVAL 1 DAY AS submitted_at")
    sheet.unionByName(later).write.parquet(f"{again}/sample_sheet.parquet")
    got = {(r.sample_name, r.chrom, r.region_start): (r.level, r.bedgraph_file_path) for r in sites.resubmission_upsert(spark, again).collect()}
    taken = {"liver_1": "placenta_2", "placenta_1": "placenta_1"}
    assert got == {(s, c, a): (LEVELS[f][i], f"{f}.bed") for s, f in taken.items() for i, (c, a, _) in enumerate(REGIONS)}


def test_levels_of_overlap_files_are_read_back(spark, study):
    """The overlap files are parsed once, not again for each use of the levels."""
    levels = sites.levels_from_overlap_files(spark, study)
    assert levels.count() == len(LEVELS) * len(REGIONS)
    assert not [f for f in levels.inputFiles() if "/overlaps/" in f]
