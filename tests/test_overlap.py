"""The binned interval join against a brute-force pairwise check."""

import random

from regionspark.operators.overlap import overlap_join


def brute(sites, regions):
    out = []
    for sc, ss, se, sid in sites:
        lo, hi = (max(ss - 1, 0), ss + 1) if se == ss else (ss, se)
        for rc, rs, re_, rid in regions:
            rlo, rhi = (max(rs - 1, 0), rs + 1) if re_ == rs else (rs, re_)
            if sc == rc and lo < rhi and rlo < hi:
                out.append((sid, rid))
    return sorted(out)


def run(spark, sites, regions, width):
    s = spark.createDataFrame(sites, "chrom string, site_start long, site_end long, sid long")
    r = spark.createDataFrame(regions, "chrom string, region_start long, region_end long, rid long")
    return sorted((row["sid"], row["rid"]) for row in overlap_join(s, r, width).collect())


def test_edge_cases(spark):
    sites = [
        ("chr1", 99, 100, 0),    # touches r0 only at its start: no overlap
        ("chr1", 160, 161, 1),   # inside r0 and r1
        ("chr1", 200, 201, 2),   # r1 only
        ("chr1", 160, 161, 3),   # the same site again
        ("chr1", 200, 200, 4),   # zero length, widened to [199, 201)
        ("1", 150, 151, 5),      # other chromosome name
        ("chr1", 0, 0, 6),       # zero length at 0, widened to [0, 1)
    ]
    regions = [("chr1", 100, 200, 0), ("chr1", 150, 300, 1), ("chr1", 0, 5, 2)]
    for width in (1, 7, 64, 4096):
        assert run(spark, sites, regions, width) == brute(sites, regions)
    assert run(spark, sites, regions, 64) == [(1, 0), (1, 1), (2, 1), (3, 0), (3, 1), (4, 0), (4, 1), (6, 2)]


def test_random_intervals_match_brute_force(spark):
    rng = random.Random(7)
    sites, regions = [], []
    for i in range(400):
        c = rng.choice(["chr1", "chr2"])
        s = rng.randrange(0, 5000)
        sites.append((c, s, s + rng.choice([0, 1, 2, 50]), i))
    for j in range(60):
        c = rng.choice(["chr1", "chr2"])
        s = rng.randrange(0, 5000)
        regions.append((c, s, s + rng.choice([0, 10, 300, 2500]), j))
    regions.append(regions[0][:3] + (999,))  # a repeated region row
    expected = brute(sites, regions)
    for width in (16, 100, 4096):
        assert run(spark, sites, regions, width) == expected


def test_levels_do_not_depend_on_bins_or_partitions(spark, data_dir):
    from regionspark.operators.levels import region_levels
    from regionspark.plans import inputs
    from regionspark.sources.bedgraph import rate_sites

    base = f"{data_dir}/sf0.001"

    def levels(width):
        sites = rate_sites(inputs.current_lines(spark, base))
        rows = region_levels(sites, inputs.keys(spark, base), "rate", bin_width=width).collect()
        return sorted((r["sample_name"], r["chrom"], r["region_start"], r["region_end"], round(r["level"], 12) if r["level"] is not None else None) for r in rows)

    expected = levels(4096)
    assert levels(16) == expected
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert levels(250) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_very_long_intervals(spark):
    """Intervals of any length match, on either side, and none makes many rows."""
    top = 99_999_999_999_999
    site_rows = [(0, 1), (5, top), (4096 * 4096, 4096 * 4096 + 1), (0, 300_000_000), (top, top)]
    region_rows = [(0, 100), (50, 200_000_000), (4096 * 4096 - 5, 4096 * 4096 + 5), (top - 10, top + 10), (7, top)]
    sites = spark.createDataFrame([("chr1", *r) for r in site_rows], "chrom string, site_start long, site_end long")
    regions = spark.createDataFrame([("chr1", *r) for r in region_rows], "chrom string, region_start long, region_end long")
    got = sorted(tuple(r)[1:] for r in overlap_join(sites, regions).select("chrom", "site_start", "site_end", "region_start", "region_end").collect())

    def widened(a, b):
        return (max(a - 1, 0), b + 1) if a == b else (a, b)

    assert got == sorted((*s, *r) for s in site_rows for r in region_rows if widened(*s)[0] < r[1] and r[0] < widened(*s)[1])


def test_few_regions_leave_sites_unshuffled(spark, capsys):
    sites = spark.range(1000).selectExpr("'chr1' as chrom", "id as site_start", "id + 1 as site_end")
    regions = spark.createDataFrame([("chr1", 5, 50)], "chrom string, region_start long, region_end long")
    overlap_join(sites, regions).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_many_regions_drop_far_sites_before_the_shuffle(spark, monkeypatch):
    """With too many region bins to broadcast, the result is the same and only sites near a region go on."""
    from regionspark.operators import overlap

    rng = random.Random(3)
    regions = [(f"chr{j % 2}", s, s + rng.choice([0, 1, 60, 900]), j) for j in range(60) for s in [rng.randrange(0, 200_000)]]
    sites = [(f"chr{i % 2}", s, s + rng.choice([0, 1, 2, 64, 65, 700]), i) for i in range(3000) for s in [rng.randrange(0, 200_000)]]
    sites += [(c, s + d, s + d + n, 3000) for c, s, e, _ in regions for d in (-64, -2, -1, 0) for n in (1, 2, 64) if s + d >= 0]
    kept = []
    filtered = overlap.near_regions
    monkeypatch.setattr(overlap, "BROADCAST_BINS", 0)
    monkeypatch.setattr(overlap, "near_regions", lambda *args: kept.append(filtered(*args)) or kept[-1])
    expected = brute(sites, regions)
    for width in (100, 4096):
        assert run(spark, sites, regions, width) == expected
    short = kept[-1].where("site_end - site_start <= 2")
    assert len({i for i, _ in expected}) <= kept[-1].count() and short.where("sid < 3000").count() < 900
