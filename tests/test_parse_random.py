"""The rate and count parsers against a plain-Python statement of the rules, on generated lines.

The lines are made up for the test from a pool of good and bad tokens.
"""

import random
import re

from regionspark.sources import bedgraph as B

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = {"", "NA", "NaN", "nan"}
EDGE = " \t\r\n\f\v"

CHROMS = ["chr1", "chrX", "1", " chr2", "chrUn_x"]
COORDS = ["0", "10", "12", "007", "99999999", "x", "-1", "1.5", "", " 5 ", "1e3"]
VALUES = ["0.5", "1", "100", ".5", "5.", "+0.25", "-1", "1e-3", "NA", "NaN", "nan", "", ".", "-", "0,75", "n.d.", "0.5.1", "inf", " 0.5\r"]
HEADERS = ["track name=a", "browser x", "#c", "  ", "", "  # indented"]


def py_fields(line):
    return [f.strip(EDGE) for f in line.split("\t")]


def py_header(line):
    t = line.strip(EDGE)
    return t == "" or t.startswith(("track", "browser", "#"))


def py_coord(s):
    return int(s) if re.fullmatch(r"[0-9]+", s) else None


def py_value(s):
    return float(s) if NUMBER.match(s) else None


def py_rate(line):
    if py_header(line):
        return "header"
    f = py_fields(line)
    if len(f) < 4:
        return "few_fields"
    s, e = py_coord(f[1]), py_coord(f[2])
    if s is None or e is None:
        return "bad_coordinate"
    if e < s:
        return "end_before_start"
    if not (NUMBER.match(f[3]) or f[3] in MISSING):
        return "bad_value"
    return (f[0], s, e, py_value(f[3]))


def py_count(line):
    if py_header(line):
        return None
    f = py_fields(line)
    if len(f) < 6:
        return None
    s, e = py_coord(f[1]), py_coord(f[2])
    if s is None or e is None or e < s:
        return None
    if not all(NUMBER.match(v) or v in MISSING for v in (f[4], f[5])):
        return None
    return (f[0], s, e, py_value(f[4]), py_value(f[5]))


def make_lines(n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        if rng.random() < 0.08:
            out.append(rng.choice(HEADERS))
            continue
        k = rng.choice([2, 3, 4, 4, 4, 5, 6, 6, 7])
        parts = [rng.choice(CHROMS), rng.choice(COORDS), rng.choice(COORDS)]
        parts += [rng.choice(VALUES) for _ in range(k - 3)]
        out.append("\t".join(parts[:k]))
    return out


def test_parsers_follow_the_rules(spark):
    lines = make_lines(2000, 17)
    df = spark.createDataFrame([("s_1", "f", i, l) for i, l in enumerate(lines)], "sample_name string, file_path string, line_no long, line string")
    kept = {r["line_no"]: (r["chrom"], r["site_start"], r["site_end"], r["rate"]) for r in B.rate_sites(df).collect()}
    rejected = {r["line_no"]: r["reason"] for r in B.rate_line_rejects(df).collect()}
    counts = {r["line_no"]: (r["chrom"], r["site_start"], r["site_end"], r["meth_count"], r["unmeth_count"]) for r in B.count_sites(df).collect()}
    for i, line in enumerate(lines):
        want = py_rate(line)
        if want == "header":
            assert i not in kept and i not in rejected, line
        elif isinstance(want, str):
            assert rejected.get(i) == want, (line, rejected.get(i))
        else:
            assert kept.get(i) == want, (line, kept.get(i))
        assert counts.get(i) == py_count(line), (line, counts.get(i))
