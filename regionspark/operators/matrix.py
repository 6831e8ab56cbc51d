"""The region-by-sample matrix, kept region-major.

A :class:`RegionMatrix` is one row per region with an array of levels, one
element per sample, plus the ordered list of samples and their tissue labels.
The sample list is schema-sized metadata (like the columns of a wide matrix
file) and lives on the driver; the regions, which grow with the data, stay in
a DataFrame.  Everything a heatmap step does per region - the missingness
test, the label drop, the target-versus-rest contrast, the clustering vector -
is then an expression over one row, with no shuffle; the long form (one row
per cell) and the wide form are plain projections of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import KEY
from ..errors import EmptyResultError, SampleNameError, TargetLabelError
from ..functions.labels import MATRIX_KEY_COLUMNS, is_autosome, matches_any, tissue_label
from ..functions.text import nan_to_null
from ..store import materialize

LEVELS = "levels"

#: Samples whose levels are gathered by one aggregation; more samples make more rows, not a wider plan.
BLOCK_SAMPLES = 64


def label_samples(spark: SparkSession, names) -> list[tuple[str, str]]:
    """``(name, label)`` for each name, labels computed by the Spark label rule."""
    names = list(names)
    if not names:
        return []
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i long, sample_name string")
    rows = df.select("i", tissue_label(F.col("sample_name")).alias("label")).collect()
    labels = {r["i"]: r["label"] for r in rows}
    return [(n, labels[i]) for i, n in enumerate(names)]


def distinct_columns(names) -> list[str]:
    """The names, with a number after each that equals an earlier one but for case, as Spark's columns do not tell these apart."""
    taken, out = {k.lower() for k in KEY}, []
    for name in names:
        unique, k = name, 2
        while unique.lower() in taken:
            unique, k = f"{name} ({k})", k + 1
        taken.add(unique.lower())
        out.append(unique)
    return out


def _gathered(cells: DataFrame, value: Callable[[int], Column], n: int) -> DataFrame:
    """``KEY, levels``: rows of ``KEY, _block`` joined into one array of ``n`` levels per region.

    ``value`` gives the level that a row holds for each place in its block, or
    null.  Where several rows have one, the largest stays.
    """
    blocks = -(-n // BLOCK_SAMPLES)
    places = F.array(*[F.max(value(i)) for i in range(min(n, BLOCK_SAMPLES))])
    if blocks == 1:
        return cells.groupBy(*KEY).agg(places.alias(LEVELS))
    parts = cells.repartition(*KEY).groupBy(*KEY, "_block").agg(places.alias("_levels"))
    found = parts.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("_block", "_levels"))).alias("_parts"))
    missing = F.array_repeat(F.lit(None).cast("double"), BLOCK_SAMPLES)
    levels = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.coalesce(F.try_element_at("_parts", b), missing)))
    return found.select(*KEY, F.slice(levels, 1, n).alias(LEVELS))


@dataclass(frozen=True)
class RegionMatrix:
    rows: DataFrame  # chrom, region_start, region_end, levels array<double>
    samples: tuple[str, ...]
    labels: tuple[str, ...]

    # ---- construction -------------------------------------------------
    @staticmethod
    def from_wide(wide: DataFrame) -> "RegionMatrix":
        """From a wide matrix: every column other than the key is a sample.

        NaN becomes NULL; rows repeating a key collapse, keeping each
        sample's largest non-null value.
        """
        spark = wide.sparkSession
        sample_cols = [c for c in wide.columns if c not in MATRIX_KEY_COLUMNS]
        if sample_cols:
            values = [nan_to_null(F.col(f"`{c}`").cast("double")) for c in sample_cols]
            blocks = [F.array(*values[k : k + BLOCK_SAMPLES]) for k in range(0, len(values), BLOCK_SAMPLES)]
            if len(blocks) == 1:
                cells = wide.select(*KEY, blocks[0].alias("_values"))
            else:
                cells = wide.select(*KEY, F.posexplode(F.array(*blocks)).alias("_block", "_values"))
            rows = _gathered(cells, lambda i: F.get("_values", F.lit(i)), len(values))
        else:
            rows = wide.select(*KEY).distinct().select(*KEY, F.array().cast(T.ArrayType(T.DoubleType())).alias(LEVELS))
        pairs = label_samples(spark, sample_cols)
        return RegionMatrix(rows, tuple(n for n, _ in pairs), tuple(l for _, l in pairs))

    @staticmethod
    def from_levels(levels: DataFrame, region_keys: DataFrame, samples) -> "RegionMatrix":
        """The full grid of ``region_keys`` x ``samples`` from sparse levels.

        ``levels`` holds ``sample_name, chrom, region_start, region_end,
        level``; a key repeated for one sample keeps its largest non-null
        level, keys outside ``region_keys`` are ignored, and a region no
        sample reaches gets all-NULL levels.  Each level carries its sample's
        position, so a region's array is filled in one pass over its levels.
        """
        spark = levels.sparkSession
        samples = list(samples)
        if len(set(samples)) != len(samples):
            raise SampleNameError("sample names repeat")
        if not samples:
            return RegionMatrix(region_keys.select(*KEY, F.array().cast(T.ArrayType(T.DoubleType())).alias(LEVELS)), (), ())
        places = spark.createDataFrame(list(enumerate(samples)), "_pos int, sample_name string")
        placed = levels.join(F.broadcast(places), "sample_name").select(
            *KEY, F.expr(f"_pos div {BLOCK_SAMPLES}").cast("int").alias("_block"), (F.col("_pos") % BLOCK_SAMPLES).alias("_place"),
            nan_to_null(F.col("level")).alias("_level"),
        )
        per_region = _gathered(placed, lambda i: F.when(F.col("_place") == i, F.col("_level")), len(samples))
        none = F.array_repeat(F.lit(None).cast("double"), len(samples))
        rows = region_keys.select(*KEY).join(per_region, list(KEY), "left").select(*KEY, F.coalesce(LEVELS, none).alias(LEVELS))
        pairs = label_samples(spark, samples)
        return RegionMatrix(rows, tuple(samples), tuple(l for _, l in pairs))

    # ---- views ----------------------------------------------------------
    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def sample_table(self) -> DataFrame:
        """``sample_name, label, sample_pos`` (position in the level arrays)."""
        data = [(s, l, i) for i, (s, l) in enumerate(zip(self.samples, self.labels))]
        return self.spark.createDataFrame(data, "sample_name string, label string, sample_pos long")

    def cells(self) -> DataFrame:
        """Long form: ``chrom, region_start, region_end, sample_name, label, level``."""
        if not self.samples:
            schema = "chrom string, region_start long, region_end long, sample_name string, label string, level double"
            return self.spark.createDataFrame([], schema)
        names = F.array(*[F.lit(s) for s in self.samples])
        labels = F.array(*[F.lit(l) for l in self.labels])
        z = F.arrays_zip(names.alias("sample_name"), labels.alias("label"), F.col(LEVELS).alias("level"))
        return self.rows.select(*KEY, F.inline(z)).select(*KEY, "sample_name", "label", "level")

    def wide(self) -> DataFrame:
        """Wide form: the key, then one column per sample, named by :func:`distinct_columns`."""
        return self.rows.select(*KEY, *[F.col(LEVELS)[i].alias(s) for i, s in enumerate(distinct_columns(self.samples))])

    def region_keys(self) -> DataFrame:
        return self.rows.select(*KEY)

    # ---- row-local transformations --------------------------------------
    def materialized(self, label: str = "region-matrix") -> "RegionMatrix":
        """The same matrix with its rows written to the shared folder once and read back."""
        return self.with_rows(materialize(self.spark, self.rows, label))

    def with_rows(self, rows: DataFrame) -> "RegionMatrix":
        return RegionMatrix(rows, self.samples, self.labels)

    def keep_autosomes(self) -> "RegionMatrix":
        return self.with_rows(self.rows.filter(is_autosome(F.col("chrom"))))

    def positions(self, predicate) -> list[int]:
        return [i for i, l in enumerate(self.labels) if predicate(l)]

    def values_at(self, idx) -> Column:
        """The level array restricted to the given sample positions."""
        if not idx:
            return F.array().cast(T.ArrayType(T.DoubleType()))
        return F.array(*[F.col(LEVELS)[i] for i in idx])

    def select_samples(self, idx) -> "RegionMatrix":
        idx = list(idx)
        rows = self.rows.select(*KEY, self.values_at(idx).alias(LEVELS))
        return RegionMatrix(rows, tuple(self.samples[i] for i in idx), tuple(self.labels[i] for i in idx))

    def drop_labels(self, patterns) -> "RegionMatrix":
        """Drop samples whose label contains a match of any pattern (case-sensitive regex)."""
        if not patterns or not self.samples:
            return self
        spark = self.spark
        df = spark.createDataFrame([(i, l) for i, l in enumerate(self.labels)], "i long, label string")
        dropped = {r["i"] for r in df.filter(matches_any(F.col("label"), patterns)).select("i").collect()}
        return self.select_samples([i for i in range(len(self.samples)) if i not in dropped])

    def target_positions(self, target: str) -> list[int]:
        return self.positions(lambda l: l == target)

    def by_label(self) -> tuple["RegionMatrix", Column]:
        """The matrix with its samples in label order, and an array with ``label, first, n`` of each label's stretch of samples.

        The array is one constant, so expressions over it do not grow with labels or samples.
        """
        order = sorted(range(len(self.samples)), key=lambda i: (self.labels[i], i))
        names = [self.labels[i] for i in order]
        labels = sorted(set(names))
        columns = [F.lit(v) for v in (labels, [names.index(l) + 1 for l in labels], [names.count(l) for l in labels])]
        spans = F.arrays_zip(*[c.alias(name) for c, name in zip(columns, ("label", "first", "n"))])
        sorted_levels = F.transform(F.lit(order), lambda i: F.get(LEVELS, i))
        m = RegionMatrix(self.rows.select(*KEY, sorted_levels.alias(LEVELS)), tuple(self.samples[i] for i in order), tuple(names))
        return m, spans

    def require_target(self, target: str) -> list[int]:
        idx = self.target_positions(target)
        if not idx:
            raise TargetLabelError(f"no sample has the target label {target!r}")
        return idx


def non_null(values: Column) -> Column:
    return F.filter(values, lambda x: x.isNotNull())


def array_mean(values: Column) -> Column:
    """Mean of the non-null elements; NULL when there are none."""
    v = non_null(values)
    total = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(v) > 0, total / F.size(v))


def array_spread(values: Column) -> Column:
    """``struct(n_values, min, max, mean, stddev)`` of the non-null elements.

    ``stddev`` is the sample standard deviation (NULL below two values).
    """
    v = non_null(values)
    n = F.size(v)
    mean = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.struct(
        n.cast("long").alias("n_values"),
        F.array_min(v).alias("min_level"),
        F.array_max(v).alias("max_level"),
        F.when(n > 0, mean).alias("mean_level"),
        F.when(n > 1, F.sqrt(ss / (n - 1))).alias("sd_level"),
    )


def count_null(values: Column) -> Column:
    return F.size(F.filter(values, lambda x: x.isNull()))


def require_cells(m: RegionMatrix) -> None:
    if not m.samples or m.rows.isEmpty():
        raise EmptyResultError("no data left after filtering")
