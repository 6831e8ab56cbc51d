"""How alike samples are over the regions that both measure.

Each region's row gives its pairs of values; they are summed up per task before
anything is shuffled, so what moves is one row per pair of samples and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .matrix import LEVELS, RegionMatrix

#: Values that differ by less, relative to their size, are equal but for rounding.
ROUNDING = 1e-12


def finite(values: Column) -> Column:
    """The array with infinite elements as null."""
    return F.transform(values, lambda x: F.when(F.abs(x) < float("inf"), x))


def _varies(column: str) -> Column:
    low, high = F.min(column), F.max(column)
    return high - low > ROUNDING * F.greatest(F.abs(low), F.abs(high))


def _pearson(x: str, y: str) -> list[Column]:
    """``n_regions`` and ``correlation``, null where either side doesn't vary."""
    # ``corr`` itself divides by zero on constant values.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return [F.count("*").alias("n_regions"), F.when(_varies(x) & _varies(y), correlation).alias("correlation")]


def sample_correlation(m: RegionMatrix) -> DataFrame:
    """Pearson's coefficient of every pair of samples, over the regions where both have a level.

    ``sample_a`` comes before ``sample_b`` by code point.  Pairs without a
    common region have ``n_regions`` 0; those with fewer than two, or with a
    sample that is constant there, have a null correlation.
    """
    spark = m.spark
    order = sorted(range(len(m.samples)), key=lambda i: m.samples[i])
    known = F.filter(
        F.transform(finite(m.values_at(order)), lambda x, i: F.struct(i.alias("pos"), x.alias("level"))),
        lambda cell: cell["level"].isNotNull(),
    )
    pairs = (
        m.rows.select(known.alias("cells"))
        .select("cells", F.explode("cells").alias("a"))
        .select("a", F.explode(F.filter("cells", lambda cell: cell["pos"] > F.col("a.pos"))).alias("b"))
        .select(F.col("a.pos").alias("pos_a"), F.col("b.pos").alias("pos_b"), F.col("a.level").alias("x"), F.col("b.level").alias("y"))
    )
    found = pairs.groupBy("pos_a", "pos_b").agg(*_pearson("x", "y"))
    names = spark.createDataFrame([(k, m.samples[i], m.labels[i]) for k, i in enumerate(order)], "pos int, sample string, label string")
    a, b = (names.select(*[F.col(c).alias(f"{c}_{side}") for c in names.columns]) for side in "ab")
    return a.join(b, F.col("pos_a") < F.col("pos_b")).join(found, ["pos_a", "pos_b"], "left").select(
        "sample_a", "sample_b", "label_a", "label_b", F.coalesce("n_regions", F.lit(0)).cast("long").alias("n_regions"), "correlation"
    )


def label_resemblance(m: RegionMatrix) -> DataFrame:
    """Each sample's correlation with the mean profile of every label, itself left out.

    ``beats_own`` marks labels that the sample resembles more than its own.
    """
    spark = m.spark
    labels = sorted(set(m.labels))
    schema = "sample_name string, own_label string, profile_label string"
    everyone = spark.createDataFrame([(s, own, label) for s, own in zip(m.samples, m.labels) for label in labels], schema)
    cells = m.with_rows(m.rows.withColumn(LEVELS, finite(F.col(LEVELS))))

    def profile(label: str) -> Column:
        levels = F.array_compact(cells.values_at(m.positions(lambda other: other == label)))
        total = F.aggregate(levels, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(F.lit(label).alias("profile_label"), total.alias("total"), F.size(levels).alias("n"))

    samples = F.arrays_zip(
        F.array(*[F.lit(s) for s in m.samples]).alias("sample_name"), F.array(*[F.lit(label) for label in m.labels]).alias("own_label"), F.col(LEVELS).alias("level")
    )
    own = F.col("own_label") == F.col("profile_label")
    others = F.col("n") - own.cast("int")
    compared = (
        cells.rows.select(LEVELS, F.array(*[profile(label) for label in labels]).alias("profiles"))
        .select("profiles", F.inline(samples))
        .where("level is not null")
        .select("sample_name", "own_label", "level", F.inline("profiles"))
        .where(others > 0)
        .withColumn("profile", (F.col("total") - F.when(own, F.col("level")).otherwise(0.0)) / others)
    )
    found = compared.groupBy("sample_name", "profile_label").agg(*_pearson("level", "profile"))
    out = everyone.join(found, ["sample_name", "profile_label"], "left")
    own_correlation = F.max(F.when(own, F.col("correlation"))).over(Window.partitionBy("sample_name"))
    return out.select(
        "sample_name", "own_label", "profile_label", F.coalesce("n_regions", F.lit(0)).cast("long").alias("n_regions"), "correlation",
        F.coalesce(F.col("correlation") > own_correlation + 1e-9, F.lit(False)).alias("beats_own"),
    )
