"""Mixing sources to target weights with a limit on repetition.

Each source gets words in proportion to its weight, but at most a given number
of passes over its own text.  What a limited source leaves is shared among the
others by weight, like water rising in vessels of different height.  A source's
target is then met by whole passes over all its documents and one partial pass
over documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionspark.store import materialize

from .running_totals import with_running_totals
from .text import word_count

SEED = 17


def fill_targets(sources: DataFrame, share: float, most_passes: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    All targets together make ``share`` of all sizes, unless every source is at
    its limit before.  Sources fill up in the order of limit / weight, so the
    water level follows from running sums.  A source of size 0 gets 0.
    """
    order = [F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last()]
    earlier = W.orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    onward = W.orderBy(*order).rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    levels = sources.withColumn("_limit", F.col("source_size") * most_passes).withColumn("_level", left / F.sum("weight").over(onward))
    # Each level takes all sources before it as full, so the first source below its limit has the true one, and later ones have less.
    level = F.max(F.when(F.col("_level") * F.col("weight") < F.col("_limit"), F.col("_level"))).over(everything)
    return levels.withColumn("target", F.coalesce(F.least("_limit", level * F.col("weight")), "_limit")).drop("_limit", "_level")


def _draw(row_id: Column) -> Column:
    return F.xxhash64(F.lit(SEED), row_id)


def plan_mixture(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...], share: float, most_passes: float) -> DataFrame:
    """One row per source: its size, target, whole passes, and the last draw of the partial pass.

    ``docs`` has doc_id, source and size.  Sources in order of code points,
    null last, take the ``weights`` in turn.  The partial pass takes documents
    by their draw until the target is met as nearly as whole documents allow.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    sources = fill_targets(sources.withColumn("weight", weight), share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(spark, sources.withColumn("passes", passes.cast("long")), "sources")

    drawn = docs.select("source", _draw(F.col("doc_id")).alias("draw"), "doc_id", "size")
    ordered = with_running_totals(spark, drawn, ["source", "draw", "doc_id"], {"_before": "size"})
    first = ordered.groupBy("source").agg(F.min("_before").alias("_source_start"))
    bounds = sources.join(first, sources.source.eqNullSafe(first.source)).select(
        sources.source.alias("_source"), "_source_start", (F.col("target") - F.col("passes") * F.col("source_size")).alias("_rest")
    )
    taken = ordered.join(bounds, F.col("source").eqNullSafe(F.col("_source"))).where(
        F.col("_before") - F.col("_source_start") + F.col("size") / 2 < F.col("_rest")
    )
    last = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("draw", "doc_id")).alias("last"))
    return materialize(spark, sources.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "mixture")


def with_copies(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Add each document's source plan and ``copies``, how often the mix takes it.

    Rows with the same source and doc_id are taken equally often.
    """
    plan = mixture.withColumnRenamed("source", "_source")
    own = F.struct(_draw(F.col("doc_id")).alias("draw"), F.col("doc_id"))
    extra = F.coalesce((own <= F.col("last")).cast("long"), F.lit(0))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", F.col("passes") + extra)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by weights 3, 1, 2, at most two passes each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = materialize(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = with_copies(sizes, plan_mixture(spark, sizes, (3, 1, 2), 1.5, 2))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed documents themselves, each repeated as often as the mix takes it.

    Other columns may have any names.  An empty table gives an empty mix.
    """
    sizes = materialize(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixture = plan_mixture(spark, sizes, (3, 1, 2), 1.5, 2).select("source", "passes", "last")
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("_document"))
    copies = with_copies(rows, mixture).where("copies > 0")
    return copies.select("_document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_document.*")
