"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionspark.store import materialize

from .running_totals import with_running_totals
from .text import whole

#: Rows with equal content stay in one shard while they hold at most this share of a shard's size.
TOGETHER = 0.01


def assign_shards(spark: SparkSession, rows: DataFrame, size: str, content: str, row_id: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Rows are ordered by a hash of ``content``, then by ``row_id``, and the
    running total of ``size`` is cut at equal targets.  So shards are
    contiguous in that order and their sizes differ by little more than a row.
    Where a cut would part rows of equal content, and they are small, all of
    them go to the earlier shard.  Sizes must be positive.  An empty table gives an empty result;
    with fewer rows than shards, some shards are empty.
    """
    keyed = rows.withColumn("_order", F.xxhash64(content)).withColumn("_one", F.lit(1).cast("long"))
    placed = with_running_totals(spark, keyed, ["_order", row_id], {"_before": size, "_row": "_one"})
    total = rows.agg(F.coalesce(F.sum(size), F.lit(1)).alias("_total"))
    middle = (F.col("_before") + F.col(size) / 2) * shards / F.col("_total")
    cut = placed.join(F.broadcast(total)).withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    cut = materialize(spark, cut, "cut")
    # At most one group for each cut is parted and still small enough to move.
    parted = (
        cut.groupBy("_order")
        .agg(F.min("shard").alias("_first"), F.max("shard").alias("_last"), F.sum(size).alias("_group"), F.first("_total").alias("_all"))
        .where(F.expr(f"_first < _last and _group <= {TOGETHER} * _all / {shards}"))
        .select("_order", "_first")
    )
    whole_groups = cut.join(F.broadcast(parted), "_order", "left").withColumn("shard", F.coalesce("_first", "shard"))
    starts = whole_groups.groupBy("shard").agg(F.min("_row").alias("_start"))
    return whole_groups.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_row") - F.col("_start")).select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, one byte added for each text's end."""
    text = whole(F.col("text"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_content"),
    )
    docs = materialize(spark, docs, "sizes")
    placed = assign_shards(spark, docs, "size", "_content", "doc_id", 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
