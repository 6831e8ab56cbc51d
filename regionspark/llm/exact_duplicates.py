"""Exact duplicates, shuffling only the rows that may have one.

Two passes over the rows' hashes.  The first counts how often each bit of a
Bloom filter is set and keeps the bits set more than once.  The second tests
every row against them: a row with a bit that no other row sets has no copy and
passes straight through; only the others are shuffled, grouped and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionspark.store import materialize

from .text import lower_ascii, whole

#: Bits for each row, and the most bits in all: 2 ** 28 make 32 MB to broadcast.  With more
#: rows than that serves, more of them pass the filter and are shuffled; results stay the same.
BITS_PER_ROW = 16
MOST_BITS = 1 << 28
#: Bits in one row of the filter table.
BLOCK = 1 << 15


def _positions(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(bits)) for seed in (1, 2)]


def repeated_bits(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """The Bloom filter's bits that rows set more than once, as bitmaps of ``BLOCK`` bits."""
    counts = rows.select(F.explode(F.array(*_positions(F.col(key), bits))).alias("position")).groupBy("position").count()
    return (
        counts.where("count > 1")
        .groupBy(F.expr(f"position div {BLOCK}").alias("_block"))
        .agg(F.expr(f"bitmap_construct_agg(position % {BLOCK})").alias("_bitmap"))
    )


def _maybe_repeated(rows: DataFrame, key: str, filter_blocks: DataFrame, bits: int) -> DataFrame:
    """Add ``_maybe``: whether all bits of the row's hash are set more than once."""
    out = rows.withColumn("_maybe", F.lit(True))
    for position in _positions(F.col(key), bits):
        out = out.withColumn("_position", position).withColumn("_block", F.expr(f"_position div {BLOCK}"))
        out = out.join(F.broadcast(filter_blocks), "_block", "left")
        byte = F.expr(f"cast(conv(hex(substring(_bitmap, cast(_position % {BLOCK} div 8 as int) + 1, 1)), 16, 10) as int)")
        bit = F.coalesce(F.getbit(byte, F.expr("cast(_position % 8 as int)")), F.lit(0)) == 1
        out = out.withColumn("_maybe", F.col("_maybe") & bit).drop("_position", "_block", "_bitmap")
    return out


def mark_duplicates(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows whose ``key`` is their content's hash.

    Of rows with equal keys the one with the largest ``order`` stays; null is
    the smallest.  Where several rows share that largest value, one of them
    stays.  A null key is a value like any other.  An empty table gives an
    empty result.
    """
    rows = rows.withColumn("_key", F.coalesce(F.col(key).cast("string"), F.lit("")))
    n = rows.count()
    bits = min(MOST_BITS, max(BLOCK, 1 << (BITS_PER_ROW * n).bit_length()))
    tested = _maybe_repeated(rows, "_key", repeated_bits(rows, "_key", bits), bits)
    alone = tested.where(~F.col("_maybe")).select(
        *rows.columns, F.col(order).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    shared = tested.where("_maybe")
    groups = shared.groupBy("_key").agg(F.max(order).alias("keep_id"), F.count("*").alias("group_size"))
    tied = W.partitionBy("_key", order).orderBy(F.xxhash64(*rows.columns))
    marked = (
        shared.repartition("_key", order)  # so that a large group isn't one task's
        .withColumn("_nth", F.row_number().over(tied))
        .join(groups, "_key")
        .withColumn("kept", F.col(order).eqNullSafe(F.col("keep_id")) & (F.col("_nth") == 1))
    )
    return alone.unionByName(marked.select(*alone.columns)).drop("_key")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case, in hexadecimal; null counts as empty."""
    return F.sha2(lower_ascii(whole(text)), 256)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and how many equal texts there are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digests = materialize(spark, docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    return mark_duplicates(digests, "text_sha256", "doc_id").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts: of equal ones, that with the largest doc_id stays.

    Other columns may have any names.  An empty table stays empty.
    """
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("_digest"), F.struct(*docs.columns).alias("_document"))
    return mark_duplicates(rows, "_digest", "doc_id").where("kept").select("_document.*")
