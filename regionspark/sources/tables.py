"""Loading the stored input tables and sizing small sides of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast.  Sample sheets and manifests are
# one row per sample; anything above this is joined by shuffle instead.
BROADCAST_MAX_ROWS = 200_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the session's cores.

    A large table read from many files already has plenty of splits and is
    left alone (no shuffle); a table stored as a single row group would
    otherwise be parsed by one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when its row count is proven small, else leave it to a shuffle join.

    Used for per-sample tables joined to per-line tables: a broadcast keeps the
    hot file (one sample holding a large share of all lines) out of a single
    shuffle partition.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
