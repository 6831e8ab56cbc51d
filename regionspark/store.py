"""Writing a stage's result to the shared folder and reading it back.

Used where a result is needed more than once (for example, to list the samples
of a level table before building the grid from it): the second use reads the
written table instead of recomputing the plan, and the plan's lineage ends
there, so a lost executor never forces a recomputation from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import scratch_path


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(spark, label)
    # Stages of a large run add up on the shared disk, and zstd takes less of it than the default.
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def distinct_names(df: DataFrame, column: str = "sample_name") -> list[str]:
    """Sorted distinct values of a per-sample column (one value per sample)."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()]
