"""Running totals over a whole table in a given order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionspark.store import materialize


def with_running_totals(spark: SparkSession, rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new name: column``, the sum of the column over all earlier rows.

    The rows are range-partitioned by ``order`` and written once, so partition
    numbers stay as they are.  Each partition's sum is one row; the sums of the
    partitions before it and those of the rows before it inside the partition
    together give the running total.  Nulls count as 0.
    """
    parts = rows.repartitionByRange(*[F.col(c).asc_nulls_last() for c in order])
    saved = materialize(spark, parts.withColumn("_part", F.spark_partition_id()), "ordered")
    earlier = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(W.unboundedPreceding, -1)

    def before(column: str, window: W) -> F.Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    sums = saved.groupBy("_part").agg(*[F.sum(c).alias(f"_sum_{new}") for new, c in totals.items()])
    starts = sums.select("_part", *[before(f"_sum_{new}", earlier).alias(f"_start_{new}") for new in totals])
    out = saved.select("*", *[before(c, inside).alias(new) for new, c in totals.items()]).join(starts, "_part")
    return out.withColumns({new: F.col(new) + F.col(f"_start_{new}") for new in totals}).select(*rows.columns, *totals)
