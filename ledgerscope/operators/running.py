"""Places and running totals over a whole table, worked out in parallel.

A window without partitions would bring all rows into one task. Here rows are first
dealt to ranges of the order. Each range then needs only the number and the sum of
the rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.sources.tables import materialize


def with_running_totals(df: DataFrame, order: Sequence[Column], value: str, place: str = "place",
                        running: str = "running", total: str = "total") -> DataFrame:
    """``df`` with each row's ``place`` from 1 in the given order, the exact sum of the
    decimal column ``value`` over it and all rows before, and the ``total`` of all.

    The order must tell rows apart. Null values count as 0.
    """
    # Stored once, since both passes must see the same ranges.
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    amount = F.coalesce(F.col(value), F.lit(0)).cast("decimal(38,2)")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(amount).cast("decimal(38,2)").alias("_sum"))
    # One row per range, as many as the shuffle had partitions.
    everyone = Window.partitionBy(F.lit(0))
    before = everyone.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
                           F.sum("_sum").over(everyone).alias(total))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(F.broadcast(offsets), "_range").select(
        *[F.col(c) for c in df.columns],
        (F.col("_rows_before") + F.count("*").over(inside)).alias(place),
        (F.col("_sum_before") + F.sum(amount).over(inside)).cast("decimal(38,2)").alias(running),
        F.col(total).cast("decimal(38,2)").alias(total))
