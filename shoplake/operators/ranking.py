"""Distributed ranking helpers.

A rank over a whole table is usually written as a window without
``partitionBy``, which moves every row into one task.  ``count_beyond``
computes the same numbers without that: values are first reduced to one row
per distinct value (so a value shared by a third of the rows is a single
row).  These are range-partitioned, counted inside each partition, and shifted
by the running total of the partitions before it, a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _order(col: str, worse_first: bool) -> Column:
    c = F.col(col)
    return c.desc_nulls_first() if worse_first else c.asc_nulls_first()


def count_beyond(df: DataFrame, col: str, larger_is_worse: bool, partitions: int | None = None) -> DataFrame:
    """(value, worse): for each distinct value of ``col``, the rows with a strictly worse value.

    A worse value is a larger one when ``larger_is_worse``, else a smaller one;
    null counts as the worst value of all.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = _order(col, larger_is_worse)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    # Stored once: both uses below must see the same range boundaries.
    placed = materialize(counts.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()))
    before_in_part = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum("_n").over(before_in_part), F.lit(0)))
    # One row per partition: how many rows all earlier partitions hold.
    part_totals = placed.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select("_pid", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(F.col(col), (F.col("_local") + F.col("_off")).cast("bigint").alias("worse")))


def quintile_score(worse: Column, population: Column) -> Column:
    """1 + floor(5 * worse / population): 1 for the worst fifth up to 5 for the best."""
    return (F.lit(1) + F.floor(F.lit(5) * worse / population)).cast("int")
