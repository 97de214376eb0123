"""Approximate statistics with bounded error, computed in one aggregation pass.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantile
summaries (``percentile_approx``) keep a small fixed-size sketch per group in
every task and merge sketches after the shuffle, so memory does not grow
with the number of rows in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group``; ``rsd`` is the relative standard error."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def approx_percentiles_by(df: DataFrame, group: str, value: str, fractions: list[float],
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of ``value`` per ``group``: rank error at most n / ``accuracy``."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(group)
            .agg(F.percentile_approx(value, fractions, accuracy).alias("_p")))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with their row counts.

    Counts are combined inside every task before the shuffle, so the shuffle
    carries at most one row per key and task, and the total is a scalar
    subquery; the counts returned are exact, well within any error bound.
    """
    rows = df.filter(F.col(key).isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.filter(F.col("_n") >= F.lit(min_share) * total)
            .select(key, F.col("_n").cast("double").alias("estimate")))
