"""Every version of a record with the days on which it held, kept by merging one load after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import first_per_key

SPAN = ["valid_from", "valid_to"]


def one_version_each(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``: the smallest in column order, nulls last."""
    return first_per_key(rows, [key], [c for c in rows.columns if c != key])


def open_versions(load: DataFrame, key: str, day: Column) -> DataFrame:
    """The history after a first load of ``day``."""
    return one_version_each(load, key).withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})


def merge_load(history: DataFrame, load: DataFrame, key: str, day: Column) -> DataFrame:
    """``history`` after the whole table arrived as ``load`` on ``day``, which is not before any earlier load.

    Records that the load lacks or changes end on that day; new and changed ones begin.  The same load merged again
    changes nothing, and another load of the same day takes the place of the first.
    """
    fields = load.columns
    current = history.where("valid_to is null").select(F.struct(*fields, *SPAN).alias("old"))
    arrived = one_version_each(load, key).select(F.struct(*fields).alias("new"))
    both = current.join(arrived, F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")
    same = F.struct(*[F.col(f"old.{c}").alias(c) for c in fields]).eqNullSafe(F.col("new"))

    def version(side: str, since: Column, until: Column) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in fields], since.cast("date").alias("valid_from"), until.cast("date").alias("valid_to"))

    kept = F.when(F.col("old").isNotNull(), version("old", F.col("old.valid_from"), F.when(~same, day)))
    begun = F.when(F.col("new").isNotNull() & ~same, version("new", day, F.lit(None)))
    merged = both.select(F.inline(F.filter(F.array(kept, begun), lambda v: v.isNotNull())))
    return history.where("valid_to is not null").unionByName(merged.where("valid_to is null or valid_from < valid_to"))


def as_of(history: DataFrame, day: Column) -> DataFrame:
    """The table as it was on ``day``."""
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop(*SPAN)
