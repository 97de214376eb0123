"""Row-level cleaning of raw extracts.

Deduplication is an aggregation (``min`` of a struct of the remaining
columns), not a window: Spark combines rows map-side before the shuffle, so a
key that holds a large share of the rows (a null key, a hot order) is reduced
in every task instead of landing whole in one.  The survivor is deterministic:
the smallest copy in column order, nulls first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALE_STATUSES = ("delivered", "shipped")
ORDER_KEYS = ("order_id", "customer_id")


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null (an empty string is not null)."""
    return df.dropna(how="any", subset=list(keys))


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` value (null is a value); columns unchanged.

    When copies differ, the smallest copy in column order survives.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_keep"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_keep.{c}").alias(c) for c in df.columns])


def _nulls_last(columns: Iterable[str]) -> list[Column]:
    out: list[Column] = []
    for c in columns:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per non-null ``keys``: the smallest by ``order_by`` ascending, nulls last.

    Columns not named in ``order_by`` break any remaining tie, so the survivor
    never depends on partitioning.
    """
    keys = list(keys)
    order = list(order_by) + [c for c in df.columns if c not in keys and c not in order_by]
    sort_key = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_nulls_last(order))])
    row = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    picked = (drop_null_keys(df, keys)
              .groupBy(*keys)
              .agg(F.min_by(row, sort_key).alias("_keep")))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_keep.{c}").alias(c) for c in df.columns])


def keep_statuses(df: DataFrame, statuses: Sequence[str] = SALE_STATUSES,
                  column: str = "order_status") -> DataFrame:
    """Keep rows whose status equals one of ``statuses`` exactly; null is dropped."""
    return df.filter(F.col(column).isin(list(statuses)))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Null keys dropped, then one row per order, then sale statuses only.

    Deduplication runs before the status filter, so when the copies of an order
    disagree, the surviving copy decides whether the order is kept.
    """
    return keep_statuses(dedupe(drop_null_keys(orders, ORDER_KEYS), ["order_id"]))


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per non-null ``customer_id``; people with several ids keep them all."""
    return dedupe(drop_null_keys(customers, ["customer_id"]), ["customer_id"])
