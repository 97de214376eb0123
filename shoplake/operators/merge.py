"""Upserts by key, written as DataFrame operations.

Both merges are associative: merging update batches one after another gives
the table a single rebuild over all rows would give, whatever the batching
or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import columns


def _sum_of_present(a: Column, b: Column) -> Column:
    """a + b counting a null side as absent; null only when both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def merge_payment_summaries(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold update summaries into current ones by ``order_id`` (a null id is a key too).

    Matching orders add their totals and instalments and unite their payment
    types; orders new to the table are inserted.
    """
    a, b = with_presence(current).alias("cur"), with_presence(updates).alias("upd")
    joined = a.join(b, F.col("cur.order_id").eqNullSafe(F.col("upd.order_id")), "full_outer")
    present_a = F.col("cur._present").isNotNull()
    present_b = F.col("upd._present").isNotNull()
    return joined.select(
        F.when(present_a, F.col("cur.order_id")).otherwise(F.col("upd.order_id")).alias("order_id"),
        _sum_of_present(F.col("cur.total_pago"), F.col("upd.total_pago")).cast("decimal(20,2)").alias("total_pago"),
        _sum_of_present(F.col("cur.quantidade_parcelas"), F.col("upd.quantidade_parcelas"))
        .cast("bigint").alias("quantidade_parcelas"),
        F.sort_array(F.array_distinct(F.concat(
            F.coalesce(F.col("cur.formas_pagamento_utilizadas"), F.array().cast("array<string>")),
            F.coalesce(F.col("upd.formas_pagamento_utilizadas"), F.array().cast("array<string>")))))
        .alias("formas_pagamento_utilizadas"),
    )


def with_presence(summary: DataFrame) -> DataFrame:
    """Mark rows so a full outer join can tell a missing side from a null key."""
    return summary.withColumn("_present", F.lit(True))


MILESTONES = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def advancement_key() -> Column:
    """Ascending key whose smallest value is the most advanced copy of an order.

    More non-null milestones first, then the latest milestone, then the
    smaller status, then the smaller remaining columns, nulls last.
    """
    reached = sum(F.col(m).isNotNull().cast("int") for m in MILESTONES)
    latest = F.greatest(*[F.col(m) for m in MILESTONES])
    rest = [c for c in columns("orders") if c not in ("order_id", "order_status")]
    parts = [(-reached).alias("k0"), latest.isNull().alias("k1"), (-F.unix_micros(latest)).alias("k2"),
             F.col("order_status").isNull().alias("k3"), F.col("order_status").alias("k4")]
    for i, c in enumerate(rest):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)


def most_advanced_orders(rows: DataFrame) -> DataFrame:
    """One row per non-null ``order_id``: its most advanced copy, columns unchanged."""
    cols = columns("orders")
    picked = (rows.filter(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.min_by(F.struct(*[c for c in cols if c != "order_id"]), advancement_key()).alias("_w")))
    return picked.select(*[F.col(c) if c == "order_id" else F.col(f"_w.{c}").alias(c) for c in cols])


def merge_order_rows(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert order rows: for each order the most advanced of the stored and new copies wins."""
    return most_advanced_orders(current.select(*columns("orders")).unionByName(updates.select(*columns("orders"))))
