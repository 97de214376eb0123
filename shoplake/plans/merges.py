"""Incremental upserts into silver tables.

A merge reads the stored table, combines it with the new rows and writes the
result once, as the table's next version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge, silver
from ..sources.catalog import Warehouse, scratch_warehouse
from ..sources.raw import load_sources
from . import sql_parts as q

PAYMENT_COLUMNS = ["order_id", "total_pago", "quantidade_parcelas", "formas_pagamento_utilizadas"]


def replace_table(warehouse: Warehouse, df: DataFrame, layer: str, table: str) -> DataFrame:
    """Overwrite ``layer.table`` with ``df`` even when ``df`` was computed from that table."""
    warehouse.write(df, layer, table, mode="overwrite")
    return warehouse.read(df.sparkSession, layer, table)


def upsert_payments(warehouse: Warehouse, payments: DataFrame, table: str = "payments_summary") -> DataFrame:
    """Merge the summary of new ``payments`` rows into the stored payment summary."""
    spark = payments.sparkSession
    updates = silver.summarize_payments(payments).select(*PAYMENT_COLUMNS)
    if not warehouse.exists(spark, "silver", table):
        warehouse.write(updates, "silver", table)
        return warehouse.read(spark, "silver", table)
    current = warehouse.read(spark, "silver", table)
    return replace_table(warehouse, merge.merge_payment_summaries(current, updates), "silver", table)


MERGE_PAYMENTS_INCREMENTAL_SQL = "WITH " + q.PAYMENT_SUMMARY_CTE + """
SELECT order_id, CAST(total_pago AS DECIMAL(20,2)) AS total_pago, quantidade_parcelas,
       formas_pagamento_utilizadas
FROM payment_summary"""


def merge_payments_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the payment summary from first payments, then merge in all later ones."""
    warehouse = scratch_warehouse(spark, "merge_payments")
    payments = load_sources(spark, source_dir).payments
    first = F.col("payment_sequential").eqNullSafe(F.lit(1))
    upsert_payments(warehouse, payments.filter(first))
    return upsert_payments(warehouse, payments.filter(~first))


def upsert_orders(warehouse: Warehouse, rows: DataFrame, table: str = "orders_current") -> DataFrame:
    """Merge order rows into the stored current-orders table; the most advanced copy wins."""
    spark = rows.sparkSession
    if not warehouse.exists(spark, "silver", table):
        warehouse.write(merge.most_advanced_orders(rows), "silver", table)
        return warehouse.read(spark, "silver", table)
    current = warehouse.read(spark, "silver", table)
    return replace_table(warehouse, merge.merge_order_rows(current, rows), "silver", table)


def arrival_batches(orders: DataFrame) -> Sequence[DataFrame]:
    """The extract cut into the yearly batches it would arrive in (UTC years; undated rows last).

    Each batch is a purchase-time range, which the Parquet scan can use to
    skip row groups.
    """
    ts = F.col("order_purchase_timestamp")
    bounds = [F.timestamp_seconds(F.lit(s)) for s in YEAR_STARTS]
    batches = [orders.filter(ts < bounds[0])]
    batches += [orders.filter((ts >= lo) & (ts < hi)) for lo, hi in zip(bounds, bounds[1:])]
    batches.append(orders.filter((ts >= bounds[-1]) | ts.isNull()))
    return batches


# Epoch seconds of 2021-01-01, 2022-01-01, 2023-01-01 and 2024-01-01 UTC.
YEAR_STARTS = [1609459200, 1640995200, 1672531200, 1704067200]


MERGE_ORDER_UPDATES_SQL = f"""
SELECT {q.ORDER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    (CAST(order_approved_at IS NOT NULL AS INT) + CAST(order_delivered_carrier_date IS NOT NULL AS INT)
     + CAST(order_delivered_customer_date IS NOT NULL AS INT)) DESC,
    greatest(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) DESC NULLS LAST,
    order_status ASC NULLS LAST, customer_id ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST,
    order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST,
    order_delivered_customer_date ASC NULLS LAST, order_estimated_delivery_date ASC NULLS LAST) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL) d
WHERE rn = 1"""


def merge_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep a current-orders table by upserting order rows batch by batch."""
    warehouse = scratch_warehouse(spark, "merge_orders")
    result = None
    for batch in arrival_batches(load_sources(spark, source_dir).orders):
        result = upsert_orders(warehouse, batch)
    return result
