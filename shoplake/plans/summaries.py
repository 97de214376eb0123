"""Silver and gold jobs: the wide order table, payment summary and gold summaries.

Each ``build_*`` job computes its table from the raw extracts, overwrites it
in the warehouse (a fresh one under the shared folder when none is given) and
returns the table as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import gold, silver
from ..sources.catalog import Warehouse, scratch_warehouse
from ..sources.raw import Sources, load_sources
from . import sql_parts as q


def publish(df: DataFrame, warehouse: Warehouse | None, layer: str, table: str) -> DataFrame:
    """Overwrite ``layer.table`` with ``df`` and return the table as written."""
    spark = df.sparkSession
    warehouse = warehouse or scratch_warehouse(spark, table)
    warehouse.write(df, layer, table, mode="overwrite")
    return warehouse.read(spark, layer, table)


def wide_rows(src: Sources, at=None) -> DataFrame:
    """The wide silver rows of the given sources, stamped with ``at`` or the current time."""
    return silver.consolidate_orders(src.orders, src.order_items, src.customers, src.products,
                                     src.sellers, src.reviews, at=at)


def paid_wide_rows(src: Sources) -> DataFrame:
    """Wide rows of paid orders with ``total_pago``, the payment join done per order."""
    return silver.consolidate_orders(src.orders, src.order_items, src.customers, src.products,
                                     src.sellers, src.reviews,
                                     payment_summary=silver.summarize_payments(src.payments))


# --- silver ---------------------------------------------------------------

# Expected rows of the two silver tables, without their load stamp.
ORDERS_CONSOLIDATED_SQL = "WITH " + q.WIDE_CTE + "\nSELECT * FROM wide"
PAYMENTS_SUMMARY_SQL = "WITH " + q.PAYMENT_SUMMARY_CTE + """
SELECT order_id, CAST(total_pago AS DECIMAL(20,2)) AS total_pago, quantidade_parcelas,
       formas_pagamento_utilizadas
FROM payment_summary"""

def build_orders_consolidated(spark: SparkSession, source_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Wide silver table: clean orders x items x reviews with customer, product and seller."""
    return publish(wide_rows(load_sources(spark, source_dir)), warehouse, "silver", "orders_consolidated")


def build_payments_summary(spark: SparkSession, source_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Silver payment summary: one row per order with total paid, instalments and types."""
    payments = load_sources(spark, source_dir).payments
    return publish(silver.summarize_payments(payments), warehouse, "silver", "payments_summary")


PAID_ORDER_ROWS_SQL = "WITH " + q.PAID_CTE + """
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, review_score,
       CAST(total_pago AS DECIMAL(20,2)) AS total_pago
FROM paid"""


def paid_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide rows of paid orders, each once, with the order's total payment."""
    return paid_wide_rows(load_sources(spark, source_dir)).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "review_score", "total_pago")


# --- gold -----------------------------------------------------------------

CUSTOMER_SUMMARY_SQL = "WITH " + q.CUSTOMER_SUMMARY_CTE + "\nSELECT * FROM customer_summary"
PRODUCT_SUMMARY_SQL = "WITH " + q.PRODUCT_SUMMARY_CTE + "\nSELECT * FROM product_summary"
SELLER_SUMMARY_SQL = "WITH " + q.SELLER_SUMMARY_CTE + "\nSELECT * FROM seller_summary"


def paid_orders(src: Sources) -> DataFrame:
    """One row per order that reaches gold, but for its items and customer."""
    return gold.paid_orders(src.orders, src.reviews, src.payments)


def totals(src: Sources, keys: Sequence[str], orders: DataFrame | None = None) -> DataFrame:
    """What a gold summary by ``keys`` adds up; ``orders`` are the rows of ``paid_orders`` if they are stored."""
    return gold.order_totals(paid_orders(src) if orders is None else orders, src.order_items, src.products,
                             src.sellers, src.customers, keys)


def customer_summary_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold customer summary computed from the extracts, without writing it."""
    return gold.summarize_customers(totals(load_sources(spark, source_dir), gold.CUSTOMER_KEYS))


def product_summary_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold product summary computed from the extracts, without writing it."""
    return gold.summarize_products(totals(load_sources(spark, source_dir), gold.PRODUCT_KEYS))


def seller_summary_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold seller summary computed from the extracts, without writing it."""
    return gold.summarize_sellers(totals(load_sources(spark, source_dir), gold.SELLER_KEYS))


def build_customer_summary(spark: SparkSession, source_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Gold per customer id, city and state (row counts, revenue, mean line, mean score)."""
    return publish(customer_summary_of(spark, source_dir), warehouse, "gold", "customer_summary")


def build_product_summary(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Gold per product category: units, revenue, distinct orders, mean freight."""
    return publish(product_summary_of(spark, source_dir), warehouse, "gold", "product_summary")


def build_seller_summary(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Gold per seller id, city and state: distinct orders, paid revenue, mean score."""
    return publish(seller_summary_of(spark, source_dir), warehouse, "gold", "seller_summary")


SELLER_SALES_SQL = "WITH " + q.CLEAN_ORDERS_CTE + f"""
SELECT i.seller_id, count(i.order_item_id) AS units_sold,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS revenue,
       count(DISTINCT o.order_id) AS total_orders,
       {q.half_up_money_mean('i.freight_value', 'DECIMAL(11,2)')} AS avg_freight_value
FROM clean_orders o
JOIN shop_order_items i ON i.order_id = o.order_id
JOIN shop_sellers s ON s.seller_id = i.seller_id
GROUP BY i.seller_id"""


def seller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller units, item revenue, orders and mean freight, without the review join."""
    src = load_sources(spark, source_dir)
    return gold.seller_sales(src.orders, src.order_items, src.sellers)


STATE_DISTRIBUTION_SQL = "WITH " + q.CUSTOMER_SUMMARY_CTE + """
SELECT customer_state, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_orders) AS BIGINT) AS orders, CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue
FROM customer_summary GROUP BY customer_state"""


def state_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and revenue per customer state of the customer summary."""
    return gold.state_distribution(customer_summary_of(spark, source_dir))
