"""Cleaning jobs over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning
from ..sources.raw import load_sources
from . import sql_parts as q

DROP_NULL_ORDER_KEYS_SQL = f"""
SELECT {q.ORDER_COLS} FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"""

DEDUPE_ORDERS_SQL = f"""
SELECT {q.ORDER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    customer_id NULLS FIRST, order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST,
    order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
    order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST) AS rn
  FROM shop_orders) d
WHERE rn = 1"""

KEEP_SALE_STATUSES_SQL = f"""
SELECT {q.ORDER_COLS} FROM shop_orders WHERE order_status IN ('delivered', 'shipped')"""

CLEAN_ORDERS_SQL = "WITH " + q.CLEAN_ORDERS_CTE + "\nSELECT * FROM clean_orders"

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS FIRST,
    customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS rn
  FROM shop_customers WHERE customer_id IS NOT NULL) d
WHERE rn = 1"""

FIRST_ITEM_PER_ORDER_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS LAST,
    product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST, price NULLS LAST,
    freight_value NULLS LAST) AS rn
  FROM shop_order_items WHERE order_id IS NOT NULL) d
WHERE rn = 1"""

FIRST_PAYMENT_PER_ORDER_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential NULLS LAST,
    payment_type NULLS LAST, payment_installments NULLS LAST, payment_value NULLS LAST) AS rn
  FROM shop_payments WHERE order_id IS NOT NULL) d
WHERE rn = 1"""


def drop_null_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders without a null order_id or customer_id."""
    return cleaning.drop_null_keys(load_sources(spark, source_dir).orders, cleaning.ORDER_KEYS)


def dedupe_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw order row per order_id (null included)."""
    return cleaning.dedupe(load_sources(spark, source_dir).orders, ["order_id"])


def keep_sale_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose status is exactly 'delivered' or 'shipped'."""
    return cleaning.keep_statuses(load_sources(spark, source_dir).orders)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null keys dropped, one row per order, then sale statuses."""
    return cleaning.clean_orders(load_sources(spark, source_dir).orders)


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer row per non-null customer_id."""
    return cleaning.clean_customers(load_sources(spark, source_dir).customers)


def first_item_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item line with the smallest item number of each order."""
    items = load_sources(spark, source_dir).order_items
    return cleaning.first_per_key(items, ["order_id"], ["order_item_id"])


def first_payment_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment with the smallest sequence number of each order."""
    payments = load_sources(spark, source_dir).payments
    return cleaning.first_per_key(payments, ["order_id"], ["payment_sequential"])
