"""Headline figures and table previews for outside consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import gold, report
from ..session import materialize
from ..sources.raw import extract_path, load_sources
from ..sources.schemas import SOURCE_SCHEMAS, raw_table_name
from . import sql_parts as q
from .summaries import customer_summary_of, paid_orders, product_summary_of, seller_summary_of, totals

TOTAL_CUSTOMERS_SQL = "WITH " + q.CUSTOMER_SUMMARY_CTE + """
SELECT CAST(count(DISTINCT customer_id) + coalesce(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
       AS total_customers
FROM customer_summary"""

TOTAL_REVENUE_SQL = "WITH " + q.CUSTOMER_SUMMARY_CTE + """
SELECT CAST(sum(total_revenue) AS DECIMAL(31,2)) AS total_revenue FROM customer_summary"""

TOP_CATEGORIES_BY_REVENUE_SQL = "WITH " + q.PRODUCT_SUMMARY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category_name ASC NULLS LAST) AS INT)
       AS rank, product_category_name, revenue
FROM (SELECT product_category_name, CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue
      FROM product_summary GROUP BY product_category_name) t
ORDER BY revenue DESC NULLS LAST, product_category_name ASC NULLS LAST LIMIT 3"""

TOP_STATE_BY_ORDERS_SQL = "WITH " + q.CUSTOMER_SUMMARY_CTE + """
SELECT customer_state, CAST(sum(total_orders) AS BIGINT) AS orders
FROM customer_summary GROUP BY customer_state
ORDER BY orders DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 1"""

TOP_SELLER_BY_ORDER_VALUE_SQL = "WITH " + q.SELLER_SUMMARY_CTE + """
SELECT seller_id, total_revenue, total_orders,
       CAST(total_revenue AS DECIMAL(38,10)) / total_orders AS media_pedido, avg_review_score
FROM seller_summary WHERE total_orders >= 10
ORDER BY CAST(total_revenue AS DECIMAL(38,10)) / total_orders DESC NULLS LAST, seller_id ASC NULLS LAST
LIMIT 1"""


EXECUTIVE_SUMMARY_SQL = "WITH " + q.GOLD_CTE + f""",
top_category AS (
  SELECT product_category_name AS label, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS value
  FROM product_summary GROUP BY product_category_name
  ORDER BY value DESC NULLS LAST, label ASC NULLS LAST LIMIT 3),
top_state AS (
  SELECT customer_state AS label, CAST(sum(total_orders) AS DECIMAL(38,2)) AS value
  FROM customer_summary GROUP BY customer_state ORDER BY value DESC NULLS LAST, label ASC NULLS LAST LIMIT 1),
top_seller AS (
  SELECT seller_id AS label, CAST(total_revenue * 100 AS HUGEINT) AS cents, total_orders
  FROM seller_summary WHERE total_orders >= 10
  ORDER BY CAST(total_revenue AS DOUBLE) / total_orders DESC NULLS LAST, seller_id ASC NULLS LAST LIMIT 1)
SELECT 'total_customers' AS metric, 1 AS rank, CAST(NULL AS VARCHAR) AS label,
       CAST(count(DISTINCT customer_id) + coalesce(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0) AS DECIMAL(38,2)) AS value
FROM customer_summary
UNION ALL
SELECT 'total_revenue', 1, NULL, CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM customer_summary
UNION ALL
SELECT 'top_category', CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, label ASC NULLS LAST) AS INT), label, value
FROM top_category
UNION ALL
SELECT 'top_state', 1, label, value FROM top_state
UNION ALL
SELECT 'top_seller', 1, label, CAST({q.half_even_cents('cents', 'total_orders')} * 0.01 AS DECIMAL(38,2))
FROM top_seller"""


def _gold(spark: SparkSession, source_dir: str):
    """The three gold summaries from one stored copy of the paid orders.

    The customer summary feeds three figures, so it is stored too; the
    other two feed one figure each.
    """
    src = load_sources(spark, source_dir)
    orders = materialize(paid_orders(src))
    return (materialize(gold.summarize_customers(totals(src, gold.CUSTOMER_KEYS, orders))),
            gold.summarize_products(totals(src, gold.PRODUCT_KEYS, orders)),
            gold.summarize_sellers(totals(src, gold.SELLER_KEYS, orders)))


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer ids of the customer summary (ids, not people)."""
    return report.total_customers(customer_summary_of(spark, source_dir))


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of total_revenue over the customer summary."""
    return report.total_revenue(customer_summary_of(spark, source_dir))


def top_categories_by_revenue(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` product categories with the highest revenue."""
    return report.top_categories(product_summary_of(spark, source_dir), k)


def top_state_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer state with the largest summed order count."""
    return report.top_states(customer_summary_of(spark, source_dir), 1)


def top_seller_by_order_value(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """The seller with the highest revenue per order among those with ``min_orders`` orders."""
    return report.top_sellers(seller_summary_of(spark, source_dir), min_orders, 1)


def executive_summary(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """All headline figures as one (metric, rank, label, value) table."""
    customers, products, sellers = _gold(spark, source_dir)
    return report.executive_summary(customers, products, sellers, min_orders)


TABLE_PREVIEW_SQL = f"""
SELECT {q.ORDER_COLS} FROM shop_orders
ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
  order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
  order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
  order_estimated_delivery_date ASC NULLS LAST
LIMIT 10"""


def table_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw orders ordered by every column, nulls last."""
    return report.preview(load_sources(spark, source_dir).orders, n, ["order_id"])


def describe_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and Spark SQL types that every raw source table really has, as its files state them."""
    return report.describe_columns(spark, {
        raw_table_name(s): spark.read.parquet(extract_path(source_dir, s)) for s in SOURCE_SCHEMAS})
