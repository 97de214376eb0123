"""Orders that never reach the gold summaries, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import line_revenue
from ..sources.schemas import columns
from .cleaning import ORDER_KEYS, SALE_STATUSES, dedupe, drop_null_keys


def _known(table: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct non-null keys of a table, flagged."""
    return table.select(key).dropna().distinct().withColumn(flag, F.lit(True))


def _lacks(flag: str) -> Column:
    return ~F.coalesce(F.col(flag), F.lit(False))


def orders_missing_from_gold(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                             sellers: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order id without a gold row: the first step that drops it and the item revenue lost.

    The copy of an order that decides its status and customer is the one that
    the silver layer keeps.  Each table is reduced to one row per order before
    the last joins, which therefore need no further shuffle.
    """
    kept = dedupe(drop_null_keys(orders.select(*columns("orders")), ORDER_KEYS), ["order_id"])
    buying = kept.join(customers, "customer_id", "left_semi")
    with_product = items.join(products, "product_id", "left_semi")
    revenue = (items.dropna(subset=["order_id"]).groupBy("order_id")
               .agg(F.sum(line_revenue()).cast("decimal(21,2)").alias("lost_revenue")).withColumn("items", F.lit(True)))
    steps = (_known(orders, "order_id", "ordered").join(revenue, "order_id", "full")
             .join(kept.select("order_id", "order_status", F.lit(True).alias("kept")), "order_id", "left")
             .join(_known(buying, "order_id", "customer"), "order_id", "left")
             .join(_known(with_product, "order_id", "product"), "order_id", "left")
             .join(_known(with_product.join(sellers, "seller_id", "left_semi"), "order_id", "sold"), "order_id", "left")
             .join(_known(reviews, "order_id", "reviewed"), "order_id", "left")
             .join(_known(payments, "order_id", "paid"), "order_id", "left"))
    reason = (F.when(_lacks("ordered"), "no_order").when(_lacks("kept"), "no_customer_id")
              .when(~F.coalesce(F.col("order_status").isin(*SALE_STATUSES), F.lit(False)), "status")
              .when(_lacks("items"), "no_items").when(_lacks("customer"), "unknown_customer")
              .when(_lacks("product"), "unknown_product").when(_lacks("sold"), "unknown_seller")
              .when(_lacks("reviewed"), "no_review").when(_lacks("paid"), "no_payment"))
    return steps.select("order_id", reason.alias("reason"), "lost_revenue").where("reason is not null")
