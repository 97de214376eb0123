"""Gold summaries over the paid rows of the wide order table.

These keep the established meaning of each figure, including the ones whose
names promise more than they measure:

* customer ``total_orders`` counts item-by-review rows, not distinct orders,
  and ``avg_order_value`` is a mean per such row;
* seller ``total_revenue`` adds the whole order's payment once per row, for
  every seller in the order, so it does not reconcile with item revenue
  (``seller_sales`` gives item revenue per seller);
* unpaid orders are in silver but in no gold table.

The summaries add up totals: rows that stand for item-by-review rows of an order
and carry their counts and sums.  ``order_totals`` gets them from the sources by
summing items, reviews and payments per order before these meet, so no join
multiplies rows and an order with a large share of the items is small there.
``row_totals`` takes them from joined rows that are stored anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import line_revenue, mean_half_up, round_quotient
from ..session import materialize
from ..sources.schemas import columns
from .cleaning import clean_orders

CUSTOMER_KEYS = ["customer_id", "customer_city", "customer_state"]
PRODUCT_KEYS = ["product_category_name"]
SELLER_KEYS = ["seller_id", "seller_city", "seller_state"]

# What the three summaries read of the wide rows; select them before storing the rows.
SUMMARY_COLUMNS = ["order_id", "order_item_id", *CUSTOMER_KEYS, *PRODUCT_KEYS, *SELLER_KEYS, "price",
                   "freight_value", "review_score", "total_pago"]


def row_totals(paid: DataFrame, keys: Sequence[str], *wanted: str) -> DataFrame:
    """The ``wanted`` totals of single paid rows, each one item line with one review."""
    line = line_revenue()
    totals = {"lines": F.lit(1), "numbered_lines": F.col("order_item_id").isNotNull(),
              "priced_lines": line.isNotNull(), "revenue": line,
              "freight_lines": F.col("freight_value").isNotNull(), "freight": F.col("freight_value"),
              "scores": F.col("review_score").isNotNull(), "score_sum": F.col("review_score"),
              "paid_sum": F.col("total_pago")}
    sums = ("revenue", "freight", "paid_sum")
    return paid.select("order_id", *keys, *[(totals[name] if name in sums else totals[name].cast("bigint")).alias(name)
                                            for name in wanted])


def paid_orders(orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Clean orders with reviews and payments: one row each, with review totals and ``total_pago``.

    All three sides are reduced by ``order_id``, so joining them needs no further shuffle.
    """
    scores = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.count("review_score").alias("scored"),
                                             F.sum("review_score").alias("score"))
    payments = payments.groupBy("order_id").agg(F.sum("payment_value").alias("total_pago"))
    return (clean_orders(orders.select(*columns("orders"))).select("order_id", "customer_id")
            .join(scores, "order_id").join(payments, "order_id"))


def order_totals(orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame,
                 keys: Sequence[str]) -> DataFrame:
    """Totals per order and ``keys``, from the rows of ``paid_orders`` and the sources.

    A repeated customer, product or seller row repeats what it joins, as in the wide table.
    """
    lines = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
             .join(products.select("product_id", *PRODUCT_KEYS), "product_id")
             .join(sellers.select(*SELLER_KEYS), "seller_id"))
    line = line_revenue()
    per_order = lines.groupBy("order_id", *[k for k in keys if k in lines.columns]).agg(
        F.count(F.lit(1)).alias("n"), F.count("order_item_id").alias("numbered"), F.count(line).alias("priced"),
        F.sum(line).alias("line_sum"), F.count("freight_value").alias("freighted"),
        F.sum("freight_value").alias("freight_sum"))
    buyers = customers.select("customer_id", *[k for k in CUSTOMER_KEYS[1:] if k in keys])
    each = F.col("reviews")
    return (orders.join(per_order, "order_id").join(buyers, "customer_id").select(
        "order_id", *keys, (each * F.col("n")).alias("lines"), (each * F.col("numbered")).alias("numbered_lines"),
        (each * F.col("priced")).alias("priced_lines"), (each * F.col("line_sum")).alias("revenue"),
        (each * F.col("freighted")).alias("freight_lines"), (each * F.col("freight_sum")).alias("freight"),
        (F.col("n") * F.col("scored")).alias("scores"), (F.col("n") * F.col("score")).alias("score_sum"),
        (each * F.col("n") * F.col("total_pago")).alias("paid_sum")))


def _money_mean(total: str, count: str) -> Column:
    return round_quotient(F.sum(total).cast("decimal(21,2)"), F.sum(count))


def summarize_customers(totals: DataFrame) -> DataFrame:
    """Per (customer_id, city, state): row count, revenue, mean line revenue and mean score."""
    return (totals.groupBy(*CUSTOMER_KEYS)
            .agg(F.sum("lines").alias("total_orders"),
                 F.sum("revenue").cast("decimal(21,2)").alias("total_revenue"),
                 _money_mean("revenue", "priced_lines").cast("decimal(12,2)").alias("avg_order_value"),
                 round_quotient(F.sum("score_sum"), F.sum("scores")).try_cast("decimal(3,2)").alias("avg_review_score")))


def summarize_products(totals: DataFrame) -> DataFrame:
    """Per category (null included): units, revenue, distinct orders, mean freight."""
    return (totals.groupBy(*PRODUCT_KEYS)
            .agg(F.sum("numbered_lines").alias("total_units_sold"),
                 F.sum("revenue").cast("decimal(21,2)").alias("total_revenue"),
                 F.count_distinct("order_id").alias("total_orders"),
                 _money_mean("freight", "freight_lines").cast("decimal(11,2)").alias("avg_freight_value")))


def summarize_sellers(totals: DataFrame) -> DataFrame:
    """Per (seller_id, city, state): distinct orders, summed order payments, mean score."""
    return (totals.groupBy(*SELLER_KEYS)
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("paid_sum").cast("decimal(30,2)").alias("total_revenue"),
                 round_quotient(F.sum("score_sum"), F.sum("scores")).cast("double").alias("avg_review_score")))


def customer_summary(paid: DataFrame) -> DataFrame:
    """The customer summary of paid wide rows."""
    return summarize_customers(row_totals(paid, CUSTOMER_KEYS, "lines", "revenue", "priced_lines", "scores", "score_sum"))


def product_summary(paid: DataFrame) -> DataFrame:
    """The product summary of paid wide rows."""
    return summarize_products(row_totals(paid, PRODUCT_KEYS, "numbered_lines", "revenue", "freight_lines", "freight"))


def seller_summary(paid: DataFrame) -> DataFrame:
    """The seller summary of paid wide rows."""
    return summarize_sellers(row_totals(paid, SELLER_KEYS, "paid_sum", "scores", "score_sum"))


def seller_sales(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller sales from clean orders and items, without the review join.

    A repeated seller row repeats that seller's lines, as an inner join does.
    """
    # Stored, so that Spark can split an order with a large share of the items in the join.
    rows = (materialize(clean_orders(orders).select("order_id"))
            .join(items.select("order_id", "order_item_id", "seller_id", "price", "freight_value"),
                  "order_id")
            .join(sellers.select("seller_id"), "seller_id"))
    return (rows.groupBy("seller_id")
            .agg(F.count("order_item_id").alias("units_sold"),
                 F.sum(line_revenue()).cast("decimal(21,2)").alias("revenue"),
                 F.count_distinct("order_id").alias("total_orders"),
                 mean_half_up("freight_value").cast("decimal(11,2)").alias("avg_freight_value")))


def state_distribution(customer_summary_df: DataFrame) -> DataFrame:
    """Customers, orders and revenue per customer state of the customer summary."""
    return (customer_summary_df.groupBy("customer_state")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.sum("total_orders").cast("bigint").alias("orders"),
                 F.sum("total_revenue").cast("decimal(31,2)").alias("revenue")))
