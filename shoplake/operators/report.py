"""Headline figures, top-k rankings, previews and column listings.

Rankings are ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k merged at the end (``TakeOrderedAndProject``), never a global sort.
Every ranking has a total order: ties go to the smaller label, nulls last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import null_safe_count_distinct


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based ``rank``.

    The window runs over at most ``k`` rows, after the limit.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def total_customers(customer_summary: DataFrame) -> DataFrame:
    """Distinct customer ids (a null id counts once); ids, not people."""
    return customer_summary.agg(null_safe_count_distinct("customer_id").alias("total_customers"))


def total_revenue(customer_summary: DataFrame) -> DataFrame:
    """Exact sum of ``total_revenue`` over the customer summary; null when empty."""
    return customer_summary.agg(F.sum("total_revenue").cast("decimal(31,2)").alias("total_revenue"))


def top_categories(product_summary: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories with the highest summed revenue (null category eligible)."""
    rolled = (product_summary.groupBy("product_category_name")
              .agg(F.sum("total_revenue").cast("decimal(31,2)").alias("revenue")))
    order = [F.col("revenue").desc_nulls_last(), F.col("product_category_name").asc_nulls_last()]
    return _ranked(rolled, order, k).select("rank", "product_category_name", "revenue")


def top_states(customer_summary: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` customer states with the largest summed ``total_orders``."""
    rolled = (customer_summary.groupBy("customer_state")
              .agg(F.sum("total_orders").cast("bigint").alias("orders")))
    order = [F.col("orders").desc_nulls_last(), F.col("customer_state").asc_nulls_last()]
    return rolled.orderBy(*order).limit(k).select("customer_state", "orders")


def top_sellers(seller_summary: DataFrame, min_orders: int = 10, k: int = 1) -> DataFrame:
    """Sellers with at least ``min_orders`` orders ranked by revenue per order.

    ``media_pedido`` is ``total_revenue / total_orders``: revenue per order,
    not a rating.
    """
    qualified = (seller_summary.filter(F.col("total_orders") >= F.lit(min_orders))
                 .withColumn("media_pedido", F.try_divide(F.col("total_revenue"), F.col("total_orders"))))
    order = [F.col("media_pedido").desc_nulls_last(), F.col("seller_id").asc_nulls_last()]
    return (qualified.orderBy(*order).limit(k)
            .select("seller_id", "total_revenue", "total_orders",
                    F.col("media_pedido").cast("decimal(38,10)").alias("media_pedido"),
                    "avg_review_score"))


def _report_value(c: str):
    return F.bround(F.col(c).cast("decimal(38,10)"), 2).cast("decimal(38,2)")


def executive_summary(customer_summary: DataFrame, product_summary: DataFrame,
                      seller_summary: DataFrame, min_orders: int = 10) -> DataFrame:
    """All headline figures as one table of (metric, rank, label, value), values rounded half to even."""
    parts = [
        total_customers(customer_summary).select(
            F.lit("total_customers").alias("metric"), F.lit(1).alias("rank"),
            F.lit(None).cast("string").alias("label"), _report_value("total_customers").alias("value")),
        total_revenue(customer_summary).select(
            F.lit("total_revenue").alias("metric"), F.lit(1).alias("rank"),
            F.lit(None).cast("string").alias("label"), _report_value("total_revenue").alias("value")),
        top_categories(product_summary, 3).select(
            F.lit("top_category").alias("metric"), "rank",
            F.col("product_category_name").alias("label"), _report_value("revenue").alias("value")),
        top_states(customer_summary, 1).select(
            F.lit("top_state").alias("metric"), F.lit(1).alias("rank"),
            F.col("customer_state").alias("label"), _report_value("orders").alias("value")),
        top_sellers(seller_summary, min_orders, 1).select(
            F.lit("top_seller").alias("metric"), F.lit(1).alias("rank"),
            F.col("seller_id").alias("label"), _report_value("media_pedido").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("rank", F.col("rank").cast("int"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order: ``order_by`` then every other column, nulls last."""
    order_cols = list(order_by or []) + [c for c in df.columns if c not in (order_by or [])]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_cols]).limit(n)


def describe_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, position, column_name, data_type) for every column of every table."""
    rows = [(name, i + 1, field.name, field.dataType.simpleString().lower())
            for name, df in tables.items() for i, field in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)
