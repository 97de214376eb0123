"""Silver tables: the wide order table and the per-order payment summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import STAMP, columns
from .cleaning import clean_orders

REVIEW_COLUMNS = ["review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp"]

# The 35 columns of the wide table, in order.
CONSOLIDATED_COLUMNS = (
    columns("orders")
    + ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
    + ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    + columns("products")[1:]
    + columns("sellers")[1:]
    + REVIEW_COLUMNS
    + [STAMP]
)


#: Orders are counted in this many groups by hash, to find hot ones without a shuffle of all order ids.
ORDER_GROUPS = 65_536
#: Most item rows of one group that are joined in one piece; larger tables allow ten times the mean of a group.
PIECE_ROWS = 100_000


def _order_group() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS))


def hot_order_groups(items: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``order_group`` and ``pieces`` (two or more) of the groups of orders with too many item rows for one piece.

    A hot group holds over ten times the mean, so there are at most
    ``ORDER_GROUPS`` / 10 of them at any size: small enough to broadcast.
    """
    counts = (items.where(F.col("order_id").isNotNull()).groupBy(_order_group().alias("order_group"))
              .agg(F.count(F.lit(1)).alias("n")))
    most = F.greatest(F.lit(piece_rows), F.sum("n").over(Window.partitionBy()) * 10 / ORDER_GROUPS)
    return (counts.withColumn("pieces", F.ceil(F.col("n") / most)).where(F.col("pieces") > 1)
            .select("order_group", "pieces"))


def in_pieces(rows: DataFrame, hot: DataFrame, repeat: bool) -> DataFrame:
    """``rows`` with a ``piece``: hot orders are dealt out over their pieces, or repeated for each if ``repeat``.

    Dealt rows should come from stored files, whose order is fixed, so that a
    task run again deals them out the same way.
    """
    pieces = F.coalesce("pieces", F.lit(1).cast("long"))
    piece = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)) if repeat else F.monotonically_increasing_id() % pieces
    return (rows.withColumn("order_group", _order_group()).join(F.broadcast(hot), "order_group", "left")
            .withColumn("piece", piece).drop("order_group", "pieces"))


def stamp(df: DataFrame, at=None) -> DataFrame:
    """Stamp every row with one processing time, replacing any earlier stamp."""
    value: Column = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(STAMP, value)


def consolidate_orders(orders: DataFrame, items: DataFrame, customers: DataFrame,
                       products: DataFrame, sellers: DataFrame, reviews: DataFrame,
                       at=None, payment_summary: DataFrame | None = None, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Clean orders joined to customers, items, reviews, products and sellers.

    All joins are inner equi-joins, so null keys never match and every
    matching combination is a row: an order with two reviews repeats each of
    its items twice, and unreviewed orders drop out.

    The join order is chosen for large data.  Item rows, which are narrow,
    take their product and seller attributes first (Spark broadcasts those
    tables when small; otherwise adaptive execution splits a hot seller or
    product key).  Customers join the clean orders while those are one row
    per order, so that shuffle moves narrow rows too.  Orders, enriched
    items and reviews (and, when given, the per-order ``payment_summary``,
    which keeps only paid orders and adds ``total_pago``) then meet on
    ``order_id`` under one hash partitioning, so the review text is shuffled
    once.  The items of a hot order are dealt out over several pieces, each of
    which meets the order and its reviews in a task of its own.
    """
    hot = hot_order_groups(items, piece_rows)
    enriched_items = (in_pieces(items.select(*columns("order_items")), hot, repeat=False)
                      .join(products.select(*columns("products")), "product_id")
                      .join(sellers.select(*columns("sellers")), "seller_id"))
    per_order = (clean_orders(orders.select(*columns("orders")))
                 .join(customers.select(*columns("customers")), "customer_id"))
    if payment_summary is not None:
        per_order = per_order.join(payment_summary.select("order_id", "total_pago"), "order_id")
    wide = (in_pieces(per_order, hot, repeat=True)
            .join(enriched_items, ["order_id", "piece"])
            .join(in_pieces(reviews.select("order_id", *REVIEW_COLUMNS), hot, repeat=True), ["order_id", "piece"]))
    out = CONSOLIDATED_COLUMNS if payment_summary is None else CONSOLIDATED_COLUMNS[:-1] + ["total_pago"]
    return (stamp(wide, at) if payment_summary is None else wide).select(*out)


def summarize_payments(payments: DataFrame, at=None) -> DataFrame:
    """Per ``order_id`` (null is its own row): total paid, summed instalments, payment types.

    ``quantidade_parcelas`` is the sum, not the maximum, of the instalments.
    The set of types is sorted so equal sets compare equal.
    """
    summary = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_pago"),
        F.sum("payment_installments").cast("bigint").alias("quantidade_parcelas"),
        F.sort_array(F.collect_set("payment_type")).alias("formas_pagamento_utilizadas"),
    )
    return stamp(summary, at)


def paid_rows(wide: DataFrame, payment_summary: DataFrame) -> DataFrame:
    """Wide rows of paid orders with their order's ``total_pago``.

    The summary has one row per order, so the join never multiplies rows;
    orders without payments drop out.
    """
    return wide.drop(STAMP).join(payment_summary.select("order_id", "total_pago"), "order_id")
