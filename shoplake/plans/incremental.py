"""Keep the wide silver table current by rebuilding only the orders that a new load touches.

Plain Parquet tables have no row-level update, so the rows of other orders are
copied as they are into the table's next version; the joins run over touched
orders alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import silver
from ..session import materialize
from ..sources.catalog import Warehouse, scratch_warehouse
from ..sources.raw import Sources, load_sources
from .bronze import ingest_frame
from .refresh import bronze_sources, load_id, write_silver_wide

WIDE_SOURCES = ("orders", "order_items", "customers", "products", "sellers", "reviews")
#: First day (UTC) of the second of two loads that an extract is cut into, in epoch seconds: 2023-10-01.
SECOND_LOAD = 1_696_118_400


def touched_orders(every: Sources, new: Sources) -> DataFrame:
    """Ids of the orders whose wide rows may change with ``new``, which is part of ``every``.

    These are orders with a new order, item or review row, and orders of a
    customer, product or seller whose own row is new.
    """
    found = [new.orders, new.order_items, new.reviews,
             every.orders.join(new.customers, "customer_id", "left_semi"),
             every.order_items.join(new.products, "product_id", "left_semi"),
             every.order_items.join(new.sellers, "seller_id", "left_semi")]
    return reduce(DataFrame.union, [rows.select("order_id") for rows in found]).dropna().distinct()


def update_wide_table(spark: SparkSession, warehouse: Warehouse, every: Sources, new: Sources, run_id: str) -> None:
    """Rebuild the wide rows of the orders that ``new`` touches, a part of ``every``; repeating it changes no value."""
    touched = materialize(touched_orders(every, new))
    orders, items, reviews = (rows.join(touched, "order_id", "left_semi")
                              for rows in (every.orders, every.order_items, every.reviews))
    rebuilt = silver.consolidate_orders(orders, items, every.customers, every.products, every.sellers, reviews)
    others = warehouse.read(spark, "silver", "orders_consolidated").join(touched, "order_id", "left_anti")
    warehouse.write(others.select(*rebuilt.columns).unionByName(rebuilt), "silver", "orders_consolidated", load_id=run_id)


def in_second_load() -> dict[str, Column]:
    """Which rows of each source arrive with the second load: late dates, and dimension ids that start with 'f'."""
    start = F.timestamp_seconds(F.lit(SECOND_LOAD))
    return {"orders": F.col("order_purchase_timestamp") >= start, "order_items": F.col("shipping_limit_date") >= start,
            "reviews": F.col("review_creation_date") >= F.lit("2023-10-01").cast("date"),
            **{f"{name}s": F.col(f"{name}_id").startswith("f") for name in ("customer", "product", "seller")}}


def incremental_orders_consolidated(spark: SparkSession, source_dir: str,
                                    warehouse: Warehouse | None = None) -> DataFrame:
    """Build the wide table from a first load, then update it with a second one; returns the table."""
    src, warehouse = load_sources(spark, source_dir), warehouse or scratch_warehouse(spark, "incremental")
    late = {name: F.coalesce(condition, F.lit(False)) for name, condition in in_second_load().items()}
    for run_id, part in (("first", lambda name: ~late[name]), ("second", lambda name: late[name])):
        for name in WIDE_SOURCES:
            ingest_frame(getattr(src, name).where(part(name)), name, warehouse, load_id(run_id, name), count_rows=False)
        if run_id == "first":
            write_silver_wide(bronze_sources(spark, warehouse), warehouse, run_id)
        else:
            update_wide_table(spark, warehouse, bronze_sources(spark, warehouse), bronze_sources(spark, warehouse, run_id), run_id)
    return warehouse.read(spark, "silver", "orders_consolidated")
