"""Alerts for orders whose payment is not approved in time, raised while order rows stream in.

Spark's state keeps for every order its earliest purchase and approval.  After each
batch the orders not paid in time replace their former rows in a small watch list,
and those whose time is up by the latest purchase seen become the alerts that stand.
Everything written is derived from totals, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.catalog import Warehouse
from ..sources.schemas import ORDERS
from .jobs import StreamSetup, _run, default_setup, read_landing

#: Hours between a purchase and the time by which its payment must be approved.
HOURS_TO_PAY = 48
ALERT = ["order_id", "purchased_at", "due_at"]


def stored_or(spark: SparkSession, warehouse: Warehouse, table: str, empty: DataFrame) -> DataFrame:
    """A silver table, or ``empty`` before it is first written."""
    return warehouse.read(spark, "silver", table) if warehouse.exists(spark, "silver", table) else empty


def write_alerts(totals: DataFrame, warehouse: Warehouse) -> None:
    """Bring the watch list, the latest purchase and the alerts up to date with the new totals of some orders."""
    spark, totals = totals.sparkSession, materialize(totals)
    orders = totals.where("order_id is not null and purchased_at is not null").withColumn(
        "due_at", F.col("purchased_at") + F.make_dt_interval(hours=F.lit(HOURS_TO_PAY)))
    late = orders.where(F.col("approved_at").isNull() | (F.col("approved_at") > F.col("due_at"))).select(*ALERT)
    watched = stored_or(spark, warehouse, "unpaid_orders", late.limit(0)).join(totals, "order_id", "left_anti").unionByName(late)
    warehouse.write(watched, "silver", "unpaid_orders")
    seen = totals.select("latest")
    warehouse.write(stored_or(spark, warehouse, "latest_purchase", seen.limit(0)).unionByName(seen).agg(F.max("latest").alias("latest")),
                    "silver", "latest_purchase")
    now = warehouse.read(spark, "silver", "latest_purchase").select("latest").scalar()
    warehouse.write(warehouse.read(spark, "silver", "unpaid_orders").where(F.col("due_at") < now), "gold", "unpaid_order_alerts")


def run_unpaid_alerts(spark: SparkSession, setup: StreamSetup) -> None:
    """Keep ``gold.unpaid_order_alerts``: the orders not paid in time, as far as the stream has shown."""
    totals = read_landing(spark, setup, "orders", ORDERS).groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at"), F.min("order_approved_at").alias("approved_at"),
        F.max("order_purchase_timestamp").alias("latest"))
    _run(totals.writeStream.outputMode("update").foreachBatch(lambda batch, _: write_alerts(batch, setup.warehouse))
         .option("checkpointLocation", setup.checkpoint), setup)


def unpaid_order_alerts(spark: SparkSession, landing_dir: str, setup: StreamSetup | None = None) -> DataFrame:
    """The alerts that stand after the whole stream of order rows."""
    setup = setup or default_setup(spark, landing_dir, "unpaid_orders")
    run_unpaid_alerts(spark, setup)
    return setup.warehouse.read(spark, "gold", "unpaid_order_alerts").select(*ALERT)


UNPAID_ORDER_ALERTS_SQL = """
SELECT order_id, min(order_purchase_timestamp) AS purchased_at, min(order_purchase_timestamp) + INTERVAL 48 HOURS AS due_at
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
HAVING min(order_purchase_timestamp) + INTERVAL 48 HOURS < (SELECT max(order_purchase_timestamp) FROM shop_orders)
   AND coalesce(min(order_approved_at) > min(order_purchase_timestamp) + INTERVAL 48 HOURS, true)"""
