"""Moments of one key seen in order: what came before, and running sums.

A window over all moments of a key would put those of a hot key into one task.  So
each day of a key is a window of its own, and what is carried over from earlier
days comes from a table of one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from ..session import materialize

DAY = 86_400_000_000


def with_previous(moments: DataFrame, key: str, at: str) -> DataFrame:
    """``moments`` (one row per key and time) with ``previous``, the row of the latest earlier moment of the key; null for the first."""
    dated, row = moments.withColumn("_day", utc_date(at)), F.struct(at, *[c for c in moments.columns if c not in (key, at)])
    days = (dated.groupBy(key, "_day").agg(F.max(row).alias("_last"))
            .withColumn("_carried", F.lag("_last").over(Window.partitionBy(key).orderBy("_day"))).drop("_last"))
    own = F.lag(row).over(Window.partitionBy(key, "_day").orderBy(at))
    return (dated.withColumn("_own", own).join(days, [key, "_day"])
            .withColumn("previous", F.coalesce("_own", "_carried")).select(*moments.columns, "previous"))


def with_running_sum(changes: DataFrame, key: str, at: str, change: str) -> DataFrame:
    """``changes`` (one row per key and time) with ``level``: the sum of ``change`` up to and including each moment of the key."""
    dated = changes.withColumn("_day", utc_date(at))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy(key, "_day").agg(F.sum(change).alias("_sum"))
            .withColumn("_carried", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    own = F.sum(change).over(Window.partitionBy(key, "_day").orderBy(at))
    return (dated.withColumn("_own", own).join(days, [key, "_day"])
            .withColumn("level", F.col("_own") + F.col("_carried")).select(*changes.columns, "level"))


def price_changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each priced item row with the last earlier price of its product, the highest if that moment has several.

    An order's purchase is the earliest of its rows; items of orders without one, and those without a product or price,
    are left out.  Items bought at the same moment are never each other's earlier price.
    """
    # Stored, so that Spark can split an order with a large share of the items in the join.
    bought = materialize(orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchased_at"))
                         .where("order_id is not null and purchased_at is not null"))
    sold = (items.where("product_id is not null and price is not null")
            .select("order_id", "order_item_id", "product_id", "price").join(bought, "order_id"))
    moments = sold.groupBy("product_id", "purchased_at").agg(F.max("price").alias("highest"))
    earlier = materialize(with_previous(moments, "product_id", "purchased_at").drop("highest"))
    return sold.join(earlier, ["product_id", "purchased_at"]).select(
        "order_id", "order_item_id", "product_id", "price", "purchased_at", F.col("previous.purchased_at").alias("previous_at"),
        F.col("previous.highest").alias("previous_price"), (F.col("price") - F.col("previous.highest")).alias("price_change"))


def peak_in_transit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: ``orders`` that were under way, the most at one moment (``peak_orders``) and when that was first reached.

    An order is under way from its handover to the carrier up to, but not at, its delivery, each the earliest of its rows.
    """
    trips = materialize(orders.where("order_id is not null").groupBy("order_id").agg(
        F.min("order_delivered_carrier_date").alias("left"), F.min("order_delivered_customer_date").alias("arrived")).where("arrived > left"))
    sold = items.where("seller_id is not null").select("order_id", "seller_id").distinct().join(trips, "order_id")
    ends = F.array(F.struct(F.col("left").alias("at"), F.lit(1).alias("change")), F.struct(F.col("arrived").alias("at"), F.lit(-1).alias("change")))
    changes = (sold.select("seller_id", F.inline(ends)).groupBy("seller_id", "at")
               .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started")))
    peak = F.min(F.struct((-F.col("level")).alias("level"), "at"))
    return (with_running_sum(changes, "seller_id", "at", "change").groupBy("seller_id").agg(F.sum("started").alias("orders"), peak.alias("peak"))
            .select("seller_id", "orders", (-F.col("peak.level")).alias("peak_orders"), F.col("peak.at").alias("peak_start")))


def second_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How long first-time buyers take to buy again: one row per ``day`` after the first purchase on which someone did.

    ``at_risk`` counts the people seen to wait at least that long, ``bought_again`` those who bought after just so many whole
    days, and ``share_waiting`` estimates which share of all buyers waits longer.  People with one order count up to the
    latest purchase of all.  Only delivered and shipped orders of known people count, each at the earliest of its rows.
    """
    sales = (orders.where("order_id is not null and customer_id is not null and order_purchase_timestamp is not null")
             .where(F.col("order_status").isin("delivered", "shipped"))
             .groupBy("order_id").agg(F.min(F.struct("order_purchase_timestamp", "customer_id")).alias("sale"))
             .select("order_id", F.unix_micros("sale.order_purchase_timestamp").alias("at"), "sale.customer_id"))
    people = (customers.where("customer_id is not null and customer_unique_id is not null")
              .groupBy("customer_id").agg(F.min("customer_unique_id").alias("person")))
    known = materialize(sales.join(people, "customer_id").select("person", "at", "order_id"))
    place = F.row_number().over(Window.partitionBy("person").orderBy("at", "order_id"))
    firsts = (known.withColumn("place", place).where("place <= 2").groupBy("person")
              .agg(F.min("at").alias("first"), F.max("at").alias("second"), F.count("*").alias("orders")))
    until = F.when(F.col("orders") > 1, F.col("second")).otherwise(known.agg(F.max("at")).scalar())
    waits = (firsts.select(F.floor((until - F.col("first")) / DAY).cast("int").alias("day"), "orders")
             .groupBy("day").agg(F.count("*").alias("people"), F.count_if(F.col("orders") > 1).alias("bought_again")))
    # One row per day from here on, so one task can hold them all.
    longest_first = Window.orderBy(F.desc("day"))
    risks = waits.withColumn("at_risk", F.sum("people").over(longest_first)).where("bought_again > 0")
    still = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(Window.orderBy("day"))
    return risks.select("day", "at_risk", "bought_again", still.alias("share_waiting"))
