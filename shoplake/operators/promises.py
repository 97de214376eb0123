"""How many days to promise for a delivery, learned from how long past ones took.

For every route between a seller's and a customer's state the model holds the number
of days within which a given share of deliveries arrived.  A route with too few
deliveries to tell takes the figure of all deliveries to the customer's state, and
that one, if need be, the figure of all deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date
from ..session import materialize

#: Fewest deliveries that settle the days of a route or a state.
ENOUGH = 200
#: Deliveries that take longer than this may be missing among recent purchases, which are therefore not learned from.
LONGEST_DAYS = 60


def order_times(orders: DataFrame) -> DataFrame:
    """Purchase day, delivery day and customer of each order: the earliest of its rows, the smallest id."""
    return orders.where("order_id is not null").groupBy("order_id").agg(
        utc_date(F.min("order_purchase_timestamp")).alias("purchased"), F.min("order_delivered_customer_date").alias("delivered_at"),
        F.min("customer_id").alias("customer_id"))


def order_routes(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each row of ``orders`` once for every state that its items come from, null where a state is not known."""
    homes = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    depots = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    sold = items.select("order_id", "seller_id").distinct().join(depots, "seller_id").select("order_id", "seller_state").distinct()
    return orders.join(sold, "order_id", "left").join(homes, "customer_id", "left")


def learn_days(routes: DataFrame, until: Column, in_time: float = 0.9) -> tuple[DataFrame, DataFrame, int]:
    """The ``days`` within which a share ``in_time`` of deliveries before ``until``, a date, arrived: by route, by the
    customer's state, and for all (1 without any).

    Purchases of the last ``LONGEST_DAYS`` days are left out: of these only the quick deliveries are known.
    """
    known = routes.where((utc_date("delivered_at") < until) & (F.col("purchased") < F.date_sub(until, LONGEST_DAYS)))
    took = F.datediff(utc_date("delivered_at"), "purchased")
    # Counts by route and days are few, whatever the number of deliveries.
    counts = materialize(known.groupBy("seller_state", "customer_state", took.alias("took")).agg(F.count("*").alias("n")))
    days = F.ceil(F.expr(f"percentile(took, {in_time}, n)")).cast("int")

    def settled(*keys: str) -> DataFrame:
        return (counts.groupBy(*keys).agg(days.alias(f"days_by_{keys[0]}"), F.sum("n").alias("n"))
                .where(F.col("n") >= ENOUGH).drop("n"))

    return settled("seller_state", "customer_state"), settled("customer_state"), counts.agg(days).first()[0] or 1


def promise_days(routes: DataFrame, learned: tuple[DataFrame, DataFrame, int]) -> DataFrame:
    """``order_id`` and ``promise_days``, at least 1: those of the slowest of its routes."""
    by_route, by_state, overall = learned
    found = routes.join(by_route, ["seller_state", "customer_state"], "left").join(by_state, "customer_state", "left")
    days = F.coalesce("days_by_seller_state", "days_by_customer_state", F.lit(overall))
    return found.groupBy("order_id").agg(F.greatest(F.lit(1), F.max(days)).cast("int").alias("promise_days"))
