import datetime as dt
from decimal import Decimal

from shoplake.operators.analytics import customer_state_revenue_trend, monthly_category_share


def test_only_the_calendar_month_before_is_compared(spark):
    """Made-up orders: January, February, a gap, April, and one without a date."""
    dates = {"a": dt.datetime(2022, 1, 5), "b": dt.datetime(2022, 2, 5), "c": dt.datetime(2022, 4, 5), "d": None}
    orders = spark.createDataFrame(
        [(o, o, "delivered", at, None, None, None, None) for o, at in dates.items()],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    items = spark.createDataFrame(
        [(o, 1, p, Decimal(n), Decimal(0)) for o, p, n in (("a", "x", 10), ("b", "x", 30), ("b", "y", 10), ("c", "x", 5), ("d", "x", 7))],
        "order_id string, order_item_id int, product_id string, price decimal(10,2), freight_value decimal(10,2)")
    customers = spark.createDataFrame([(o, "SP") for o in dates], "customer_id string, customer_state string")
    trend = {r.month: (r.previous_revenue, r.change) for r in customer_state_revenue_trend(orders, items, customers).collect()}
    assert trend == {"2022-01": (None, None), "2022-02": (Decimal(10), Decimal(30)), "2022-04": (None, None), None: (None, None)}
    products = spark.createDataFrame([("x", "X"), ("y", "Y")], "product_id string, product_category_name string")
    share = {(r.month, r.product_category_name): r.share_change for r in monthly_category_share(orders, items, products).collect()}
    assert share == {("2022-01", "X"): None, ("2022-02", "X"): -0.25, ("2022-02", "Y"): None, ("2022-04", "X"): None, (None, "X"): None}
