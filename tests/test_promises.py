import pytest
from pyspark.sql import functions as F

from shoplake.operators import promises


def test_routes_with_few_deliveries_take_the_figure_of_the_state_or_of_all(spark, monkeypatch):
    """Made-up deliveries: 2 days within state A, 8 from B to A, a single one to C; an unknown state gets what fits all."""
    monkeypatch.setattr(promises, "ENOUGH", 5)
    rows = [("A", "A", 2)] * 20 + [("B", "A", 8)] * 4 + [("B", "C", 30)]
    routes = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "order_id string, seller_state string, customer_state string, d int")
    routes = routes.selectExpr("*", "date'2023-01-01' as purchased", "timestamp_seconds(1672531200 + 86400 * d) as delivered_at")
    learned = promises.learn_days(routes, F.lit("2023-06-01").cast("date"))
    asked = spark.createDataFrame([("x", "A", "A"), ("y", "B", "A"), ("z", "B", "C"), ("u", None, None), ("v", "A", "A"), ("v", "B", "A")],
                                  "order_id string, seller_state string, customer_state string")
    assert {tuple(r) for r in promises.promise_days(asked, learned).collect()} == {("x", 2), ("y", 8), ("z", 8), ("u", 8), ("v", 8)}


def test_nothing_to_learn_from(spark, sf0001):
    routes = spark.createDataFrame([("x", "A", "A", None, None)], "order_id string, seller_state string, customer_state string, purchased date, delivered_at timestamp")
    assert promises.promise_days(routes, promises.learn_days(routes, F.lit("2023-06-01").cast("date"))).first().promise_days == 1
