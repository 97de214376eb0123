from datetime import date, datetime, timedelta

import pytest

from shoplake.operators.demand import forecast_units, weekly_units

FIRST = date(2023, 8, 28)


def test_units_count_rows_by_week_and_category(spark):
    orders = spark.createDataFrame([("a", datetime(2023, 8, 28, 1)), ("a", datetime(2023, 8, 27, 23)), ("b", None), ("c", datetime(2023, 9, 3))],
                                   "order_id string, order_purchase_timestamp timestamp")
    items = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", "q"), ("b", "p"), ("c", "p"), ("c", "r"), (None, "p")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("p", "toys"), ("q", " toys"), ("r", None)], "product_id string, product_category_name string")
    found = {tuple(r) for r in weekly_units(orders, items, products).collect()}
    assert found == {("toys", date(2023, 8, 21), 2), (" toys", date(2023, 8, 21), 1), ("toys", FIRST, 1)}


def test_steady_sales_go_on_and_the_future_is_not_seen(spark):
    rows = [("steady", FIRST - timedelta(weeks=k), 20) for k in range(1, 53)] + [("old", FIRST - timedelta(weeks=80), 5)]
    rows += [("steady", FIRST, 900), ("new", FIRST, 3)]
    found = forecast_units(spark.createDataFrame(rows, "product_category_name string, week_start date, units long"), FIRST).collect()
    assert {(r[0], r[2]) for r in found} == {("steady", 20.0), ("old", 0.0)}
    assert sorted(r[1] for r in found if r[0] == "old") == [FIRST + timedelta(weeks=k) for k in range(8)]


def test_no_sales_and_other_days(spark):
    none = spark.createDataFrame([], "product_category_name string, week_start date, units long")
    assert forecast_units(none, FIRST).collect() == []
    with pytest.raises(ValueError):
        forecast_units(none, date(2023, 8, 29))
