import math

import pytest

from shoplake.operators import timelines as ops
from shoplake.plans import timelines
from tests.compare import assert_same

JOBS = [(timelines.item_price_changes, timelines.ITEM_PRICE_CHANGES_SQL), (timelines.seller_peak_in_transit, timelines.SELLER_PEAK_IN_TRANSIT_SQL),
        (timelines.second_purchase_curve, timelines.SECOND_PURCHASE_CURVE_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_equals_its_sql(spark, request, which, job, sql):
    assert_same(job(spark, request.getfixturevalue(which)), request.getfixturevalue(f"duck_{which}"), sql)


def test_carried_values_cross_days(spark):
    """Made-up moments of two keys on the same and on far-apart days."""
    rows = [("a", 10, 1), ("a", 20, 2), ("a", 90_000, -1), ("a", 900_000, 5), ("b", 86_399, 7), ("b", 86_400, -3)]
    moments = spark.createDataFrame(rows, "k string, s long, v int").selectExpr("k", "timestamp_seconds(s) as at", "v")
    levels = ops.with_running_sum(moments, "k", "at", "v").selectExpr("k", "unix_seconds(at)", "level").collect()
    assert {tuple(r) for r in levels} == {("a", 10, 1), ("a", 20, 3), ("a", 90_000, 2), ("a", 900_000, 7), ("b", 86_399, 7), ("b", 86_400, 4)}
    before = ops.with_previous(moments, "k", "at").selectExpr("k", "unix_seconds(at)", "previous.v").collect()
    assert {tuple(r) for r in before} == {("a", 10, None), ("a", 20, 1), ("a", 90_000, 2), ("a", 900_000, -1), ("b", 86_399, None), ("b", 86_400, 7)}


def test_survival_of_a_textbook_table(spark):
    """Made-up buyers: second purchases after 1, 1 and 3 days; two people have not bought again after 2 and 5 days."""
    waits = [("p1", 0, 1), ("p2", 0, 1), ("p3", 2, 5), ("p4", 3, None), ("p5", 0, None)]
    rows = [(f"{p}-{i}", p, "delivered", day * 86_400) for p, *days in waits for i, day in enumerate(days) if day is not None]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, s long").selectExpr(
        "*", "timestamp_seconds(s) as order_purchase_timestamp")
    customers = orders.selectExpr("customer_id", "customer_id as customer_unique_id").distinct()
    found = [tuple(r) for r in ops.second_purchases(orders, customers).orderBy("day").collect()]
    assert [f[:3] for f in found] == [(1, 5, 2), (3, 2, 1)]
    assert all(math.isclose(f[3], want) for f, want in zip(found, (3 / 5, 3 / 10)))
