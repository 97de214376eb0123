import pytest
from pyspark.sql import functions as F

from shoplake.operators import merge
from shoplake.plans import merges
from shoplake.sources.catalog import scratch_warehouse
from shoplake.sources.raw import load_sources
from tests.compare import assert_same, normalize, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_payments_equal_rebuild(spark, request, which):
    folder, con = request.getfixturevalue(which), request.getfixturevalue(f"duck_{which}")
    assert_same(merges.merge_payments_incremental(spark, folder), con, merges.MERGE_PAYMENTS_INCREMENTAL_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_upserts_pick_most_advanced(spark, request, which):
    folder, con = request.getfixturevalue(which), request.getfixturevalue(f"duck_{which}")
    assert_same(merges.merge_order_updates(spark, folder), con, merges.MERGE_ORDER_UPDATES_SQL)


def test_order_upserts_ignore_batching(spark, odd):
    orders = load_sources(spark, odd).orders
    one_go = merge.most_advanced_orders(orders)
    warehouse = scratch_warehouse(spark, "merge_batching")
    by_status = [orders.filter(F.col("order_status").eqNullSafe(s))
                 for s in [r[0] for r in orders.select("order_status").distinct().collect()]]
    for batch in reversed(by_status):
        result = merges.upsert_orders(warehouse, batch)
    assert normalize(spark_rows(result)) == normalize(spark_rows(one_go))
