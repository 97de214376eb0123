import tempfile

import pytest

from shoplake.sources.catalog import Warehouse
from shoplake.sources.raw import read_source
from shoplake.streaming import unpaid
from shoplake.streaming.jobs import StreamSetup
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alerts_after_one_batch(spark, request, which):
    assert_same(unpaid.unpaid_order_alerts(spark, request.getfixturevalue(which)), request.getfixturevalue(f"duck_{which}"),
                unpaid.UNPAID_ORDER_ALERTS_SQL)


def test_alerts_across_batches_and_restarts(spark, odd, duck_odd):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="unpaid-")
    setup = StreamSetup(landing, Warehouse(root, prefix="unpaid_"), f"{root}/checkpoint", files_per_batch=2)
    standing = []
    for i, part in enumerate(read_source(spark, odd, "orders").randomSplit([1.0] * 4, seed=5)):
        part.coalesce(1).write.parquet(f"{landing}/shop_orders-{i}.parquet")
        if i % 2:
            unpaid.run_unpaid_alerts(spark, setup)
            standing.append(setup.warehouse.read(spark, "gold", "unpaid_order_alerts").count())
    assert standing[0] > 0
    assert_same(setup.warehouse.read(spark, "gold", "unpaid_order_alerts"), duck_odd, unpaid.UNPAID_ORDER_ALERTS_SQL)


def test_an_approval_in_time_that_arrives_late_withdraws_the_alert(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="unpaid-"), prefix="unpaid_late_")

    def alerts(*rows):
        hours = "timestamp_seconds(3600 * {0}) as {1}".format
        totals = spark.createDataFrame(rows, "order_id string, p long, a long, l long")
        unpaid.write_alerts(totals.selectExpr("order_id", hours("p", "purchased_at"), hours("a", "approved_at"), hours("l", "latest")), wh)
        return {r.order_id for r in wh.read(spark, "gold", "unpaid_order_alerts").collect()}

    assert alerts(("a", 0, None, 0), ("b", 1, 50, 1)) == set()
    assert alerts((None, 0, None, 49)) == {"a"}
    assert alerts(("c", 60, 61, 60)) == {"a", "b"}
    assert alerts(("a", 0, 48, 0)) == {"b"}
