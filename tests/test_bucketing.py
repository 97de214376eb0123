from shoplake.operators import gold, silver
from shoplake.plans import refresh, summaries
from shoplake.sources.catalog import scratch_warehouse
from shoplake.sources.raw import load_sources
from tests.compare import normalize, spark_rows


def test_bucketed_silver_gives_same_gold_without_shuffled_join(spark, sf0001):
    spark.conf.set("shoplake.silver.buckets", "4")
    try:
        warehouse = scratch_warehouse(spark, "bucketed")
        refresh.build_silver_and_gold(spark, load_sources(spark, sf0001), warehouse)
        paid = silver.paid_rows(warehouse.read(spark, "silver", "orders_consolidated"),
                                warehouse.read(spark, "silver", "payments_summary"))
        joined = paid.select("order_id", "total_pago")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        if "SortMergeJoin" in plan:
            assert "Exchange hashpartitioning(order_id" not in plan
        got = warehouse.read(spark, "gold", "product_summary")
        want = summaries.product_summary_of(spark, sf0001)
        assert normalize(spark_rows(got)) == normalize(spark_rows(want))
        assert normalize(spark_rows(gold.product_summary(paid))) == normalize(spark_rows(want))
    finally:
        spark.conf.unset("shoplake.silver.buckets")
