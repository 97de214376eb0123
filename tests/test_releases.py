from shoplake.plans import summaries
from shoplake.plans.releases import CHECKS, check_gold, published, release_gold
from shoplake.sources.catalog import scratch_warehouse
from shoplake.sources.raw import Sources, load_sources
from tests.compare import normalize, spark_rows


def test_a_faulty_refresh_leaves_the_release_as_it_was(spark, sf0001):
    dev, prd = scratch_warehouse(spark, "built", "dev"), scratch_warehouse(spark, "released", "prd")
    whole = load_sources(spark, sf0001)
    lost = Sources(**whole.as_dict() | {"payments": whole.payments.where("false")})
    assert not release_gold(spark, lost, dev, prd, "early")
    assert published(spark, prd) == {}
    assert release_gold(spark, whole, dev, prd, "good")
    assert not release_gold(spark, lost, dev, prd, "late")
    tables = published(spark, prd)
    for table, want in (("product_summary", summaries.product_summary_of), ("customer_summary", summaries.customer_summary_of),
                        ("seller_summary", summaries.seller_summary_of)):
        assert normalize(spark_rows(tables[table])) == normalize(spark_rows(want(spark, sf0001)))
    checks = dev.read(spark, "gold", CHECKS).groupBy("refresh_id").agg({"*": "count", "passed": "min"}).collect()
    assert {r["refresh_id"]: (r["count(1)"], r["min(passed)"]) for r in checks} == {
        "early": (7, False), "good": (7, True), "late": (7, False)}


def test_checks_find_repeated_null_keys_and_other_revenue(spark):
    tables = {"customer_summary": spark.sql("select 'a' customer_id, 'b' customer_city, null customer_state, 3 total_revenue"),
              "product_summary": spark.sql("select null product_category_name, 2 total_revenue from range(2)"),
              "seller_summary": spark.sql("select 'a' seller_id, 'b' seller_city, 'c' seller_state, 9 total_revenue")}
    assert [name for name, passed in check_gold(tables) if not passed] == [
        "product_summary has one row per key", "customers and products have the same revenue"]
