"""Invariants that hold whatever the data, and the shape of the physical plans."""

import inspect

import pytest
from pyspark.sql import functions as F

from shoplake.operators import gold, report, silver
from shoplake.plans import analytics, cleaning, headlines, quality, summaries
from shoplake.sources.raw import Sources, load_sources


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gold_totals_reconcile(spark, request, which):
    src = load_sources(spark, request.getfixturevalue(which))
    paid = summaries.paid_wide_rows(src)
    customers, products = gold.customer_summary(paid), gold.product_summary(paid)
    assert total(customers, "total_revenue") == total(products, "total_revenue")
    assert total(customers, "total_orders") == paid.count()
    assert total(products, "total_units_sold") == paid.filter(F.col("order_item_id").isNotNull()).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_payment_summary_unique_per_order(spark, request, which):
    pay = silver.summarize_payments(load_sources(spark, request.getfixturevalue(which)).payments)
    assert pay.count() == pay.select("order_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    src = load_sources(spark, odd)
    shuffled = Sources(**{k: v.repartition(13) for k, v in src.as_dict().items()})
    for build in (gold.customer_summary, gold.product_summary, gold.seller_summary):
        a = build(summaries.paid_wide_rows(src)).collect()
        b = build(summaries.paid_wide_rows(shuffled)).collect()
        assert sorted(map(repr, a)) == sorted(map(repr, b))


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
JOB_MODULES = [cleaning, summaries, headlines, analytics, quality]


def test_top_k_has_no_global_sort(spark, sf0001):
    customers = gold.customer_summary(summaries.paid_wide_rows(load_sources(spark, sf0001)))
    plan = report.top_states(customers, 1)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_scans_read_only_needed_columns(spark, sf0001):
    df = analytics.installments_by_payment_type(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payment_type:string,payment_installments:int,payment_value:decimal(10,2)>" in plan
    df = cleaning.keep_sale_statuses(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(order_status, [delivered,shipped])]" in plan


@pytest.mark.parametrize("job,sql", [
    (analytics.order_status_funnel, analytics.ORDER_STATUS_FUNNEL_SQL),
    (analytics.cohort_retention_monthly, analytics.COHORT_RETENTION_MONTHLY_SQL),
    (analytics.seller_daily_running_revenue, analytics.SELLER_DAILY_RUNNING_REVENUE_SQL),
    (analytics.review_answer_lag, analytics.REVIEW_ANSWER_LAG_SQL),
], ids=["funnel", "cohorts", "running_revenue", "answer_lag"])
def test_utc_calendar_whatever_the_session_zone(spark, sf001, duck_sf001, job, sql):
    from tests.compare import assert_same

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same(job(spark, sf001), duck_sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", [
    (summaries.customer_summary_of, summaries.CUSTOMER_SUMMARY_SQL),
    (headlines.executive_summary, headlines.EXECUTIVE_SUMMARY_SQL),
    (analytics.customer_rfm_scores, analytics.CUSTOMER_RFM_SCORES_SQL),
    (analytics.review_answer_lag, analytics.REVIEW_ANSWER_LAG_SQL),
], ids=["customer_summary", "executive_summary", "rfm", "answer_lag"])
def test_same_results_without_ansi_mode(spark, odd, duck_odd, job, sql):
    from tests.compare import assert_same

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same(job(spark, odd), duck_odd, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_wide_rows_are_not_reshuffled_after_the_order_joins(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = summaries.wide_rows(load_sources(spark, sf0001))
        lines = wide._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    first_join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert "order_id" in lines[first_join] and first_join < first_exchange
    reviews_exchanges = [line for line in lines if "Exchange hashpartitioning(order_id" in line]
    assert len(reviews_exchanges) <= 4
