"""One order may hold a third of all item rows; the gold summaries must not send these rows to one task."""

import pytest
from pyspark.sql import functions as F

from shoplake.functions import line_revenue
from shoplake.operators import analytics, gold, silver
from shoplake.operators.cleaning import clean_orders
from shoplake.plans import summaries
from shoplake.sources.raw import Sources, load_sources
from tests.compare import normalize, spark_rows

BUILDERS = [(gold.summarize_customers, gold.customer_summary, gold.CUSTOMER_KEYS),
            (gold.summarize_products, gold.product_summary, gold.PRODUCT_KEYS),
            (gold.summarize_sellers, gold.seller_summary, gold.SELLER_KEYS)]


@pytest.fixture(scope="module")
def hot(spark, sf0001):
    """The sources, with the item rows of one paid order repeated (made up for the test)."""
    tables = load_sources(spark, sf0001).as_dict()
    order = summaries.paid_wide_rows(Sources(**tables)).agg(F.min("order_id")).first()[0]
    items = tables["order_items"]
    repeated = items.where(F.col("order_id") == order).crossJoin(spark.range(items.count() // 2)).drop("id")
    return Sources(**{**tables, "order_items": items.unionByName(repeated).repartition(8)})


@pytest.mark.parametrize("from_totals,from_rows,keys", BUILDERS, ids=["customers", "products", "sellers"])
def test_summaries_of_a_hot_order_equal_those_of_joined_rows(hot, from_totals, from_rows, keys):
    want = from_rows(summaries.paid_wide_rows(hot))
    assert normalize(spark_rows(from_totals(summaries.totals(hot, keys)))) == normalize(spark_rows(want))


@pytest.mark.parametrize("keys", [b[2] for b in BUILDERS], ids=["customers", "products", "sellers"])
def test_an_order_reaches_the_joins_as_few_rows(hot, keys):
    most = summaries.totals(hot, keys).groupBy("order_id").count().agg(F.max("count")).first()[0]
    assert most < 20 < hot.order_items.groupBy("order_id").count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [[], ["seller_id"], ["product_id"]], ids=["order", "seller", "product"])
def test_analytic_views_join_totals_of_an_order(hot, keys):
    joined = analytics.clean_item_totals(hot.orders, hot.order_items, keys, [analytics.item_count()])
    rows = clean_orders(hot.orders).select("order_id").join(hot.order_items, "order_id")
    assert joined.agg(F.sum("units")).first()[0] == rows.count()
    assert joined.groupBy("order_id").count().agg(F.max("count")).first()[0] < 20


def test_revenue_trend_with_a_hot_order(hot):
    trend = analytics.customer_state_revenue_trend(hot.orders, hot.order_items, hot.customers)
    states = analytics.state_of(hot.customers, "customer_id", "customer_state")
    rows = clean_orders(hot.orders).join(states, "customer_id").join(hot.order_items, "order_id")
    assert trend.agg(F.sum("revenue")).first()[0] == rows.agg(F.sum(line_revenue())).first()[0]


def test_the_wide_join_splits_a_hot_order(hot):
    groups = silver.hot_order_groups(hot.order_items, piece_rows=40)
    pieces = silver.in_pieces(hot.order_items, groups, repeat=False).groupBy("order_id", "piece").count()
    largest = hot.order_items.groupBy("order_id").count().agg(F.max("count")).first()[0]
    assert pieces.agg(F.max("count")).first()[0] < largest / 4
    assert pieces.agg(F.sum("count")).first()[0] == hot.order_items.count()

    tables = [getattr(hot, name) for name in ("orders", "order_items", "customers", "products", "sellers", "reviews")]
    split, whole = (silver.consolidate_orders(*tables, at="2024-01-01", piece_rows=n) for n in (40, 10 ** 9))
    assert split.count() == whole.count() > largest
    assert split.exceptAll(whole).isEmpty()
