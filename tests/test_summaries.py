import pytest

from shoplake.plans import cleaning, headlines, summaries
from tests.compare import assert_same

CASES = [
    (cleaning.drop_null_order_keys, cleaning.DROP_NULL_ORDER_KEYS_SQL),
    (cleaning.dedupe_orders, cleaning.DEDUPE_ORDERS_SQL),
    (cleaning.keep_sale_statuses, cleaning.KEEP_SALE_STATUSES_SQL),
    (cleaning.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    (cleaning.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
    (cleaning.first_item_per_order, cleaning.FIRST_ITEM_PER_ORDER_SQL),
    (cleaning.first_payment_per_order, cleaning.FIRST_PAYMENT_PER_ORDER_SQL),
    (summaries.paid_order_rows, summaries.PAID_ORDER_ROWS_SQL),
    (summaries.customer_summary_of, summaries.CUSTOMER_SUMMARY_SQL),
    (summaries.product_summary_of, summaries.PRODUCT_SUMMARY_SQL),
    (summaries.seller_summary_of, summaries.SELLER_SUMMARY_SQL),
    (summaries.seller_sales, summaries.SELLER_SALES_SQL),
    (summaries.state_distribution, summaries.STATE_DISTRIBUTION_SQL),
    (headlines.total_customers, headlines.TOTAL_CUSTOMERS_SQL),
    (headlines.total_revenue, headlines.TOTAL_REVENUE_SQL),
    (headlines.top_categories_by_revenue, headlines.TOP_CATEGORIES_BY_REVENUE_SQL),
    (headlines.top_state_by_orders, headlines.TOP_STATE_BY_ORDERS_SQL),
    (headlines.top_seller_by_order_value, headlines.TOP_SELLER_BY_ORDER_VALUE_SQL),
    (headlines.table_preview, headlines.TABLE_PREVIEW_SQL),
    (headlines.executive_summary, headlines.EXECUTIVE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
