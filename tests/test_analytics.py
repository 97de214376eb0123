import pytest

from shoplake.plans import analytics as P
from tests.compare import assert_same

CASES = [
    (P.customer_rfm_scores, P.CUSTOMER_RFM_SCORES_SQL),
    (P.cohort_retention_monthly, P.COHORT_RETENTION_MONTHLY_SQL),
    (P.repeat_buyers, P.REPEAT_BUYERS_SQL),
    (P.customer_address_history, P.CUSTOMER_ADDRESS_HISTORY_SQL),
    (P.seller_daily_running_revenue, P.SELLER_DAILY_RUNNING_REVENUE_SQL),
    (P.seller_dispatch_performance, P.SELLER_DISPATCH_PERFORMANCE_SQL),
    (P.seller_rank_in_state, P.SELLER_RANK_IN_STATE_SQL),
    (P.product_rank_in_category, P.PRODUCT_RANK_IN_CATEGORY_SQL),
    (P.category_pair_cooccurrence, P.CATEGORY_PAIR_COOCCURRENCE_SQL),
    (P.monthly_revenue_by_category, P.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (P.freight_share_by_route, P.FREIGHT_SHARE_BY_ROUTE_SQL),
    (P.order_status_funnel, P.ORDER_STATUS_FUNNEL_SQL),
    (P.delivery_delay_by_state, P.DELIVERY_DELAY_BY_STATE_SQL),
    (P.review_score_by_lateness, P.REVIEW_SCORE_BY_LATENESS_SQL),
    (P.installments_by_payment_type, P.INSTALLMENTS_BY_PAYMENT_TYPE_SQL),
    (P.payment_mix_by_month, P.PAYMENT_MIX_BY_MONTH_SQL),
    (P.order_payment_reconciliation, P.ORDER_PAYMENT_RECONCILIATION_SQL),
    (P.review_word_counts, P.REVIEW_WORD_COUNTS_SQL),
    (P.review_answer_lag, P.REVIEW_ANSWER_LAG_SQL),
    (P.seller_review_summary, P.SELLER_REVIEW_SUMMARY_SQL),
    (P.customer_state_revenue_trend, P.CUSTOMER_STATE_REVENUE_TREND_SQL),
    (P.seller_delivery_scorecard, P.SELLER_DELIVERY_SCORECARD_SQL),
    (P.category_price_bands, P.CATEGORY_PRICE_BANDS_SQL),
    (P.monthly_category_share, P.MONTHLY_CATEGORY_SHARE_SQL),
    (P.route_delivery_delay, P.ROUTE_DELIVERY_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
