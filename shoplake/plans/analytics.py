"""Analytic jobs over the raw extracts: customers, sellers, products, payments, reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as A
from ..sources.raw import load_sources
from . import sql_parts as q

PERSON_CTE = """person AS (
  SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY customer_id)"""

CUSTOMER_STATE_CTE = """cstate AS (
  SELECT customer_id, min(customer_state) AS customer_state FROM shop_customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

SELLER_STATE_CTE = """sstate AS (
  SELECT seller_id, min(seller_state) AS seller_state FROM shop_sellers
  WHERE seller_id IS NOT NULL GROUP BY seller_id)"""

PLACED_CTE = PERSON_CTE + """,
placed AS (
  SELECT o.order_id, o.order_purchase_timestamp, p.customer_unique_id
  FROM clean_orders o JOIN person p ON p.customer_id = o.customer_id),
spend AS (
  SELECT order_id, sum(price + freight_value) AS order_spend FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM placed) GROUP BY order_id)"""

UTC_MONTH = "strftime(o.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m')"


CUSTOMER_RFM_SCORES_SQL = "WITH " + q.CLEAN_ORDERS_CTE + ",\n" + PLACED_CTE + """,
people AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
         count(DISTINCT order_id) AS frequency,
         CAST(coalesce(sum(order_spend), 0) AS DECIMAL(21,2)) AS monetary
  FROM placed LEFT JOIN spend USING (order_id) GROUP BY customer_unique_id),
dated AS (
  SELECT *, CAST(floor((epoch_us((SELECT max(order_purchase_timestamp) FROM clean_orders))
                        - epoch_us(last_purchase)) / 86400000000) AS INTEGER) AS recency_days
  FROM people)
SELECT customer_unique_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM dated"""


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person with 1-5 rank scores."""
    s = load_sources(spark, source_dir)
    return A.customer_rfm_scores(s.orders, s.order_items, s.customers)


COHORT_RETENTION_MONTHLY_SQL = "WITH " + q.CLEAN_ORDERS_CTE + ",\n" + PERSON_CTE + """,
months AS (
  SELECT DISTINCT p.customer_unique_id, date_trunc('month', o.order_purchase_timestamp AT TIME ZONE 'UTC') AS month
  FROM clean_orders o JOIN person p ON p.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM months GROUP BY customer_unique_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT strftime(f.cohort_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM months m JOIN firsts f USING (customer_unique_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, m.month, s.cohort_size"""


def cohort_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and the share buying again each later month."""
    s = load_sources(spark, source_dir)
    return A.cohort_retention_monthly(s.orders, s.customers)


REPEAT_BUYERS_SQL = "WITH " + q.CLEAN_ORDERS_CTE + ",\n" + PLACED_CTE + """
SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       CAST(sum(order_spend) AS DECIMAL(21,2)) AS spent
FROM placed LEFT JOIN spend USING (order_id)
GROUP BY customer_unique_id HAVING count(DISTINCT order_id) >= 2"""


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with two or more clean orders, their first and last purchase and item spend."""
    s = load_sources(spark, source_dir)
    return A.repeat_buyers(s.orders, s.order_items, s.customers)


CUSTOMER_ADDRESS_HISTORY_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
people AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
spans AS (
  SELECT p.customer_unique_id, p.customer_zip_code_prefix,
         min(o.order_purchase_timestamp) AS first_seen, max(o.order_purchase_timestamp) AS last_seen,
         count(DISTINCT o.order_id) AS orders
  FROM clean_orders o JOIN people p ON p.customer_id = o.customer_id
  GROUP BY p.customer_unique_id, p.customer_zip_code_prefix)
SELECT *, coalesce(last_seen = max(last_seen) OVER (PARTITION BY customer_unique_id), false) AS is_current
FROM spans"""


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZIP prefix a person ordered from, first and last purchase there, current flag."""
    s = load_sources(spark, source_dir)
    return A.customer_address_history(s.orders, s.customers)


SELLER_DAILY_RUNNING_REVENUE_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
daily AS (
  SELECT i.seller_id, CAST(o.order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(coalesce(sum(i.price + i.freight_value), 0) AS DECIMAL(21,2)) AS day_revenue
  FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  GROUP BY 1, 2)
SELECT seller_id, day, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY seller_id ORDER BY day ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,2)) AS running_revenue
FROM daily"""


def seller_daily_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily item revenue per seller with a running total over the seller's days."""
    s = load_sources(spark, source_dir)
    return A.seller_daily_running_revenue(s.orders, s.order_items)


SELLER_DISPATCH_PERFORMANCE_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
pairs AS (
  SELECT i.seller_id, o.order_id, max(i.shipping_limit_date) AS lim, max(o.order_delivered_carrier_date) AS carrier
  FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE carrier > lim) AS late_orders,
       count(*) FILTER (WHERE carrier > lim) / count(*) AS late_share
FROM pairs GROUP BY seller_id"""


def seller_dispatch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, orders handed to the carrier after the shipping limit."""
    s = load_sources(spark, source_dir)
    return A.seller_dispatch_performance(s.orders, s.order_items)


SELLER_RANK_IN_STATE_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
rev AS (
  SELECT i.seller_id, CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS revenue
  FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  GROUP BY i.seller_id HAVING sum(i.price + i.freight_value) IS NOT NULL),
st AS (SELECT DISTINCT seller_id, seller_state FROM shop_sellers WHERE seller_id IS NOT NULL),
ranked AS (
  SELECT st.seller_state, rev.seller_id, rev.revenue,
         CAST(rank() OVER (PARTITION BY st.seller_state ORDER BY rev.revenue DESC) AS INTEGER) AS rank
  FROM rev JOIN st ON st.seller_id = rev.seller_id)
SELECT * FROM ranked WHERE rank <= 5"""


def seller_rank_in_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five sellers by item revenue within each seller state (ties kept)."""
    s = load_sources(spark, source_dir)
    return A.seller_rank_in_state(s.orders, s.order_items, s.sellers)


PRODUCT_RANK_IN_CATEGORY_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
units AS (
  SELECT i.product_id, count(*) AS units
  FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  WHERE i.product_id IS NOT NULL GROUP BY i.product_id),
ranked AS (
  SELECT p.product_category_name, u.product_id, u.units,
         CAST(rank() OVER (PARTITION BY p.product_category_name ORDER BY u.units DESC) AS INTEGER) AS rank
  FROM units u JOIN shop_products p ON p.product_id = u.product_id)
SELECT * FROM ranked WHERE rank <= 10"""


def product_rank_in_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten products by units sold within each category (ties kept)."""
    s = load_sources(spark, source_dir)
    return A.product_rank_in_category(s.orders, s.order_items, s.products)


CATEGORY_PAIR_COOCCURRENCE_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
cats AS (
  SELECT DISTINCT o.order_id, p.product_category_name AS category
  FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  JOIN shop_products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
FROM cats a JOIN cats b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2"""


def category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of categories bought together in one clean order, with order counts."""
    s = load_sources(spark, source_dir)
    return A.category_pair_cooccurrence(s.orders, s.order_items, s.products)


MONTHLY_REVENUE_BY_CATEGORY_SQL = "WITH " + q.CLEAN_ORDERS_CTE + f"""
SELECT {UTC_MONTH} AS month, p.product_category_name, count(*) AS units,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS revenue, count(DISTINCT o.order_id) AS orders
FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
JOIN shop_products p ON p.product_id = i.product_id
GROUP BY 1, 2"""


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue, units and orders per purchase month and category."""
    s = load_sources(spark, source_dir)
    return A.monthly_revenue_by_category(s.orders, s.order_items, s.products)


FREIGHT_SHARE_BY_ROUTE_SQL = "WITH " + q.CLEAN_ORDERS_CTE + ",\n" + CUSTOMER_STATE_CTE + ",\n" + SELLER_STATE_CTE + """
SELECT s.seller_state, c.customer_state, count(*) AS items,
       CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight, CAST(sum(i.price) AS DECIMAL(20,2)) AS price,
       CASE WHEN sum(i.price) + sum(i.freight_value) <> 0
            THEN CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) + sum(i.freight_value) AS DOUBLE) END
         AS freight_share
FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
JOIN cstate c ON c.customer_id = o.customer_id
JOIN sstate s ON s.seller_id = i.seller_id
WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
GROUP BY 1, 2"""


def freight_share_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of item revenue per seller-state to customer-state route."""
    s = load_sources(spark, source_dir)
    return A.freight_share_by_route(s.orders, s.order_items, s.customers, s.sellers)


ORDER_STATUS_FUNNEL_SQL = r"""
SELECT strftime(order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month,
       lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status,
       count(DISTINCT order_id) AS orders
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1, 2"""


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per purchase month and normalized status."""
    return A.order_status_funnel(load_sources(spark, source_dir).orders)


DELIVERED_CTE = q.CLEAN_ORDERS_CTE + """,
delivered AS (
  SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0
            AS delay
  FROM clean_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL)"""

DELIVERY_DELAY_BY_STATE_SQL = "WITH " + DELIVERED_CTE + ",\n" + CUSTOMER_STATE_CTE + """
SELECT c.customer_state, count(DISTINCT d.order_id) AS delivered_orders,
       count(*) FILTER (WHERE d.delay > 0) AS late_orders,
       count(*) FILTER (WHERE d.delay > 0) / count(DISTINCT d.order_id) AS late_share,
       avg(d.delay) AS avg_delay_days
FROM delivered d JOIN cstate c ON c.customer_id = d.customer_id
GROUP BY c.customer_state"""


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery share and mean delay versus the estimate, per customer state."""
    s = load_sources(spark, source_dir)
    return A.delivery_delay_by_state(s.orders, s.customers)


REVIEW_SCORE_BY_LATENESS_SQL = "WITH " + DELIVERED_CTE + """,
buckets AS (
  SELECT order_id, CASE WHEN ceil(delay) <= 0 THEN 'on_time' WHEN ceil(delay) <= 3 THEN '1-3'
                        WHEN ceil(delay) <= 7 THEN '4-7' WHEN ceil(delay) <= 14 THEN '8-14' ELSE '15+' END AS bucket
  FROM delivered),
valid AS (SELECT order_id, review_score FROM shop_reviews
          WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5)
SELECT bucket, count(DISTINCT b.order_id) AS orders, count(v.review_score) AS reviews,
       avg(v.review_score) AS avg_score
FROM buckets b LEFT JOIN valid v ON v.order_id = b.order_id
GROUP BY bucket"""


def review_score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score of delivered orders by days after the estimate."""
    s = load_sources(spark, source_dir)
    return A.review_score_by_lateness(s.orders, s.reviews)


INSTALLMENTS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, payment_installments, count(*) AS payments,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS value, avg(CAST(payment_value AS DOUBLE)) AS avg_value
FROM shop_payments GROUP BY 1, 2"""


def installments_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and value of payments per payment type and instalment count."""
    return A.installments_by_payment_type(load_sources(spark, source_dir).payments)


PAYMENT_MIX_BY_MONTH_SQL = "WITH " + q.CLEAN_ORDERS_CTE + f""",
mix AS (
  SELECT {UTC_MONTH} AS month, p.payment_type, count(*) AS payments,
         CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS value
  FROM clean_orders o JOIN shop_payments p ON p.order_id = o.order_id GROUP BY 1, 2)
SELECT *, CASE WHEN sum(value) OVER (PARTITION BY month) <> 0
               THEN CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY month) AS DOUBLE) END AS value_share
FROM mix"""


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count, value and value share per payment type and purchase month."""
    s = load_sources(spark, source_dir)
    return A.payment_mix_by_month(s.orders, s.payments)


ORDER_PAYMENT_RECONCILIATION_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
it AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS items_total
       FROM shop_order_items GROUP BY order_id),
pt AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid_total
       FROM shop_payments GROUP BY order_id)
SELECT o.order_id, it.items_total, pt.paid_total,
       CAST(pt.paid_total - it.items_total AS DECIMAL(22,2)) AS difference
FROM clean_orders o LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN pt ON pt.order_id = o.order_id
WHERE it.items_total IS NULL OR pt.paid_total IS NULL OR it.items_total <> pt.paid_total"""


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders whose paid total is missing or differs from items' price plus freight."""
    s = load_sources(spark, source_dir)
    return A.order_payment_reconciliation(s.orders, s.order_items, s.payments)


REVIEW_WORD_COUNTS_SQL = r"""
WITH words AS (
  SELECT rid, unnest(regexp_split_to_array(lower(review_comment_message), '[^\p{L}\p{Nd}]+')) AS word
  FROM (SELECT row_number() OVER () AS rid, review_comment_message FROM shop_reviews
        WHERE review_comment_message IS NOT NULL) r)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS reviews
FROM words WHERE word <> '' GROUP BY word"""


def review_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word frequencies over all review comment messages, case-insensitive."""
    return A.review_word_counts(load_sources(spark, source_dir).reviews)


REVIEW_ANSWER_LAG_SQL = r"""
SELECT strftime(review_creation_date, '%Y-%m') AS month, count(*) AS reviews, count(lag) AS parsed,
       count(*) - count(lag) AS unparsed, avg(lag) AS avg_lag_hours
FROM (
  SELECT review_creation_date,
         CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   AND try_strptime(replace(review_answer_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
              THEN (epoch(try_strptime(replace(review_answer_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S'))
                    - epoch(CAST(review_creation_date AS TIMESTAMP))) / 3600.0 END AS lag
  FROM shop_reviews WHERE review_creation_date IS NOT NULL) t
GROUP BY 1"""


def review_answer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review month: answer timestamps that parse and mean hours to answer."""
    return A.review_answer_lag(load_sources(spark, source_dir).reviews)


SELLER_REVIEW_SUMMARY_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
seller_orders AS (
  SELECT DISTINCT i.seller_id, o.order_id FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL),
valid AS (SELECT order_id, review_score FROM shop_reviews
          WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5)
SELECT s.seller_id, count(DISTINCT s.order_id) AS reviewed_orders, count(*) AS reviews,
       avg(v.review_score) AS avg_score, count(*) FILTER (WHERE v.review_score <= 2) / count(*) AS low_share
FROM seller_orders s JOIN valid v ON v.order_id = s.order_id GROUP BY s.seller_id"""


def seller_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per seller counted once per order: reviewed orders, mean score, low share."""
    s = load_sources(spark, source_dir)
    return A.seller_review_summary(s.orders, s.order_items, s.reviews)


CUSTOMER_STATE_REVENUE_TREND_SQL = "WITH " + q.CLEAN_ORDERS_CTE + ",\n" + CUSTOMER_STATE_CTE + f""",
monthly AS (
  SELECT c.customer_state, {UTC_MONTH} AS month,
         CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS revenue, count(DISTINCT o.order_id) AS orders
  FROM clean_orders o JOIN cstate c ON c.customer_id = o.customer_id
  JOIN shop_order_items i ON i.order_id = o.order_id
  GROUP BY 1, 2)
SELECT m.*, b.revenue AS previous_revenue, CAST(m.revenue - b.revenue AS DECIMAL(22,2)) AS change
FROM monthly m LEFT JOIN monthly b ON b.customer_state IS NOT DISTINCT FROM m.customer_state
 AND CAST(b.month || '-01' AS DATE) + INTERVAL 1 MONTH = CAST(m.month || '-01' AS DATE)"""


def customer_state_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly item revenue per customer state with month-over-month change."""
    s = load_sources(spark, source_dir)
    return A.customer_state_revenue_trend(s.orders, s.order_items, s.customers)


SELLER_DELIVERY_SCORECARD_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """,
pairs AS (
  SELECT i.seller_id, o.order_id, max(i.shipping_limit_date) AS lim,
         max(o.order_purchase_timestamp) AS purchased, max(o.order_status) AS status,
         max(o.order_delivered_carrier_date) AS carrier, max(o.order_delivered_customer_date) AS delivered,
         max(o.order_estimated_delivery_date) AS estimated
  FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL GROUP BY 1, 2),
totals AS (
  SELECT order_id, count(*) AS n_reviews, sum(review_score) AS score_sum FROM shop_reviews
  WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5 GROUP BY order_id),
flags AS (
  SELECT p.*, t.n_reviews, t.score_sum,
         coalesce(status = 'delivered' AND delivered IS NOT NULL AND estimated IS NOT NULL, false) AS was_delivered,
         coalesce(status = 'delivered' AND delivered IS NOT NULL AND estimated IS NOT NULL
                  AND delivered > estimated, false) AS late_delivery,
         coalesce(carrier > lim, false) AS late_dispatch
  FROM pairs p LEFT JOIN totals t ON t.order_id = p.order_id)
SELECT seller_id, strftime(purchased AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE was_delivered) AS delivered_orders,
       CASE WHEN count(*) FILTER (WHERE was_delivered) > 0
            THEN count(*) FILTER (WHERE late_delivery) / count(*) FILTER (WHERE was_delivered) END
         AS late_delivery_share,
       count(*) FILTER (WHERE late_dispatch) / count(*) AS late_dispatch_share,
       CAST(sum(score_sum) AS DOUBLE) / sum(n_reviews) AS avg_score
FROM flags GROUP BY 1, 2"""


def seller_delivery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: orders, late-delivery and late-dispatch shares, mean score."""
    s = load_sources(spark, source_dir)
    return A.seller_delivery_scorecard(s.orders, s.order_items, s.reviews)


CATEGORY_PRICE_BANDS_SQL = "WITH " + q.CLEAN_ORDERS_CTE + """
SELECT p.product_category_name,
       CASE WHEN i.price >= 500 THEN '[500,+)' WHEN i.price >= 200 THEN '[200,500)'
            WHEN i.price >= 100 THEN '[100,200)' WHEN i.price >= 50 THEN '[50,100)'
            WHEN i.price >= 0 THEN '[0,50)' END AS price_band,
       count(*) AS lines, count(DISTINCT o.order_id) AS orders,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS revenue
FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
JOIN shop_products p ON p.product_id = i.product_id
GROUP BY 1, 2"""


def category_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines, orders and revenue per product category and price band."""
    s = load_sources(spark, source_dir)
    return A.category_price_bands(s.orders, s.order_items, s.products)


MONTHLY_CATEGORY_SHARE_SQL = "WITH " + q.CLEAN_ORDERS_CTE + f""",
monthly AS (
  SELECT {UTC_MONTH} AS month, p.product_category_name,
         CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS revenue
  FROM clean_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  JOIN shop_products p ON p.product_id = i.product_id
  GROUP BY 1, 2),
shares AS (
  SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
                 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
  FROM monthly)
SELECT m.month, m.product_category_name, m.revenue, m.share, m.share - b.share AS share_change
FROM shares m LEFT JOIN shares b ON b.product_category_name IS NOT DISTINCT FROM m.product_category_name
 AND CAST(b.month || '-01' AS DATE) + INTERVAL 1 MONTH = CAST(m.month || '-01' AS DATE)"""


def monthly_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of monthly item revenue and its change from the month before."""
    s = load_sources(spark, source_dir)
    return A.monthly_category_share(s.orders, s.order_items, s.products)


ROUTE_DELIVERY_DELAY_SQL = "WITH " + DELIVERED_CTE + ",\n" + CUSTOMER_STATE_CTE + ",\n" + SELLER_STATE_CTE + """,
order_states AS (
  SELECT DISTINCT i.order_id, s.seller_state FROM shop_order_items i JOIN sstate s ON s.seller_id = i.seller_id),
routes AS (
  SELECT os.seller_state, c.customer_state, d.order_id, d.delay
  FROM delivered d JOIN cstate c ON c.customer_id = d.customer_id
  JOIN order_states os ON os.order_id = d.order_id)
SELECT seller_state, customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE delay > 0) AS late_orders,
       count(*) FILTER (WHERE delay > 0) / count(*) AS late_share,
       avg(delay) AS avg_delay_days
FROM routes GROUP BY 1, 2"""


def route_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery share and mean delay per seller-state to customer-state route."""
    s = load_sources(spark, source_dir)
    return A.route_delivery_delay(s.orders, s.order_items, s.customers, s.sellers)
