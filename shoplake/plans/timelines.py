"""Jobs over the course of time: price changes, orders under way, second purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import timelines
from ..sources.raw import load_sources

ITEM_PRICE_CHANGES_SQL = """
WITH bought AS (SELECT order_id, min(order_purchase_timestamp) AS purchased_at FROM shop_orders GROUP BY order_id),
sold AS (SELECT i.order_id, order_item_id, product_id, price, purchased_at FROM shop_order_items i
         JOIN bought b ON b.order_id = i.order_id
         WHERE product_id IS NOT NULL AND price IS NOT NULL AND purchased_at IS NOT NULL),
moments AS (SELECT product_id, purchased_at, max(price) AS highest FROM sold GROUP BY ALL)
SELECT s.order_id, s.order_item_id, s.product_id, s.price, s.purchased_at, m.purchased_at AS previous_at,
       m.highest AS previous_price, s.price - m.highest AS price_change
FROM sold s ASOF LEFT JOIN moments m ON m.product_id = s.product_id AND m.purchased_at < s.purchased_at"""


def item_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item sold with the last earlier price of its product, to follow rises and cuts."""
    src = load_sources(spark, source_dir)
    return timelines.price_changes(src.orders, src.order_items)


# Counts, for the start of each trip, the trips of the seller that are under way then.
SELLER_PEAK_IN_TRANSIT_SQL = """
WITH trips AS (SELECT order_id, min(order_delivered_carrier_date) AS t0, min(order_delivered_customer_date) AS t1
               FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
sold AS (SELECT DISTINCT seller_id, t.* FROM trips t JOIN shop_order_items i ON i.order_id = t.order_id
         WHERE seller_id IS NOT NULL AND t1 > t0),
levels AS (SELECT a.seller_id, a.t0, count(DISTINCT b.order_id) AS n FROM sold a
           JOIN sold b ON b.seller_id = a.seller_id AND b.t0 <= a.t0 AND b.t1 > a.t0 GROUP BY a.seller_id, a.t0),
peaks AS (SELECT seller_id, n, t0, row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, t0) AS place FROM levels)
SELECT p.seller_id, s.orders, p.n AS peak_orders, p.t0 AS peak_start
FROM peaks p JOIN (SELECT seller_id, count(*) AS orders FROM sold GROUP BY seller_id) s ON s.seller_id = p.seller_id
WHERE place = 1"""


def seller_peak_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest number of orders each seller had under way at once, and when, to plan carrier capacity."""
    src = load_sources(spark, source_dir)
    return timelines.peak_in_transit(src.orders, src.order_items)


SECOND_PURCHASE_CURVE_SQL = """
WITH sales AS (SELECT order_id, customer_id, order_purchase_timestamp AS t FROM shop_orders
               WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
                 AND order_status IN ('delivered', 'shipped')
               QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp, customer_id) = 1),
people AS (SELECT customer_id, min(customer_unique_id) AS person FROM shop_customers
           WHERE customer_unique_id IS NOT NULL GROUP BY customer_id),
known AS (SELECT person, t FROM sales JOIN people ON people.customer_id = sales.customer_id),
firsts AS (SELECT list_sort(list(t)) AS ts FROM known GROUP BY person),
waits AS (SELECT len(ts) > 1 AS again, CAST(floor((epoch(CASE WHEN len(ts) > 1 THEN ts[2] ELSE (SELECT max(t) FROM known) END)
                                                   - epoch(ts[1])) / 86400) AS INT) AS day FROM firsts),
days AS (SELECT day, count(*) AS bought_again, (SELECT count(*) FROM waits w WHERE w.day >= waits.day) AS at_risk
         FROM waits WHERE again GROUP BY day)
SELECT day, at_risk, bought_again, product(1 - bought_again / at_risk) OVER (ORDER BY day) AS share_waiting FROM days"""


def second_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long first-time buyers take to buy again, counting fairly those who have not done so yet."""
    src = load_sources(spark, source_dir)
    return timelines.second_purchases(src.orders, src.customers)
