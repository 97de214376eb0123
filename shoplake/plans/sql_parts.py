"""Common table expressions shared by the expected-result SQL of several jobs.

They restate the business rules in SQL over the raw extract views, so each
job's expected-result query can be read on its own.  The surviving copy of a
repeated order is the smallest in column order, nulls first, as in
``operators.cleaning.dedupe``.
"""

ORDER_COLS = ("order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
              "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date")

# One row per order_id (null keys dropped first), smallest copy first.
DEDUPED_ORDERS_CTE = f"""deduped_orders AS (
  SELECT {ORDER_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      customer_id NULLS FIRST, order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST,
      order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
      order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST) AS rn
    FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) d
  WHERE rn = 1)"""

# Clean orders: deduplicated, then sale statuses only.
CLEAN_ORDERS_CTE = DEDUPED_ORDERS_CTE + """,
clean_orders AS (
  SELECT * FROM deduped_orders WHERE order_status IN ('delivered', 'shipped'))"""

WIDE_CTE = CLEAN_ORDERS_CTE + """,
wide AS (
  SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         s.seller_zip_code_prefix, s.seller_city, s.seller_state,
         r.review_score, r.review_comment_title, r.review_comment_message, r.review_creation_date,
         r.review_answer_timestamp
  FROM clean_orders o
  JOIN shop_order_items i ON i.order_id = o.order_id
  JOIN shop_reviews r ON r.order_id = o.order_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
  JOIN shop_products p ON p.product_id = i.product_id
  JOIN shop_sellers s ON s.seller_id = i.seller_id)"""

PAYMENT_SUMMARY_CTE = """payment_summary AS (
  SELECT order_id, sum(payment_value) AS total_pago,
         CAST(sum(payment_installments) AS BIGINT) AS quantidade_parcelas,
         list_sort(list_distinct(list(payment_type))) AS formas_pagamento_utilizadas
  FROM shop_payments GROUP BY order_id)"""

PAID_CTE = WIDE_CTE + ",\n" + PAYMENT_SUMMARY_CTE + """,
paid AS (
  SELECT w.*, p.total_pago FROM wide w JOIN payment_summary p ON p.order_id = w.order_id)"""


def half_up_money_mean(expr: str, dtype: str) -> str:
    """Exact mean of a non-negative 2-place decimal, rounded half up to 2 places."""
    return (f"CASE WHEN count({expr}) > 0 THEN CAST(((2 * CAST(sum({expr}) * 100 AS HUGEINT) + count({expr}))"
            f" // (2 * count({expr}))) * 0.01 AS {dtype}) END")


def half_up_int_mean_cents(expr: str) -> str:
    """Mean of a non-negative integer column in hundredths, rounded half up."""
    return f"((200 * sum({expr}) + count({expr})) // (2 * count({expr})))"


CUSTOMER_SUMMARY_DEF = f"""customer_summary AS (
  SELECT customer_id, customer_city, customer_state,
         count(order_id) AS total_orders,
         CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS total_revenue,
         {half_up_money_mean('price + freight_value', 'DECIMAL(12,2)')} AS avg_order_value,
         CASE WHEN count(review_score) > 0 AND {half_up_int_mean_cents('review_score')} < 1000
              THEN CAST({half_up_int_mean_cents('review_score')} * 0.01 AS DECIMAL(3,2)) END AS avg_review_score
  FROM paid GROUP BY customer_id, customer_city, customer_state)"""

PRODUCT_SUMMARY_DEF = f"""product_summary AS (
  SELECT product_category_name,
         count(order_item_id) AS total_units_sold,
         CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS total_revenue,
         count(DISTINCT order_id) AS total_orders,
         {half_up_money_mean('freight_value', 'DECIMAL(11,2)')} AS avg_freight_value
  FROM paid GROUP BY product_category_name)"""

SELLER_SUMMARY_DEF = f"""seller_summary AS (
  SELECT seller_id, seller_city, seller_state,
         count(DISTINCT order_id) AS total_orders,
         CAST(sum(total_pago) AS DECIMAL(30,2)) AS total_revenue,
         CASE WHEN count(review_score) > 0
              THEN CAST({half_up_int_mean_cents('review_score')} AS DOUBLE) / 100 END AS avg_review_score
  FROM paid GROUP BY seller_id, seller_city, seller_state)"""

CUSTOMER_SUMMARY_CTE = PAID_CTE + ",\n" + CUSTOMER_SUMMARY_DEF
PRODUCT_SUMMARY_CTE = PAID_CTE + ",\n" + PRODUCT_SUMMARY_DEF
SELLER_SUMMARY_CTE = PAID_CTE + ",\n" + SELLER_SUMMARY_DEF
GOLD_CTE = PAID_CTE + ",\n" + CUSTOMER_SUMMARY_DEF + ",\n" + PRODUCT_SUMMARY_DEF + ",\n" + SELLER_SUMMARY_DEF


def half_even_cents(cents: str, divisor: str) -> str:
    """cents / divisor rounded half to even, in cents (non-negative integers)."""
    q, r = f"({cents}) // ({divisor})", f"({cents}) % ({divisor})"
    return (f"(CASE WHEN 2 * {r} > ({divisor}) THEN {q} + 1 "
            f"WHEN 2 * {r} = ({divisor}) THEN {q} + ({q}) % 2 ELSE {q} END)")
