"""Analytic views over clean orders: customers, sellers, products, payments, reviews.

Every view starts from the same clean orders (null keys dropped, one row per
order, sale statuses only) and is built from joins and decomposable
aggregations, so Spark pre-aggregates map-side.  Lookups of one value per key
(a customer's person or state, a seller's state) are reduced to one row per
key before joining, so they never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import line_revenue, normalized_status, utc_date, utc_month
from ..session import materialize
from .cleaning import clean_orders
from .ranking import count_beyond, quintile_score

SECONDS_PER_DAY = 86400


# --- lookups --------------------------------------------------------------

def person_of_customer(customers: DataFrame) -> DataFrame:
    """(customer_id, customer_unique_id): one person per non-null customer id."""
    return (customers.filter(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
            .groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id")))


def state_of(df: DataFrame, key: str, state: str) -> DataFrame:
    """(key, state): one state per non-null key, a non-null one when there is any."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(state).alias(state))


def item_count() -> Column:
    """Number of item rows."""
    return F.count(F.lit(1)).alias("units")


def item_revenue() -> Column:
    """Summed line revenue of item rows."""
    return F.sum(line_revenue()).alias("revenue")


def clean_item_totals(orders: DataFrame, items: DataFrame, keys: list[str | Column], totals: list[Column],
                      *order_cols: str | Column) -> DataFrame:
    """``totals`` of the item rows of each clean order per ``keys``, with the requested order columns.

    The rows are added up before they meet their order, so an order that holds
    a large share of all items reaches the join as one row per distinct key.
    """
    per_order = items.groupBy("order_id", *keys)
    per_order = per_order.agg(*totals) if totals else per_order.agg(item_count()).drop("units")
    return clean_orders(orders).select("order_id", *order_cols).join(per_order, "order_id")


def _days_between(later: str | Column, earlier: str | Column) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(SECONDS_PER_DAY * 1_000_000.0)


# --- customers ------------------------------------------------------------

def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders with the person who placed them; orders of unknown customers drop out."""
    return (clean_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp")
            .join(person_of_customer(customers), "customer_id"))


def order_spend(items: DataFrame) -> DataFrame:
    """(order_id, order_spend): summed line revenue of each order's item rows, repeats included."""
    return (items.select("order_id", "price", "freight_value")
            .groupBy("order_id").agg(F.sum(line_revenue()).alias("order_spend")))


def customer_rfm_scores(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person, scored 1-5 by rank.

    A score is 1 + floor(5 * s / N) where s counts the people with a strictly
    worse value, so ties share a score.  Ranks come from ``count_beyond``,
    which never sorts all people in one task.
    """
    clean = clean_orders(orders)
    as_of = clean.agg(F.max("order_purchase_timestamp")).scalar()
    people = materialize(
        person_orders(orders, customers)
        .join(order_spend(items), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
             F.count_distinct("order_id").alias("frequency"),
             F.coalesce(F.sum("order_spend"), F.lit(0)).cast("decimal(21,2)").alias("monetary"))
        .withColumn("recency_days",
                    F.floor((F.unix_micros(as_of) - F.unix_micros("last_purchase"))
                            / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int")))
    population = people.agg(F.count(F.lit(1))).scalar()
    scored = people
    for value, larger_is_worse, score in (("recency_days", True, "r_score"),
                                          ("frequency", False, "f_score"),
                                          ("monetary", False, "m_score")):
        ranks = count_beyond(people, value, larger_is_worse).withColumnRenamed(value, "_value")
        on = scored[value].eqNullSafe(ranks["_value"])
        scored = scored.join(ranks, on)
        scored = (scored.withColumn(score, quintile_score(F.col("worse"), population))
                  .drop("worse", "_value"))
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def cohort_retention_monthly(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: cohort size, active people, retention."""
    months = (person_orders(orders, customers)
              .filter(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id",
                      F.trunc(utc_date("order_purchase_timestamp"), "month").alias("month"))
              .distinct())
    # Windows here run over one person's months, or one cohort's offsets: small by construction.
    person = Window.partitionBy("customer_unique_id")
    active = (months.withColumn("cohort_month", F.min("month").over(person))
              .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    # Every member buys in the cohort month itself, so offset 0 counts the whole cohort.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "month_offset",
                    "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).cast("double").alias("retention")))


def repeat_buyers(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """People with two or more clean orders: first and last purchase, item spend."""
    return (person_orders(orders, customers).join(order_spend(items), "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.sum("order_spend").cast("decimal(21,2)").alias("spent"))
            .filter(F.col("orders") >= 2))


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person and ZIP prefix: first and last purchase there, orders, and whether it is current."""
    people = (customers.filter(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
              .select("customer_id", "customer_unique_id", "customer_zip_code_prefix").distinct())
    spans = (clean_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp")
             .join(people, "customer_id")
             .groupBy("customer_unique_id", "customer_zip_code_prefix")
             .agg(F.min("order_purchase_timestamp").alias("first_seen"),
                  F.max("order_purchase_timestamp").alias("last_seen"),
                  F.count_distinct("order_id").alias("orders")))
    # One row per person and ZIP: a person's window holds only their ZIP prefixes.
    latest = F.max("last_seen").over(Window.partitionBy("customer_unique_id"))
    return (spans.withColumn("_latest", latest)
            .withColumn("is_current", F.coalesce(F.col("last_seen") == F.col("_latest"), F.lit(False)))
            .select("customer_unique_id", "customer_zip_code_prefix", "first_seen", "last_seen",
                    "orders", "is_current"))


# --- sellers and products -------------------------------------------------

def seller_daily_running_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item revenue per seller and UTC purchase day, with the seller's running total.

    The running window runs over one row per seller-day, so even a seller with
    a large share of all lines contributes only as many rows as it has days.
    """
    daily = (clean_item_totals(orders, items, ["seller_id"], [item_revenue()], utc_date("order_purchase_timestamp").alias("day"))
             .groupBy("seller_id", "day")
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(21,2)").alias("day_revenue")))
    to_date = Window.partitionBy("seller_id").orderBy(F.col("day").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(to_date).cast("decimal(31,2)"))


def seller_dispatch_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: orders, orders handed to the carrier after the latest shipping limit, share."""
    pairs = (clean_item_totals(orders, items, ["seller_id"], [F.max("shipping_limit_date").alias("limit")],
                               F.col("order_delivered_carrier_date").alias("carrier"))
             .filter(F.col("carrier").isNotNull()))
    late = F.coalesce(F.col("carrier") > F.col("limit"), F.lit(False))
    return (pairs.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"))
            .withColumn("late_share", (F.col("late_orders") / F.col("orders")).cast("double")))


def seller_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum of line revenue per seller over clean orders; sellers with no valued line drop out."""
    return (clean_item_totals(orders, items, ["seller_id"], [item_revenue()])
            .groupBy("seller_id").agg(F.sum("revenue").cast("decimal(21,2)").alias("revenue"))
            .filter(F.col("revenue").isNotNull()))


def seller_rank_in_state(orders: DataFrame, items: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    """Sellers ranked by item revenue within each of their states; ranks up to ``k`` (ties kept).

    The ``rank() <= k`` filter lets Spark keep only the top ``k`` per state in
    every task before the shuffle.
    """
    states = sellers.filter(F.col("seller_id").isNotNull()).select("seller_id", "seller_state").distinct()
    ranked = (seller_revenue(orders, items).join(states, "seller_id")
              .withColumn("rank", F.rank().over(Window.partitionBy("seller_state")
                                                .orderBy(F.col("revenue").desc())).cast("int")))
    return ranked.filter(F.col("rank") <= k).select("seller_state", "seller_id", "revenue", "rank")


def product_rank_in_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                             k: int = 10) -> DataFrame:
    """Products ranked by units sold within their category; ranks up to ``k`` (ties kept)."""
    units = (clean_item_totals(orders, items, ["product_id"], [item_count()]).filter(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("units").alias("units")))
    ranked = (units.join(products.select("product_id", "product_category_name"), "product_id")
              .withColumn("rank", F.rank().over(Window.partitionBy("product_category_name")
                                                .orderBy(F.col("units").desc())).cast("int")))
    return ranked.filter(F.col("rank") <= k).select("product_category_name", "product_id", "units", "rank")


def category_pair_cooccurrence(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Unordered pairs of categories bought in the same clean order, with order counts.

    Each order contributes its distinct categories only, so the pairs per
    order are bounded by the size of the category list, not by its items.
    """
    cats = (clean_item_totals(orders, items, ["product_id"], [])
            .join(products.select("product_id", "product_category_name"), "product_id")
            .filter(F.col("product_category_name").isNotNull())
            .select("order_id", F.col("product_category_name").alias("category")).distinct())
    a, b = cats.alias("a"), cats.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.category") < F.col("b.category")))
    return (pairs.groupBy(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"))
            .agg(F.count(F.lit(1)).alias("orders")))


def monthly_revenue_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue, units and orders per UTC purchase month and category, no review join."""
    return (clean_item_totals(orders, items, ["product_id"], [item_count(), item_revenue()],
                              utc_month("order_purchase_timestamp").alias("month"))
            .join(products.select("product_id", "product_category_name"), "product_id")
            .groupBy("month", "product_category_name")
            .agg(F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(21,2)").alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def freight_share_by_route(orders: DataFrame, items: DataFrame, customers: DataFrame,
                           sellers: DataFrame) -> DataFrame:
    """Freight as a share of price plus freight per seller-state to customer-state route.

    Amounts are added up before every join, so a busy order, customer or seller
    meets its state as few rows.
    """
    amounts = [F.sum(c).alias(c) for c in ("units", "freight_value", "price")]
    valued = items.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    rows = (clean_item_totals(orders, valued, ["seller_id"], [item_count(), *amounts[1:]], "customer_id")
            .groupBy("customer_id", "seller_id").agg(*amounts)
            .join(state_of(customers, "customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state", "seller_id").agg(*amounts)
            .join(state_of(sellers, "seller_id", "seller_state"), "seller_id"))
    return (rows.groupBy("seller_state", "customer_state")
            .agg(F.sum("units").alias("items"),
                 F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
                 F.sum("price").cast("decimal(20,2)").alias("price"))
            .withColumn("freight_share",
                        F.when((F.col("price") + F.col("freight")) != 0,
                               (F.col("freight") / (F.col("price") + F.col("freight"))).cast("double"))))


# --- orders and delivery --------------------------------------------------

def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders per UTC purchase month and normalized status."""
    return (orders.filter(F.col("order_id").isNotNull())
            .groupBy(utc_month("order_purchase_timestamp").alias("month"),
                     normalized_status("order_status").alias("status"))
            .agg(F.count_distinct("order_id").alias("orders")))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Clean delivered orders with both the delivery and the estimated date."""
    return (clean_orders(orders)
            .filter((F.col("order_status") == "delivered")
                    & F.col("order_delivered_customer_date").isNotNull()
                    & F.col("order_estimated_delivery_date").isNotNull()))


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Late share and mean delay in days versus the estimate, per customer state."""
    rows = (delivered_orders(orders)
            .withColumn("delay", _days_between("order_delivered_customer_date",
                                               "order_estimated_delivery_date"))
            .join(state_of(customers, "customer_id", "customer_state"), "customer_id"))
    return (rows.groupBy("customer_state")
            .agg(F.count_distinct("order_id").alias("delivered_orders"),
                 F.count_if(F.col("delay") > 0).alias("late_orders"),
                 F.avg("delay").alias("avg_delay_days"))
            .withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))
            .select("customer_state", "delivered_orders", "late_orders", "late_share", "avg_delay_days"))


def lateness_bucket(days_late: Column) -> Column:
    """'on_time' for no days late, else '1-3', '4-7', '8-14' or '15+'."""
    return (F.when(days_late <= 0, "on_time").when(days_late <= 3, "1-3").when(days_late <= 7, "4-7")
            .when(days_late <= 14, "8-14").otherwise("15+"))


def valid_review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: valid review rows (score 1-5, repeats included), their score sum and low ones.

    Reduced to one row per order before any join, so an order with many
    reviews never lands whole in one join task.
    """
    return (reviews.filter(F.col("order_id").isNotNull() & F.col("review_score").between(1, 5))
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("review_score").alias("score_sum"),
                 F.count_if(F.col("review_score") <= 2).alias("n_low")))


def review_score_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score of delivered orders by days late against the estimate."""
    days_late = F.ceil(_days_between("order_delivered_customer_date", "order_estimated_delivery_date"))
    delivered = delivered_orders(orders).select("order_id", lateness_bucket(days_late).alias("bucket"))
    return (delivered.join(valid_review_totals(reviews), "order_id", "left")
            .groupBy("bucket")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("reviews"),
                 (F.sum("score_sum") / F.sum("n_reviews")).cast("double").alias("avg_score")))


# --- payments -------------------------------------------------------------

def installments_by_payment_type(payments: DataFrame) -> DataFrame:
    """Payments, value and mean value per payment type and instalment count."""
    return (payments.groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("payment_value").cast("decimal(20,2)").alias("value"),
                 F.avg(F.col("payment_value").cast("double")).alias("avg_value")))


def payment_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and value per UTC purchase month and type, with the type's share of the month."""
    mix = (clean_orders(orders).select("order_id", utc_month("order_purchase_timestamp").alias("month"))
           .join(payments.groupBy("order_id", "payment_type")
                 .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value")), "order_id")
           .groupBy("month", "payment_type")
           .agg(F.sum("payments").alias("payments"),
                F.sum("value").cast("decimal(20,2)").alias("value")))
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return mix.withColumn("value_share",
                          F.when(month_total != 0, (F.col("value") / month_total).cast("double")))


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Clean orders whose paid total is missing or differs from their items' price plus freight."""
    item_totals = (items.groupBy("order_id")
                   .agg(F.sum(line_revenue()).cast("decimal(21,2)").alias("items_total")))
    paid_totals = (payments.groupBy("order_id")
                   .agg(F.sum("payment_value").cast("decimal(20,2)").alias("paid_total")))
    rows = (clean_orders(orders).select("order_id")
            .join(item_totals, "order_id", "left")
            .join(paid_totals, "order_id", "left"))
    return (rows.filter(F.col("items_total").isNull() | F.col("paid_total").isNull()
                        | (F.col("items_total") != F.col("paid_total")))
            .withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(22,2)")))


# --- reviews --------------------------------------------------------------

WORD_SEPARATORS = r"[^\p{L}\p{Nd}]+"


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Word frequencies over review messages, lower-cased; a word is a run of letters and digits."""
    words = reviews.select(F.split(F.lower("review_comment_message"), WORD_SEPARATORS).alias("words"))
    # A word's first place in its review counts the review, so one small shuffle of sums does both counts.
    marked = F.transform("words", lambda w, i: F.struct(
        w.alias("word"), (F.array_position("words", w) == i + 1).alias("first")))
    return (words.select(F.inline(marked)).filter(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("reviews")))


ANSWER_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def answer_hours_after(created: Column, answer: Column) -> Column:
    """Hours from creation-date midnight UTC to a parsed answer time; null when it does not parse.

    The answer is read as UTC wall-clock time from its digits, so the session
    time zone plays no part.
    """
    text = F.regexp_replace(answer, "T", " ")
    valid = answer.rlike(ANSWER_PATTERN) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    day = F.unix_date(F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    clock = (F.substring(text, 12, 2).cast("int") * 3600 + F.substring(text, 15, 2).cast("int") * 60
             + F.substring(text, 18, 2).cast("int"))
    hours = ((day - F.unix_date(created)) * 86400 + clock) / F.lit(3600.0)
    return F.when(valid, hours)


def review_answer_lag(reviews: DataFrame) -> DataFrame:
    """Per review month: reviews, answers that parse, and mean hours to answer."""
    lag = answer_hours_after(F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return (reviews.filter(F.col("review_creation_date").isNotNull())
            .select(F.date_format("review_creation_date", "yyyy-MM").alias("month"), lag.alias("lag"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("lag").alias("parsed"),
                 F.avg("lag").alias("avg_lag_hours"))
            .withColumn("unparsed", F.col("reviews") - F.col("parsed"))
            .select("month", "reviews", "parsed", "unparsed", "avg_lag_hours"))


# --- further views ----------------------------------------------------------

def seller_review_summary(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: reviews of its clean orders, each review counted once per seller.

    The gold seller summary averages scores over item-by-review rows, so an
    order with many lines weighs more; here a review counts once for every
    seller in its order.  low_share is the share of valid scores of 2 or less.
    """
    seller_orders = clean_item_totals(orders, items, ["seller_id"], []).filter(F.col("seller_id").isNotNull())
    return (seller_orders.join(valid_review_totals(reviews), "order_id")
            .groupBy("seller_id")
            .agg(F.count_distinct("order_id").alias("reviewed_orders"),
                 F.sum("n_reviews").alias("reviews"),
                 (F.sum("score_sum") / F.sum("n_reviews")).cast("double").alias("avg_score"),
                 (F.sum("n_low") / F.sum("n_reviews")).cast("double").alias("low_share")))


def month_before(value: str, group: str) -> Column:
    """``value`` of the same group in the calendar month before ``month`` ('YYYY-MM'); null without one."""
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    before = Window.partitionBy(group).orderBy(number).rangeBetween(-1, -1)
    return F.when(F.col("month").isNotNull(), F.max(value).over(before))


def customer_state_revenue_trend(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly item revenue per customer state, with the previous month's revenue and the change.

    Only the calendar month before counts as the previous one; after a month
    without revenue, and for orders without a date, there is none.
    """
    monthly = (clean_item_totals(orders, items, [], [item_revenue()], "customer_id",
                                 utc_month("order_purchase_timestamp").alias("month"))
               .groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
               .join(state_of(customers, "customer_id", "customer_state"), "customer_id")
               .groupBy("customer_state", "month")
               .agg(F.sum("revenue").cast("decimal(21,2)").alias("revenue"), F.sum("orders").alias("orders")))
    return (monthly.withColumn("previous_revenue", month_before("revenue", "customer_state"))
            .withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(22,2)")))


def seller_delivery_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and UTC purchase month: orders, late deliveries, late dispatches, mean score.

    A (seller, order) pair is one row: delivered late when the customer got
    it after the estimate, dispatched late when the carrier took it after the
    latest shipping limit of that seller's lines.  Review scores (1-5) are
    reduced to one row per order before the join and count once per seller.
    """
    order_cols = {"order_purchase_timestamp": "purchased", "order_status": "status",
                  "order_delivered_carrier_date": "carrier", "order_delivered_customer_date": "delivered",
                  "order_estimated_delivery_date": "estimated"}
    pairs = (clean_item_totals(orders, items, ["seller_id"], [F.max("shipping_limit_date").alias("limit")],
                               *[F.col(c).alias(name) for c, name in order_cols.items()])
             .filter(F.col("seller_id").isNotNull()))
    was_delivered = ((F.col("status") == "delivered") & F.col("delivered").isNotNull()
                     & F.col("estimated").isNotNull())
    late_delivery = was_delivered & (F.col("delivered") > F.col("estimated"))
    late_dispatch = F.coalesce(F.col("carrier") > F.col("limit"), F.lit(False))
    return (pairs.join(valid_review_totals(reviews), "order_id", "left")
            .groupBy("seller_id", utc_month("purchased").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(was_delivered).alias("delivered_orders"),
                 F.try_divide(F.count_if(late_delivery), F.count_if(was_delivered)).cast("double")
                 .alias("late_delivery_share"),
                 (F.count_if(late_dispatch) / F.count(F.lit(1))).cast("double").alias("late_dispatch_share"),
                 (F.sum("score_sum") / F.sum("n_reviews")).cast("double").alias("avg_score")))


# Lower edges of the price bands used by ``category_price_bands``.
PRICE_BAND_EDGES = (0, 50, 100, 200, 500)


def price_band(price: Column, edges: tuple[int, ...] = PRICE_BAND_EDGES) -> Column:
    """'[lo,hi)' band of a price, '[last,+)' above the last edge, null for a null or negative price."""
    band = F.lit(None).cast("string")
    bounds = list(edges) + [None]
    for lo, hi in reversed(list(zip(bounds, bounds[1:]))):
        label = f"[{lo},{hi})" if hi is not None else f"[{lo},+)"
        test = price >= lo if hi is None else (price >= lo) & (price < hi)
        band = F.when(test, F.lit(label)).otherwise(band)
    return band


def category_price_bands(orders: DataFrame, items: DataFrame, products: DataFrame,
                         edges: tuple[int, ...] = PRICE_BAND_EDGES) -> DataFrame:
    """Item lines, orders and line revenue per product category and price band, over clean orders."""
    return (clean_item_totals(orders, items, ["product_id", price_band(F.col("price"), edges).alias("price_band")],
                              [item_count(), item_revenue()])
            .join(products.select("product_id", "product_category_name"), "product_id")
            .groupBy("product_category_name", "price_band")
            .agg(F.sum("units").alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("revenue").cast("decimal(21,2)").alias("revenue")))


def monthly_category_share(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of monthly item revenue, and the change from the calendar month before.

    Built on ``monthly_revenue_by_category``; both windows run over small
    groups: the categories of one month, and the months of one category.
    """
    monthly = monthly_revenue_by_category(orders, items, products)
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    share = F.try_divide(F.col("revenue"), month_total).cast("double")
    return (monthly.select("month", "product_category_name", "revenue", share.alias("share"))
            .withColumn("share_change", F.col("share") - month_before("share", "product_category_name")))


def route_delivery_delay(orders: DataFrame, items: DataFrame, customers: DataFrame,
                         sellers: DataFrame) -> DataFrame:
    """Late-delivery share and mean delay per seller-state to customer-state route.

    Delivered clean orders with both dates; an order counts once on every
    distinct route its item lines take (one seller state per seller, one
    customer state per customer, as in ``freight_share_by_route``).
    """
    delivered = (delivered_orders(orders)
                 .select("order_id", "customer_id",
                         _days_between("order_delivered_customer_date", "order_estimated_delivery_date")
                         .alias("delay"))
                 .join(state_of(customers, "customer_id", "customer_state"), "customer_id"))
    order_seller_states = (items.select("order_id", "seller_id")
                           .join(state_of(sellers, "seller_id", "seller_state"), "seller_id")
                           .select("order_id", "seller_state").distinct())
    routes = delivered.join(order_seller_states, "order_id")
    return (routes.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(F.col("delay") > 0).alias("late_orders"),
                 F.avg("delay").alias("avg_delay_days"))
            .withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))
            .select("seller_state", "customer_state", "delivered_orders", "late_orders", "late_share",
                    "avg_delay_days"))
