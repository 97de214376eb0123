"""Hand-checkable example: every figure below can be recomputed on paper.

The rows are made up for the test.  They hold a repeated order, an order with
a null key, a status in other case, an unpaid order, an unreviewed order, an
order with two reviews and a product without a category.
"""

from decimal import Decimal as D

import pytest

from shoplake.operators import cleaning, gold, report, silver
from shoplake.sources.schemas import SOURCE_SCHEMAS


def frame(spark, source, rows, fields):
    schema = SOURCE_SCHEMAS[source]
    full = [tuple(dict(zip(fields, r)).get(f, None) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def example(spark):
    orders = frame(spark, "orders", [
        ("o1", "c1", "delivered"), ("o1", "c1", "delivered"), ("o2", "c1", "shipped"),
        ("o3", "c2", "delivered"), ("o4", "c2", "canceled"), ("o5", None, "delivered"),
        (None, "c2", "delivered"), ("o6", "c2", "delivered"), ("o7", "c3", "delivered"),
        ("o8", "c3", "Delivered")], ["order_id", "customer_id", "order_status"])
    items = frame(spark, "order_items", [
        ("o1", 1, "p1", "s1", D("100.00"), D("10.00")), ("o1", 2, "p2", "s2", D("50.00"), D("5.00")),
        ("o2", 1, "p1", "s1", D("20.00"), D("2.01")), ("o3", 1, "p3", "s2", D("30.00"), D("3.00")),
        ("o4", 1, "p1", "s1", D("999.00"), D("9.00")), ("o5", 1, "p1", "s1", D("999.00"), D("9.00")),
        ("o6", 1, "p1", "s1", D("40.00"), D("4.00")), ("o7", 1, "p2", "s1", D("60.00"), D("6.00")),
        ("o8", 1, "p1", "s1", D("999.00"), D("9.00"))],
        ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"])
    customers = frame(spark, "customers", [
        ("c1", "u1", "01001", "santos", "SP"), ("c2", "u1", "20010", "niteroi", "RJ"),
        ("c3", "u2", "01002", "santos", "SP")],
        ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"])
    products = frame(spark, "products", [("p1", "toys"), ("p2", "books"), ("p3", None)],
                     ["product_id", "product_category_name"])
    sellers = frame(spark, "sellers", [("s1", "campinas", "SP"), ("s2", "curitiba", "PR")],
                    ["seller_id", "seller_city", "seller_state"])
    payments = frame(spark, "payments", [
        ("o1", 1, "credit_card", 3, D("145.00")), ("o1", 2, "voucher", 1, D("10.00")),
        ("o1", 3, "voucher", 1, D("10.00")), ("o2", 1, "boleto", 1, D("22.01")),
        ("o3", 1, "credit_card", 2, D("33.00")), ("o6", 1, "boleto", 1, D("44.00"))],
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"])
    reviews = frame(spark, "reviews", [
        ("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 2), ("r4", "o3", None), ("r5", "o4", 1),
        ("r6", "o5", 1), ("r7", "o7", 3), ("r8", "o8", 1)], ["review_id", "order_id", "review_score"])
    wide = silver.consolidate_orders(orders, items, customers, products, sellers, reviews)
    pay = silver.summarize_payments(payments)
    paid = silver.paid_rows(wide, pay)
    return {"orders": orders, "items": items, "sellers": sellers, "wide": wide, "pay": pay,
            "customers": gold.customer_summary(paid), "products": gold.product_summary(paid),
            "sellers_g": gold.seller_summary(paid)}


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_clean_orders(example):
    assert sorted(r.order_id for r in cleaning.clean_orders(example["orders"]).collect()) == \
        ["o1", "o2", "o3", "o6", "o7"]


def test_wide_table_multiplies_by_reviews_and_drops_unreviewed(example):
    ids = sorted(r.order_id for r in example["wide"].collect())
    assert ids == ["o1", "o1", "o1", "o1", "o2", "o3", "o7"]
    assert len(example["wide"].columns) == 35


def test_payment_summary_sums_instalments(example):
    assert rows(example["pay"], "order_id", "total_pago", "quantidade_parcelas", "formas_pagamento_utilizadas") == \
        sorted([("o1", D("165.00"), 5, ["credit_card", "voucher"]), ("o2", D("22.01"), 1, ["boleto"]),
                ("o3", D("33.00"), 2, ["credit_card"]), ("o6", D("44.00"), 1, ["boleto"])], key=repr)


def test_customer_summary_counts_rows(example):
    assert rows(example["customers"], "*") == sorted([
        ("c1", "santos", "SP", 5, D("352.01"), D("70.40"), D("4.00")),
        ("c2", "niteroi", "RJ", 1, D("33.00"), D("33.00"), None)], key=repr)


def test_product_summary_keeps_null_category(example):
    assert rows(example["products"], "*") == sorted([
        ("toys", 3, D("242.01"), 2, D("7.34")), ("books", 2, D("110.00"), 1, D("5.00")),
        (None, 1, D("33.00"), 1, D("3.00"))], key=repr)


def test_seller_summary_adds_order_payment_per_row(example):
    assert rows(example["sellers_g"], "*") == sorted([
        ("s1", "campinas", "SP", 2, D("352.01"), 3.67), ("s2", "curitiba", "PR", 2, D("363.00"), 4.5)], key=repr)


def test_headline_figures(example):
    assert report.total_customers(example["customers"]).first()[0] == 2
    assert report.total_revenue(example["customers"]).first()[0] == D("385.01")
    top = [(r.rank, r.product_category_name) for r in report.top_categories(example["products"]).collect()]
    assert top == [(1, "toys"), (2, "books"), (3, None)]
    assert [tuple(r) for r in report.top_states(example["customers"]).collect()] == [("SP", 5)]
    assert report.top_sellers(example["sellers_g"]).count() == 0
    best = report.top_sellers(example["sellers_g"], min_orders=2).first()
    assert best.seller_id == "s2" and best.media_pedido == D("181.5")


def test_executive_summary(example):
    out = {(r.metric, r.rank): (r.label, r.value) for r in
           report.executive_summary(example["customers"], example["products"], example["sellers_g"],
                                    min_orders=2).collect()}
    assert out == {("total_customers", 1): (None, D("2.00")), ("total_revenue", 1): (None, D("385.01")),
                   ("top_category", 1): ("toys", D("242.01")), ("top_category", 2): ("books", D("110.00")),
                   ("top_category", 3): (None, D("33.00")), ("top_state", 1): ("SP", D("5.00")),
                   ("top_seller", 1): ("s2", D("181.50"))}


def test_seller_sales_without_review_join(example):
    out = rows(gold.seller_sales(example["orders"], example["items"], example["sellers"]), "*")
    assert out == sorted([("s1", 4, D("242.01"), 4, D("5.50")), ("s2", 2, D("88.00"), 2, D("4.00"))], key=repr)


def test_dedupe_is_deterministic_and_order_independent(spark, example):
    conflict = example["orders"].unionByName(frame(spark, "orders", [("o6", "c2", "canceled")],
                                                   ["order_id", "customer_id", "order_status"]))
    a = rows(cleaning.dedupe(conflict, ["order_id"]), "*")
    b = rows(cleaning.dedupe(conflict.repartition(7), ["order_id"]), "*")
    assert a == b
    assert ("o6", "c2", "canceled") in [r[:3] for r in a]


def test_null_price_leaves_revenue_but_not_counts(spark):
    # Made-up paid rows: one line has no price.
    rows = spark.createDataFrame(
        [("o1", 1, "toys", D("10.00"), D("1.00"), 5, "c1", "x", "SP"),
         ("o2", 1, "toys", None, D("2.00"), 4, "c1", "x", "SP")],
        "order_id string, order_item_id int, product_category_name string, price decimal(10,2), "
        "freight_value decimal(10,2), review_score int, customer_id string, customer_city string, "
        "customer_state string")
    p = gold.product_summary(rows).first()
    assert (p.total_units_sold, p.total_revenue, p.total_orders, p.avg_freight_value) == (2, D("11.00"), 2, D("1.50"))
    c = gold.customer_summary(rows).first()
    assert (c.total_orders, c.total_revenue, c.avg_order_value) == (2, D("11.00"), D("11.00"))


def test_mean_score_of_ten_or_more_is_null(spark):
    # Made-up rows with scores outside the intended 1-5 range.
    rows = spark.createDataFrame(
        [("o1", 10, "c1", D("1.00"), D("0.00")), ("o2", 11, "c1", D("1.00"), D("0.00")),
         ("o3", 3, "c2", D("1.00"), D("0.00")), ("o4", 4, "c2", D("1.00"), D("0.00"))],
        "order_id string, review_score int, customer_id string, price decimal(10,2), freight_value decimal(10,2)"
    ).selectExpr("*", "'x' AS customer_city", "'SP' AS customer_state")
    got = {r.customer_id: r.avg_review_score for r in gold.customer_summary(rows).collect()}
    assert got == {"c1": None, "c2": D("3.50")}


def test_rankings_break_ties_by_label_nulls_last(spark):
    summary = spark.createDataFrame(
        [("b", D("5.00")), (None, D("5.00")), ("a", D("5.00")), ("c", None)],
        "product_category_name string, total_revenue decimal(21,2)")
    got = [(r.rank, r.product_category_name) for r in report.top_categories(summary, 4).collect()]
    assert got == [(1, "a"), (2, "b"), (3, None), (4, "c")]
    empty = summary.limit(0).selectExpr("product_category_name AS customer_state", "1L AS total_orders")
    assert report.top_states(empty).count() == 0


def test_missing_extract_raises(spark, tmp_path):
    from shoplake.plans import cleaning as jobs

    with pytest.raises(Exception):
        jobs.clean_orders(spark, str(tmp_path / "nowhere")).collect()


def test_price_band_edges(spark):
    from shoplake.operators.analytics import price_band

    prices = [None, D("-1.00"), D("0.00"), D("49.99"), D("50.00"), D("199.99"), D("500.00"), D("9999.00")]
    df = spark.createDataFrame([(p,) for p in prices], "price decimal(10,2)")
    got = [r.band for r in df.select(price_band(df["price"]).alias("band")).collect()]
    assert got == [None, None, "[0,50)", "[0,50)", "[50,100)", "[100,200)", "[500,+)", "[500,+)"]
