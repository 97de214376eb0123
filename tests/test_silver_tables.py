import pytest

from shoplake.plans import headlines, summaries
from shoplake.sources.schemas import SOURCE_SCHEMAS, STAMP
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wide_table_rows(spark, request, which):
    folder, con = request.getfixturevalue(which), request.getfixturevalue(f"duck_{which}")
    out = summaries.build_orders_consolidated(spark, folder)
    assert len(out.columns) == 35 and out.columns[-1] == STAMP
    assert out.select(STAMP).distinct().count() == 1
    assert_same(out, con, summaries.ORDERS_CONSOLIDATED_SQL, ignore=(STAMP,))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_payment_summary_rows(spark, request, which):
    folder, con = request.getfixturevalue(which), request.getfixturevalue(f"duck_{which}")
    out = summaries.build_payments_summary(spark, folder)
    assert out.schema.simpleString() == ("struct<order_id:string,total_pago:decimal(20,2),quantidade_parcelas:bigint,"
                                         "formas_pagamento_utilizadas:array<string>,ingestion_timestamp:timestamp>")
    assert_same(out, con, summaries.PAYMENTS_SUMMARY_SQL, ignore=(STAMP,))


def test_gold_schemas(spark, sf0001):
    assert summaries.build_customer_summary(spark, sf0001).schema.simpleString() == (
        "struct<customer_id:string,customer_city:string,customer_state:string,total_orders:bigint,"
        "total_revenue:decimal(21,2),avg_order_value:decimal(12,2),avg_review_score:decimal(3,2)>")
    assert summaries.build_product_summary(spark, sf0001).schema.simpleString() == (
        "struct<product_category_name:string,total_units_sold:bigint,total_revenue:decimal(21,2),"
        "total_orders:bigint,avg_freight_value:decimal(11,2)>")
    assert summaries.build_seller_summary(spark, sf0001).schema.simpleString() == (
        "struct<seller_id:string,seller_city:string,seller_state:string,total_orders:bigint,"
        "total_revenue:decimal(30,2),avg_review_score:double>")


def test_describe_columns_lists_every_column(spark, sf0001):
    rows = {(r.table_name, r.position): (r.column_name, r.data_type)
            for r in headlines.describe_columns(spark, sf0001).collect()}
    assert len(rows) == sum(len(s.fields) for s in SOURCE_SCHEMAS.values())
    assert rows[("shop_order_items", 6)] == ("price", "decimal(10,2)")
    assert rows[("shop_orders", 4)] == ("order_purchase_timestamp", "timestamp")
    assert rows[("shop_reviews", 6)] == ("review_creation_date", "date")
    assert rows[("shop_products", 6)] == ("product_weight_g", "float")
    assert rows[("shop_payments", 2)] == ("payment_sequential", "int")


def test_describe_columns_reads_what_the_files_hold(spark, sf0001, tmp_path):
    for source in SOURCE_SCHEMAS:
        rows = spark.read.parquet(f"{sf0001}/shop_{source}.parquet")
        if source == "sellers":
            rows = rows.selectExpr("seller_id", "cast(seller_zip_code_prefix as int) as seller_zip_code_prefix", "1.5D as extra")
        rows.write.parquet(f"{tmp_path}/shop_{source}.parquet")
    found = headlines.describe_columns(spark, str(tmp_path)).where("table_name = 'shop_sellers'").orderBy("position")
    assert [(r.column_name, r.data_type) for r in found.collect()] == [
        ("seller_id", "string"), ("seller_zip_code_prefix", "int"), ("extra", "double")]
