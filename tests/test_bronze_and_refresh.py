import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from shoplake.plans import bronze, exports, refresh, summaries
from shoplake.sources.catalog import Warehouse, scratch_warehouse
from shoplake.sources.raw import load_sources
from shoplake.sources.schemas import SOURCE_SCHEMAS, STAMP, columns
from tests.compare import assert_same, normalize, spark_rows

INGEST_JOBS = {
    "orders": bronze.ingest_orders, "order_items": bronze.ingest_order_items,
    "customers": bronze.ingest_customers, "products": bronze.ingest_products,
    "sellers": bronze.ingest_sellers, "payments": bronze.ingest_payments,
    "reviews": bronze.ingest_reviews,
}


def same_multiset(a, b):
    assert normalize(spark_rows(a)) == normalize(spark_rows(b))


@pytest.mark.parametrize("source", list(INGEST_JOBS))
def test_ingest_keeps_every_row_and_stamps_once(spark, odd, source):
    # Collected timestamps are naive local times, so compare with local time.
    started = dt.datetime.now().replace(microsecond=0)
    out = INGEST_JOBS[source](spark, odd)
    assert out.columns == columns(source) + [STAMP]
    assert [f.dataType for f in out.schema.fields[:-1]] == [f.dataType for f in SOURCE_SCHEMAS[source].fields]
    raw = load_sources(spark, odd).as_dict()[source]
    same_multiset(out.drop(STAMP), raw)
    stamps = out.select(STAMP).distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] >= started - dt.timedelta(seconds=1)


def test_repeat_load_appends(spark, sf0001):
    rows = [tuple(r) for r in bronze.repeat_load_append(spark, sf0001).orderBy("load_number").collect()]
    n = load_sources(spark, sf0001).payments.count()
    assert rows == [(1, "full", n, n), (2, "incremental", n, 2 * n)]


def test_environments_are_kept_apart(spark, sf0001):
    root, prefix = tempfile.mkdtemp(prefix="wh-"), f"envs{uuid.uuid4().hex[:8]}_"
    dev, prd = Warehouse(root, "dev", prefix=prefix), Warehouse(root, "prd", prefix=prefix)
    first = bronze.ingest_all_sources(spark, sf0001, dev)
    assert {r.load_type for r in first.collect()} == {"full"}
    again = bronze.ingest_all_sources(spark, sf0001, dev)
    assert {r.load_type for r in again.collect()} == {"incremental"}
    other = bronze.ingest_all_sources(spark, sf0001, prd)
    assert {r.load_type for r in other.collect()} == {"full"}
    assert dev.table_name("bronze", "orders") == f"{prefix}bronze_dev.orders"


def test_quarantine_plus_accepted_is_input(spark, odd, duck_odd):
    warehouse = scratch_warehouse(spark, "quarantine")
    quarantined = bronze.quarantine_bad_reviews(spark, odd, warehouse)
    from shoplake.plans.quality import QUARANTINE_BAD_REVIEWS_SQL

    assert_same(quarantined, duck_odd, QUARANTINE_BAD_REVIEWS_SQL)
    accepted = warehouse.read(spark, "bronze", "reviews").select(*columns("reviews"))
    raw = load_sources(spark, odd).reviews
    same_multiset(accepted.unionByName(quarantined.drop("reason")), raw)


def test_review_export_round_trip_is_exact(spark, odd):
    back = exports.export_table_csv(spark, odd)
    raw = load_sources(spark, odd).reviews
    same_multiset(back, raw)
    # Empty strings, if any, come back as empty strings, not nulls.
    empties = raw.filter(F.col("review_comment_message") == "").count()
    assert back.filter(F.col("review_comment_message") == "").count() == empties


def test_refresh_matches_product_summary(spark, sf001, duck_sf001):
    out = refresh.refresh_all_layers(spark, sf001)
    assert_same(out, duck_sf001, summaries.PRODUCT_SUMMARY_SQL)


@pytest.mark.parametrize("stop_at", ["bronze:customers", "silver:payments_summary", "export:gold"])
def test_restart_after_interruption(spark, sf0001, stop_at):
    warehouse = scratch_warehouse(spark, "restart_test")
    clean_run = refresh.refresh_all_layers(spark, sf0001, scratch_warehouse(spark, "clean_run"))
    want = normalize(spark_rows(clean_run))

    def stop(step):
        if step == stop_at:
            raise refresh.RefreshInterrupted(step)

    with pytest.raises(refresh.RefreshInterrupted):
        refresh.refresh_all_layers(spark, sf0001, warehouse, run_id="run1", before_step=stop)
    got = refresh.refresh_all_layers(spark, sf0001, warehouse, run_id="run1")
    assert normalize(spark_rows(got)) == want
    for source in SOURCE_SCHEMAS:
        loaded = warehouse.read(spark, "bronze", source).select(*columns(source))
        same_multiset(loaded, load_sources(spark, sf0001).as_dict()[source])


def test_restart_job_equals_clean_run(spark, sf0001):
    got = refresh.restart_interrupted_refresh(spark, sf0001)
    clean = summaries.product_summary_of(spark, sf0001)
    assert normalize(spark_rows(got)) == normalize(spark_rows(clean))


def test_loads_bind_columns_by_name(spark, sf0001):
    warehouse = scratch_warehouse(spark, "by_name")
    raw = load_sources(spark, sf0001).sellers
    warehouse.write_load(raw, "bronze", "sellers", "a")
    warehouse.write_load(raw.select(*reversed(raw.columns)), "bronze", "sellers", "b")
    first = warehouse.read_load(spark, "bronze", "sellers", "a")
    second = warehouse.read_load(spark, "bronze", "sellers", "b")
    assert normalize(spark_rows(first)) == normalize(spark_rows(second.select(*first.columns)))


def test_restart_after_a_written_but_unrecorded_load(spark, sf0001):
    warehouse = scratch_warehouse(spark, "unrecorded")

    def stop(step):
        if step == "bronze:order_items":
            bronze.ingest(spark, "order_items", f"{sf0001}/shop_order_items.parquet", warehouse, "parquet",
                          load_id="run2-order_items")
            raise refresh.RefreshInterrupted(step)

    with pytest.raises(refresh.RefreshInterrupted):
        refresh.refresh_all_layers(spark, sf0001, warehouse, run_id="run2", before_step=stop)
    refresh.refresh_all_layers(spark, sf0001, warehouse, run_id="run2")
    items = warehouse.read(spark, "bronze", "order_items").count()
    assert items == load_sources(spark, sf0001).order_items.count()


@pytest.mark.parametrize("job,sql", [
    (bronze.ingest_all_sources, bronze.INGEST_ALL_SOURCES_SQL),
    (bronze.repeat_load_append, bronze.REPEAT_LOAD_APPEND_SQL),
    (exports.export_table_csv, exports.EXPORT_TABLE_CSV_SQL),
    (refresh.export_gold_csv, refresh.EXPORT_GOLD_CSV_SQL),
], ids=["ingest_all_sources", "repeat_load_append", "export_table_csv", "export_gold_csv"])
def test_load_and_export_reports(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_catalog_qualified_names(spark, sf0001):
    root, prefix = tempfile.mkdtemp(prefix="wh-"), f"cat{uuid.uuid4().hex[:8]}_"
    warehouse = Warehouse(root, "prd", prefix=prefix, catalog="spark_catalog")
    assert warehouse.table_name("gold", "product_summary") == f"spark_catalog.{prefix}gold_prd.product_summary"
    report = bronze.ingest(spark, "sellers", f"{sf0001}/shop_sellers.parquet", warehouse, "parquet")
    assert report.load_type == "full"
    assert spark.table(f"{prefix}bronze_prd.sellers").count() == report.rows_loaded
