import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.sources.catalog import scratch_warehouse
from shoplake.sources.schemas import STAMP
from shoplake.streaming import jobs
from shoplake.streaming.sinks import append_batches, upsert_batches
from tests.compare import assert_same, normalize, spark_rows


def land(source_folder, table, landing, parts, first, last):
    """Copy slices ``first..last`` of a table (split in ``parts`` arrival files) into ``landing``."""
    data = pq.read_table(f"{source_folder}/{table}.parquet")
    step = -(-data.num_rows // parts)
    for i in range(first, last):
        pq.write_table(data.slice(i * step, step), os.path.join(landing, f"{table}-{i:03d}.parquet"))


def setup_for(spark, landing, name):
    warehouse = scratch_warehouse(spark, name)
    return jobs.StreamSetup(landing, warehouse, f"{warehouse.root}/cp", files_per_batch=2)


@pytest.mark.parametrize("job,table,sql", [
    (jobs.stream_daily_order_counts, "shop_orders", jobs.STREAM_DAILY_ORDER_COUNTS_SQL),
    (jobs.stream_dedupe_reviews, "shop_reviews", jobs.STREAM_DEDUPE_REVIEWS_SQL),
    (jobs.stream_seller_revenue, "shop_order_items", jobs.STREAM_SELLER_REVENUE_SQL),
], ids=["daily_order_counts", "dedupe_reviews", "seller_revenue"])
def test_stream_across_restart_matches_batch(spark, odd, duck_odd, job, table, sql):
    landing = tempfile.mkdtemp(prefix="landing-")
    setup = setup_for(spark, landing, job.__name__)
    land(odd, table, landing, 5, 0, 3)
    job(spark, landing, setup)
    land(odd, table, landing, 5, 3, 5)
    out = job(spark, landing, setup)
    assert_same(out, duck_odd, sql)


def test_ingest_stream_resumes_without_loss_or_doubles(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    setup = setup_for(spark, landing, "ingest")
    land(odd, "shop_orders", landing, 4, 0, 2)
    first = jobs.stream_ingest_orders(spark, landing, setup).count()
    land(odd, "shop_orders", landing, 4, 2, 4)
    out = jobs.stream_ingest_orders(spark, landing, setup)
    again = jobs.stream_ingest_orders(spark, landing, setup)
    raw = spark.read.parquet(f"{odd}/shop_orders.parquet")
    assert 0 < first < raw.count()
    assert normalize(spark_rows(out.drop(STAMP))) == normalize(spark_rows(raw))
    assert again.count() == raw.count()
    assert out.select(STAMP).distinct().count() >= 2


def test_replayed_batch_replaces_itself(spark, sf0001):
    warehouse = scratch_warehouse(spark, "replay")
    sink = append_batches(warehouse, "bronze", "orders", "s")
    batch = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    sink(batch, 0)
    sink(batch.limit(10), 1)
    sink(batch.limit(10), 1)
    assert warehouse.read(spark, "bronze", "orders").count() == batch.count() + 10


def test_late_rows_still_count(spark, sf0001):
    # Made-up order rows: the second file lands long after the first but holds older days.
    landing = tempfile.mkdtemp(prefix="landing-")
    raw = pq.read_table(f"{sf0001}/shop_orders.parquet")
    newest_first = raw.sort_by([("order_purchase_timestamp", "descending")])
    half = newest_first.num_rows // 2
    setup = setup_for(spark, landing, "late_rows")
    pq.write_table(newest_first.slice(0, half), os.path.join(landing, "shop_orders-000.parquet"))
    jobs.stream_daily_order_counts(spark, landing, setup)
    pq.write_table(newest_first.slice(half), os.path.join(landing, "shop_orders-001.parquet"))
    out = {r.day: r.orders for r in jobs.stream_daily_order_counts(spark, landing, setup).collect()}
    want = {r.day: r.orders for r in spark.read.parquet(f"{sf0001}/shop_orders.parquet")
            .filter("order_id IS NOT NULL")
            .selectExpr("to_date(order_purchase_timestamp) AS day", "order_id")
            .groupBy("day").agg(F.count_distinct("order_id").alias("orders")).collect()}
    assert out == want


def test_compacted_changelog_keeps_latest_values(spark, odd, duck_odd):
    from shoplake.streaming.sinks import compact_changelog

    landing = tempfile.mkdtemp(prefix="landing-")
    setup = setup_for(spark, landing, "compact")
    land(odd, "shop_orders", landing, 4, 0, 2)
    before = normalize(spark_rows(jobs.stream_daily_order_counts(spark, landing, setup)))
    newest = compact_changelog(spark, setup.warehouse, "gold", "daily_order_counts_log", ["day"])
    log = setup.warehouse.read(spark, "gold", "daily_order_counts_log")
    assert log.select("load_id").distinct().count() == 1 and newest >= 0
    assert normalize(spark_rows(jobs.latest(log, ["day"]).select("day", "orders"))) == before
    land(odd, "shop_orders", landing, 4, 2, 4)
    assert_same(jobs.stream_daily_order_counts(spark, landing, setup), duck_odd, jobs.STREAM_DAILY_ORDER_COUNTS_SQL)


STREAMS = [
    (jobs.stream_daily_order_counts, "shop_orders", jobs.STREAM_DAILY_ORDER_COUNTS_SQL),
    (jobs.stream_dedupe_reviews, "shop_reviews", jobs.STREAM_DEDUPE_REVIEWS_SQL),
    (jobs.stream_seller_revenue, "shop_order_items", jobs.STREAM_SELLER_REVENUE_SQL),
]


@pytest.mark.parametrize("job,table,sql", STREAMS, ids=[j.__name__ for j, _, _ in STREAMS])
def test_streams_read_extracts_stored_as_folders(spark, odd, duck_odd, job, table, sql):
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{odd}/{table}.parquet").repartition(5).write.parquet(f"{landing}/{table}.parquet")
    assert_same(job(spark, landing), duck_odd, sql)


def test_seller_table_keeps_one_row_per_seller(spark, odd, duck_odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    setup = setup_for(spark, landing, "sellers")
    for k in range(3):
        land(odd, "shop_order_items", landing, 3, k, k + 1)
        jobs.run_seller_revenue(spark, setup)
    stored = setup.warehouse.read(spark, "gold", "seller_revenue")
    assert_same(stored, duck_odd, jobs.STREAM_SELLER_REVENUE_SQL)
    upsert_batches(setup.warehouse, "gold", "seller_revenue", ["seller_id"])(stored.limit(5), 2)  # a replayed batch
    assert_same(setup.warehouse.read(spark, "gold", "seller_revenue"), duck_odd, jobs.STREAM_SELLER_REVENUE_SQL)
