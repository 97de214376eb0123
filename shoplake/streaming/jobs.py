"""Streaming jobs: bronze ingestion, daily distinct orders, review dedupe, seller revenue.

Each job reads extract files as they land in a folder (Parquet by default,
selected by a file-name pattern), keeps its progress and state in a
checkpoint under the shared folder, and runs with an ``availableNow``
trigger: everything that has landed is processed, in micro-batches of at most
``files_per_batch`` files, then the query stops.  Starting the job again
with the same checkpoint resumes where it stopped.

No watermark is set on purpose: rows that arrive far behind newer ones must
still count, so state is kept for every key.  On a cluster that state belongs
in the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``),
which spills to local disk and checkpoints incrementally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import line_revenue, utc_date
from ..operators.silver import stamp
from ..sources.catalog import Warehouse, scratch_warehouse
from ..sources.raw import CSV_OPTIONS, NO_NULL_TOKEN
from ..sources.schemas import MULTILINE_SOURCES, ORDER_ITEMS, ORDERS, REVIEWS, STAMP, columns
from .sinks import append_batches, changelog_batches, latest, upsert_batches


@dataclass(frozen=True)
class StreamSetup:
    """Where a streaming job reads, writes and keeps its checkpoint, and how often it runs.

    With ``every`` unset the job processes what has landed and stops
    (``availableNow``); with an interval such as ``"1 minute"`` it keeps
    running and picks up new files at that pace.
    """

    landing_dir: str
    warehouse: Warehouse
    checkpoint: str
    files_per_batch: int = 1_000
    fmt: str = "parquet"
    every: str | None = None


def default_setup(spark: SparkSession, landing_dir: str, name: str) -> StreamSetup:
    """A private warehouse and checkpoint for one run (database names unique to the run)."""
    warehouse = scratch_warehouse(spark, f"stream_{name}")
    return StreamSetup(landing_dir, warehouse, f"{warehouse.root}/checkpoint")


def read_landing(spark: SparkSession, setup: StreamSetup, source: str, schema) -> DataFrame:
    """Stream the extracts of ``source`` (``shop_<source>*``) landing in the folder.

    An extract may be one file or a folder of part files.

    CSV files are read like batch extracts: header skipped, fields bound by
    position, quoted ``""`` kept as an empty string, review text across lines.
    """
    reader = (spark.readStream.format(setup.fmt).schema(schema)
              .option("maxFilesPerTrigger", setup.files_per_batch))
    if setup.fmt == "csv":
        reader = (reader.options(**CSV_OPTIONS).option("nullValue", NO_NULL_TOKEN)
                  .option("multiLine", str(source in MULTILINE_SOURCES).lower()))
    return reader.load(f"{setup.landing_dir.rstrip('/')}/shop_{source}*.{setup.fmt}")


def _run(query_writer, setup: StreamSetup) -> None:
    if setup.every:
        query_writer.trigger(processingTime=setup.every).start().awaitTermination()
    else:
        query_writer.trigger(availableNow=True).start().awaitTermination()


# --- bronze ingestion -----------------------------------------------------

def run_ingest_orders(spark: SparkSession, setup: StreamSetup) -> None:
    """Append every landed order row to bronze orders, stamped with its micro-batch time."""
    stream = read_landing(spark, setup, "orders", ORDERS)
    sink = append_batches(setup.warehouse, "bronze", "orders", "orders_stream", stamp)
    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", setup.checkpoint), setup)


def stream_ingest_orders(spark: SparkSession, landing_dir: str, setup: StreamSetup | None = None) -> DataFrame:
    """Ingest order extracts as they land into bronze; returns the bronze rows."""
    setup = setup or default_setup(spark, landing_dir, "ingest_orders")
    run_ingest_orders(spark, setup)
    return setup.warehouse.read(spark, "bronze", "orders").select(*columns("orders"), STAMP)


# --- distinct orders per day ----------------------------------------------

def run_daily_order_counts(spark: SparkSession, setup: StreamSetup) -> None:
    """Maintain distinct orders per UTC purchase day, late rows included."""
    counts = (read_landing(spark, setup, "orders", ORDERS)
              .filter(F.col("order_id").isNotNull())
              .select(utc_date("order_purchase_timestamp").alias("day"), "order_id")
              .dropDuplicates(["day", "order_id"])
              .groupBy("day").agg(F.count(F.lit(1)).alias("orders")))
    sink = changelog_batches(setup.warehouse, "gold", "daily_order_counts_log", "daily_orders")
    _run(counts.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", setup.checkpoint), setup)


def stream_daily_order_counts(spark: SparkSession, landing_dir: str,
                              setup: StreamSetup | None = None) -> DataFrame:
    """Distinct orders per purchase day after the whole stream."""
    setup = setup or default_setup(spark, landing_dir, "daily_orders")
    run_daily_order_counts(spark, setup)
    log = setup.warehouse.read(spark, "gold", "daily_order_counts_log")
    return latest(log, ["day"]).select("day", F.col("orders").cast("bigint").alias("orders"))


# --- review dedupe --------------------------------------------------------

def run_dedupe_reviews(spark: SparkSession, setup: StreamSetup) -> None:
    """Land each distinct review row once, stamped like any bronze load; later repeats are dropped."""
    # The state keeps a hash of each row, not its text; nulls are written out, so they differ from empty strings.
    row = F.to_json(F.struct(*columns("reviews")), {"ignoreNullFields": "false"})
    distinct = (read_landing(spark, setup, "reviews", REVIEWS).withColumn("_row", F.sha2(row, 256))
                .dropDuplicates(["_row"]).drop("_row"))
    sink = append_batches(setup.warehouse, "bronze", "reviews", "reviews_stream", stamp)
    _run(distinct.writeStream.foreachBatch(sink).option("checkpointLocation", setup.checkpoint), setup)


def stream_dedupe_reviews(spark: SparkSession, landing_dir: str, setup: StreamSetup | None = None) -> DataFrame:
    """The distinct review rows of the stream, as landed in bronze."""
    setup = setup or default_setup(spark, landing_dir, "dedupe_reviews")
    run_dedupe_reviews(spark, setup)
    return setup.warehouse.read(spark, "bronze", "reviews").select(*columns("reviews"))


# --- seller revenue -------------------------------------------------------

def run_seller_revenue(spark: SparkSession, setup: StreamSetup) -> None:
    """Upsert item lines, line revenue and latest shipping limit per seller after each batch."""
    totals = (read_landing(spark, setup, "order_items", ORDER_ITEMS)
              .groupBy("seller_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum(line_revenue()).cast("decimal(21,2)").alias("revenue"),
                   F.max("shipping_limit_date").alias("last_shipping_limit")))
    sink = upsert_batches(setup.warehouse, "gold", "seller_revenue", ["seller_id"])
    _run(totals.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", setup.checkpoint), setup)


def stream_seller_revenue(spark: SparkSession, landing_dir: str, setup: StreamSetup | None = None) -> DataFrame:
    """Item counts and revenue per seller after the whole stream of item lines."""
    setup = setup or default_setup(spark, landing_dir, "seller_revenue")
    run_seller_revenue(spark, setup)
    return (setup.warehouse.read(spark, "gold", "seller_revenue")
            .select("seller_id", "lines", "revenue", "last_shipping_limit"))


# Expected-result SQL: what each stream holds once every extract has landed.
STREAM_DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT order_id) AS orders
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1"""

STREAM_DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM shop_reviews"

STREAM_SELLER_REVENUE_SQL = """
SELECT seller_id, count(*) AS lines, CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS revenue,
       max(shipping_limit_date) AS last_shipping_limit
FROM shop_order_items GROUP BY seller_id"""
