"""Bronze loads: raw extracts appended unchanged to typed tables with a load stamp.

A load reads its extract with the declared schema (never inferred), stamps
every row with one ingestion time, and writes the rows as a new ``load_id``
partition of the bronze table, creating the table on the first load.  Loads
only ever add partitions; nothing is cleaned, trimmed or merged.  Loading the
same file twice therefore doubles it in bronze, which ``duplicate_keys``
reveals.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.quality import split_reviews
from ..operators.silver import stamp
from ..sources.catalog import Warehouse, scratch_warehouse
from ..sources.raw import extract_path, read_csv_by_name, read_extract
from ..sources.schemas import SOURCE_SCHEMAS, STAMP, columns, raw_table_name

BRONZE = "bronze"


@dataclass(frozen=True)
class LoadReport:
    """What one bronze load did: its table, load id, load type and rows appended."""

    table_name: str
    load_id: str
    load_type: str
    rows_loaded: int | None


def ingest_frame(df: DataFrame, source: str, warehouse: Warehouse,
                 load_id: str | None = None, count_rows: bool = True) -> LoadReport:
    """Append an already-read extract of ``source`` to its bronze table as one load.

    ``rows_loaded`` is counted from the written partition (Parquet footers
    only) unless ``count_rows`` is off.
    """
    spark = df.sparkSession
    load_type = warehouse.load_type(spark, BRONZE, source)
    load_id = warehouse.write_load(stamp(df.select(*columns(source))), BRONZE, source, load_id)
    rows = warehouse.read_load(spark, BRONZE, source, load_id).count() if count_rows else None
    return LoadReport(source, load_id, load_type, rows)


def ingest(spark: SparkSession, source: str, path: str, warehouse: Warehouse, fmt: str = "csv",
           load_id: str | None = None, count_rows: bool = True) -> LoadReport:
    """Load the extract of ``source`` at ``path`` into ``bronze.<source>``."""
    return ingest_frame(read_extract(spark, path, source, fmt), source, warehouse, load_id, count_rows)


def ingest_by_name(spark: SparkSession, source: str, path: str, warehouse: Warehouse, load_id: str | None = None) -> str:
    """Load a CSV extract whose columns were moved, dropped or added; returns the load id.

    The table takes up new columns, null in the loads before.  The warehouse
    must be one that merges schemas.
    """
    if not warehouse.merge_schema:
        raise ValueError("extracts with changing columns need a warehouse with merge_schema")
    return warehouse.write_load(stamp(read_csv_by_name(spark, path, source)), BRONZE, source, load_id)


def loaded_rows(spark: SparkSession, warehouse: Warehouse, report: LoadReport) -> DataFrame:
    """The rows one load wrote, read back from the bronze table."""
    rows = warehouse.read_load(spark, BRONZE, report.table_name, report.load_id)
    return rows.select(*columns(report.table_name), STAMP)


def _ingest_job(spark: SparkSession, source_dir: str, source: str, fmt: str = "parquet") -> DataFrame:
    warehouse = scratch_warehouse(spark, f"ingest_{source}")
    report = ingest(spark, source, extract_path(source_dir, source, fmt), warehouse, fmt)
    return loaded_rows(spark, warehouse, report)


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders extract into bronze; returns the rows written."""
    return _ingest_job(spark, source_dir, "orders")


def ingest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order items extract into bronze; returns the rows written."""
    return _ingest_job(spark, source_dir, "order_items")


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customers extract into bronze; returns the rows written."""
    return _ingest_job(spark, source_dir, "customers")


def ingest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the products extract into bronze; returns the rows written."""
    return _ingest_job(spark, source_dir, "products")


def ingest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sellers extract into bronze; returns the rows written."""
    return _ingest_job(spark, source_dir, "sellers")


def ingest_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payments extract into bronze; returns the rows written."""
    return _ingest_job(spark, source_dir, "payments")


def ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the reviews extract (multi-line text) into bronze; returns the rows written."""
    return _ingest_job(spark, source_dir, "reviews")


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("load_type", T.StringType()),
])


def ingest_all(spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str = "parquet",
               load_ids: dict[str, str] | None = None, parallel_loads: int = 4,
               tables: Iterable[str] = tuple(SOURCE_SCHEMAS)) -> list[LoadReport]:
    """Run the bronze loads of one environment, of all seven sources or of ``tables``, up to ``parallel_loads`` at a time.

    The loads write different tables, so Spark runs them as concurrent jobs;
    the reports come back in the order of ``tables``.
    """
    warehouse.ensure_layer(spark, BRONZE)
    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        futures = [pool.submit(ingest, spark, source, extract_path(source_dir, source, fmt), warehouse, fmt,
                               (load_ids or {}).get(source))
                   for source in tables]
        return [future.result() for future in futures]


# Expected report of loading every extract into an empty bronze layer.
INGEST_ALL_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS table_name, count(*) AS rows_loaded, 'full' AS load_type FROM {raw_table_name(source)}"
    for source in SOURCE_SCHEMAS)

# Expected report of loading the payments extract twice into an empty bronze layer.
REPEAT_LOAD_APPEND_SQL = """
SELECT 1 AS load_number, 'full' AS load_type, count(*) AS rows_loaded, count(*) AS table_rows FROM shop_payments
UNION ALL
SELECT 2, 'incremental', count(*), 2 * count(*) FROM shop_payments"""


def ingest_all_sources(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Load all seven extracts into bronze and report (table_name, rows_loaded, load_type)."""
    warehouse = warehouse or scratch_warehouse(spark, "ingest_all")
    reports = ingest_all(spark, source_dir, warehouse, fmt)
    return spark.createDataFrame([(r.table_name, r.rows_loaded, r.load_type) for r in reports], REPORT_SCHEMA)


def repeat_load_append(spark: SparkSession, source_dir: str, source: str = "payments",
                       fmt: str = "parquet") -> DataFrame:
    """Load one extract twice into an empty bronze: the second load appends, never replaces."""
    warehouse = scratch_warehouse(spark, "repeat_load")
    out = []
    for number in (1, 2):
        report = ingest(spark, source, extract_path(source_dir, source, fmt), warehouse, fmt)
        table_rows = warehouse.read(spark, BRONZE, source).count()
        out.append((number, report.load_type, report.rows_loaded, table_rows))
    schema = "load_number int, load_type string, rows_loaded bigint, table_rows bigint"
    return spark.createDataFrame(out, schema)


def quarantine_bad_reviews(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Accepted reviews go to bronze, failing ones to a quarantine table with their reason.

    Returns the quarantined rows as written.
    """
    warehouse = warehouse or scratch_warehouse(spark, "quarantine_reviews")
    raw = read_extract(spark, extract_path(source_dir, "reviews", fmt), "reviews", fmt)
    accepted, quarantined = split_reviews(raw)
    ingest_frame(accepted, "reviews", warehouse)
    load_id = warehouse.write_load(stamp(quarantined), BRONZE, "reviews_quarantine")
    return (warehouse.read_load(spark, BRONZE, "reviews_quarantine", load_id)
            .select(*columns("reviews"), "reason"))
