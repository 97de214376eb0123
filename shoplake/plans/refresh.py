"""Full refresh: raw extracts -> bronze -> silver -> gold -> CSV exports.

Every table a run writes is committed under the run's id, so a restarted run
sees from the tables themselves which steps are done, skips them and redoes the
rest, ending with the tables one uninterrupted run would leave.  Bronze tables
keep the loads of every run; silver and gold are built from the run's own
loads, so a repeated refresh gives the same tables again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ..operators import gold, silver
from ..session import materialize, run_folder
from ..sources.catalog import Warehouse, scratch_warehouse
from ..sources.export import export_gold
from ..sources.raw import Sources, extract_path, load_sources
from ..sources.schemas import SOURCE_SCHEMAS, columns
from . import sql_parts as q
from .bronze import BRONZE, ingest

GOLD_BUILDERS = {"customer_summary": gold.customer_summary, "product_summary": gold.product_summary,
                 "seller_summary": gold.seller_summary}
GOLD_TABLES = tuple(GOLD_BUILDERS)
# Step names in the order a refresh runs them.
STEPS = ([f"bronze:{s}" for s in SOURCE_SCHEMAS]
         + ["silver:orders_consolidated", "silver:payments_summary"]
         + [f"gold:{t}" for t in GOLD_TABLES]
         + ["export:gold"])


def silver_bucketing(spark: SparkSession) -> tuple[int, list[str]] | None:
    """Bucketing of the silver tables by ``order_id``, when ``shoplake.silver.buckets`` is set.

    Bucketing both silver tables the same way lets the gold jobs join them
    without shuffling either side.  It is off by default: a bucketed join
    cannot split a bucket, so one order holding a large share of the rows
    would run in a single task, while a shuffled join lets adaptive
    execution split that partition.  Turn it on where order sizes are known
    to be bounded, with a count that keeps a bucket to a few hundred
    megabytes.
    """
    value = spark.conf.get("shoplake.silver.buckets", None)
    return (int(value), ["order_id"]) if value else None


class RefreshInterrupted(RuntimeError):
    """Raised by an interruption hook to stop a refresh between or inside steps."""


def load_id(run_id: str, source: str) -> str:
    """The id under which a run loads a source."""
    return f"{run_id}-{source}"


def committed(spark: SparkSession, warehouse: Warehouse, run_id: str, step: str) -> bool:
    """Whether ``run_id`` has committed the table of ``step``; exports are always written again."""
    layer, _, table = step.partition(":")
    wanted = load_id(run_id, table) if layer == BRONZE else run_id
    return layer != "export" and warehouse.has_load(spark, layer, table, wanted)


def bronze_sources(spark: SparkSession, warehouse: Warehouse, run_id: str | None = None) -> Sources:
    """The bronze tables as sources, declared columns only: every load, or those of one run."""
    def load(source: str) -> DataFrame:
        rows = (warehouse.read_load(spark, BRONZE, source, load_id(run_id, source)) if run_id
                else warehouse.read(spark, BRONZE, source))
        return rows.select(*columns(source))

    return Sources(loader=load)


def write_silver_wide(sources: Sources, warehouse: Warehouse, run_id: str | None = None) -> None:
    """Overwrite the silver wide table from the given sources."""
    wide = silver.consolidate_orders(sources.orders, sources.order_items, sources.customers,
                                     sources.products, sources.sellers, sources.reviews)
    warehouse.write(wide, "silver", "orders_consolidated", bucket_by=silver_bucketing(wide.sparkSession),
                    load_id=run_id)


def write_silver_payments(sources: Sources, warehouse: Warehouse, run_id: str | None = None) -> None:
    """Overwrite the silver payment summary from the given sources."""
    summary = silver.summarize_payments(sources.payments)
    warehouse.write(summary, "silver", "payments_summary", bucket_by=silver_bucketing(summary.sparkSession),
                    load_id=run_id)


def stored_paid_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """What the gold tables read of the stored silver tables, joined and stored once for all of them."""
    paid = silver.paid_rows(warehouse.read(spark, "silver", "orders_consolidated"),
                            warehouse.read(spark, "silver", "payments_summary"))
    return materialize(paid.select(*gold.SUMMARY_COLUMNS))


def write_gold(paid: DataFrame, warehouse: Warehouse, table: str, run_id: str | None = None) -> None:
    """Build one gold table from the rows of ``stored_paid_rows``."""
    warehouse.write(GOLD_BUILDERS[table](paid), "gold", table, load_id=run_id)


def load_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str, run_id: str,
                before_step: Callable[[str], None] | None, parallel_loads: int) -> None:
    """Run the bronze loads not yet committed, up to ``parallel_loads`` at a time.

    The loads write different tables, so Spark runs them as concurrent jobs.
    When the run is stopped (``before_step`` raises) or a load fails, loads
    already started still finish before the error is raised.
    """
    pending = [s for s in SOURCE_SCHEMAS if not committed(spark, warehouse, run_id, f"{BRONZE}:{s}")]
    warehouse.ensure_layer(spark, BRONZE)
    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        started = []
        for source in pending:
            if before_step:
                before_step(f"{BRONZE}:{source}")
            started.append(pool.submit(ingest, spark, source, extract_path(source_dir, source, fmt), warehouse, fmt,
                                       load_id=load_id(run_id, source), count_rows=False))
    for load in started:
        load.result()


def refresh_all_layers(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                       export_dir: str | None = None, fmt: str = "parquet", run_id: str | None = None,
                       before_step: Callable[[str], None] | None = None,
                       parallel_loads: int = 4) -> DataFrame:
    """Run bronze, silver, gold and exports in dependency order; returns the product summary.

    ``before_step`` is called with each step name before it runs (progress
    reporting, or stopping a run on purpose).  Bronze loads run up to
    ``parallel_loads`` at a time.
    """
    warehouse = warehouse or scratch_warehouse(spark, "refresh")
    export_dir = export_dir or f"{warehouse.root}/exports"
    run_id = run_id or uuid.uuid4().hex

    def step(name: str, work: Callable[[], None]) -> None:
        if committed(spark, warehouse, run_id, name):
            return
        if before_step:
            before_step(name)
        work()

    load_bronze(spark, source_dir, warehouse, fmt, run_id, before_step, parallel_loads)
    sources = bronze_sources(spark, warehouse, run_id)
    step("silver:orders_consolidated", lambda: write_silver_wide(sources, warehouse, run_id))
    step("silver:payments_summary", lambda: write_silver_payments(sources, warehouse, run_id))
    paid = cache(lambda: stored_paid_rows(spark, warehouse))
    for table in GOLD_TABLES:
        step(f"gold:{table}", lambda t=table: write_gold(paid(), warehouse, t, run_id))
    step("export:gold", lambda: export_gold(
        {t: warehouse.read(spark, "gold", t) for t in GOLD_TABLES}, export_dir))
    return warehouse.read(spark, "gold", "product_summary")


def restart_interrupted_refresh(spark: SparkSession, source_dir: str, stop_at: str = "bronze:products",
                                fmt: str = "parquet") -> DataFrame:
    """Stop a refresh at ``stop_at``, then restart the same run.

    For a bronze step the stop comes after the load is committed but before the
    run goes on, the case a naive restart would double.  The restart skips every
    committed step, so the result equals an uninterrupted refresh.
    """
    warehouse = scratch_warehouse(spark, "refresh_restart")
    run_id = uuid.uuid4().hex

    def stop(step_name: str) -> None:
        if step_name != stop_at:
            return
        layer, _, source = step_name.partition(":")
        if layer == BRONZE:
            ingest(spark, source, extract_path(source_dir, source, fmt), warehouse, fmt,
                   load_id=load_id(run_id, source), count_rows=False)
        raise RefreshInterrupted(step_name)

    try:
        refresh_all_layers(spark, source_dir, warehouse, fmt=fmt, run_id=run_id, before_step=stop)
    except RefreshInterrupted:
        pass
    return refresh_all_layers(spark, source_dir, warehouse, fmt=fmt, run_id=run_id)


EXPORT_SCHEMA = "table_name string, rows_written bigint"

# Expected rows written per gold export: the row count of each gold table.
EXPORT_GOLD_CSV_SQL = "WITH " + q.GOLD_CTE + """
SELECT 'customer_summary' AS table_name, count(*) AS rows_written FROM customer_summary
UNION ALL SELECT 'product_summary', count(*) FROM product_summary
UNION ALL SELECT 'seller_summary', count(*) FROM seller_summary"""


def build_silver(sources: Sources, warehouse: Warehouse) -> None:
    """Write the two silver tables, as concurrent Spark jobs."""
    with ThreadPoolExecutor() as pool:
        started = [pool.submit(write, sources, warehouse) for write in (write_silver_wide, write_silver_payments)]
    for table in started:
        table.result()


def build_gold(spark: SparkSession, warehouse: Warehouse) -> None:
    """Write the three gold tables from the stored silver tables, as concurrent Spark jobs."""
    paid = stored_paid_rows(spark, warehouse)
    with ThreadPoolExecutor() as pool:
        started = [pool.submit(write_gold, paid, warehouse, table) for table in GOLD_TABLES]
    for table in started:
        table.result()


def build_silver_and_gold(spark: SparkSession, sources: Sources, warehouse: Warehouse) -> None:
    """Write the two silver tables, then the three gold tables built from them."""
    build_silver(sources, warehouse)
    build_gold(spark, warehouse)


def export_gold_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Build the gold summaries and publish them as CSV; reports rows per export.

    Silver is written once and the three gold tables read it, so the wide
    join runs a single time.
    """
    warehouse = scratch_warehouse(spark, "export_gold")
    out_dir = out_dir or run_folder(spark, "gold_exports")
    build_silver_and_gold(spark, load_sources(spark, source_dir, fmt), warehouse)
    export_gold({t: warehouse.read(spark, "gold", t) for t in GOLD_TABLES}, out_dir)
    # Each export holds exactly its gold table's rows; counting the Parquet
    # table reads only file footers, not the exported text.
    counts = [(table, warehouse.read(spark, "gold", table).count()) for table in GOLD_TABLES]
    return spark.createDataFrame(counts, EXPORT_SCHEMA)
