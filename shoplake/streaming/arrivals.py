"""Bronze, silver and gold kept current while extract files of all sources arrive in any order.

Each source has a stream of its own that commits every arrived file to its bronze
table exactly once.  Then the wide rows of the orders that the new rows touch are
rebuilt, whichever side came first, and the summaries follow.  Which bronze loads
the layers hold is written down last: a run that is stopped before that is made up
for by the next one, and rebuilding the same orders twice changes nothing.

A run takes in what has landed and ends, so a scheduler can start it at any pace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.silver import stamp
from ..plans.incremental import update_wide_table
from ..plans.refresh import GOLD_TABLES, stored_paid_rows, write_gold, write_silver_payments, write_silver_wide
from ..sources.catalog import Warehouse
from ..sources.raw import Sources
from ..sources.schemas import SOURCE_SCHEMAS, columns
from .jobs import StreamSetup, default_setup, read_landing
from .sinks import append_batches

#: Silver table that names the bronze loads which silver and gold hold.
APPLIED = "applied_loads"


def take_in_files(spark: SparkSession, setup: StreamSetup) -> None:
    """Commit the files of every source that have landed since the last run to bronze, all sources side by side."""
    setup.warehouse.ensure_layer(spark, "bronze")
    running = [read_landing(spark, setup, source, schema).writeStream
               .foreachBatch(append_batches(setup.warehouse, "bronze", source, f"{source}_files", stamp))
               .option("checkpointLocation", f"{setup.checkpoint}/{source}").trigger(availableNow=True).start()
               for source, schema in SOURCE_SCHEMAS.items()]
    for query in running:
        query.awaitTermination()


def arrived(spark: SparkSession, warehouse: Warehouse, loads: dict[str, list[str]]) -> Sources:
    """The rows of the given bronze loads of each source; none for a source without any."""
    def load(source: str) -> DataFrame:
        if not loads[source]:
            return spark.createDataFrame([], SOURCE_SCHEMAS[source])
        return warehouse.read_load(spark, "bronze", source, *loads[source]).select(*columns(source))

    return Sources(loader=load)


def apply_new_loads(spark: SparkSession, warehouse: Warehouse) -> bool:
    """Bring silver and gold up to date with bronze; returns whether there was anything new."""
    live = {source: warehouse.load_ids(spark, "bronze", source) for source in SOURCE_SCHEMAS}
    applied = warehouse.exists(spark, "silver", APPLIED)
    done = {tuple(r) for r in warehouse.read(spark, "silver", APPLIED).select("source", "load").collect()} if applied else set()
    new = {source: [x for x in loads if (source, x) not in done] for source, loads in live.items()}
    if applied and not any(new.values()):
        return False
    run_id, every = uuid.uuid4().hex, arrived(spark, warehouse, live)
    if not applied:
        write_silver_wide(every, warehouse, run_id)
    elif any(loads for source, loads in new.items() if source != "payments"):
        update_wide_table(spark, warehouse, every, arrived(spark, warehouse, new), run_id)
    if new["payments"] or not applied:
        write_silver_payments(every, warehouse, run_id)
    paid = stored_paid_rows(spark, warehouse)
    for table in GOLD_TABLES:
        write_gold(paid, warehouse, table, run_id)
    rows = [(source, x) for source, loads in live.items() for x in loads]
    warehouse.write(spark.createDataFrame(rows, "source string, load string").coalesce(1), "silver", APPLIED)
    return True


def run_arrivals(spark: SparkSession, setup: StreamSetup) -> None:
    """Take in what has landed and bring all layers up to date."""
    if setup.every:
        raise ValueError("a run ends when all that has landed is taken in; start it again to go on")
    take_in_files(spark, setup)
    apply_new_loads(spark, setup.warehouse)


def refresh_on_file_arrival(spark: SparkSession, landing_dir: str, setup: StreamSetup | None = None) -> DataFrame:
    """The gold customer summary after everything that has landed is taken in."""
    setup = setup or default_setup(spark, landing_dir, "arrivals")
    run_arrivals(spark, setup)
    return setup.warehouse.read(spark, "gold", "customer_summary")
