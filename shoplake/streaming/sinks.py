"""Exactly-once table sinks for ``foreachBatch``.

Each micro-batch is committed to its target table as the load
``<stream>-<batch_id>``.  When Spark replays a batch after a failure the same load
is committed again and replaces the first attempt, so no row is lost or doubled.

Upserted results come in two forms.  ``upsert_batches`` keeps a table with one row
per key and writes its next version after every batch, for results as small as
a table of sellers.  ``changelog_batches`` appends the new values of the keys a
batch touched, and ``latest`` reads the newest value per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import LOAD_ID, Warehouse

BATCH = "batch_id"


def batch_load_id(stream: str, batch_id: int) -> str:
    """Partition name of one micro-batch, zero-padded so names sort in batch order."""
    return f"{stream}-{batch_id:012d}"


def append_batches(warehouse: Warehouse, layer: str, table: str, stream: str,
                   transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch to ``layer.table`` exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        warehouse.write_load(out, layer, table, load_id=batch_load_id(stream, batch_id))

    return write


def changelog_batches(warehouse: Warehouse, layer: str, table: str, stream: str):
    """A ``foreachBatch`` function recording each batch's updated rows with their batch number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_load(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), layer, table,
                             load_id=batch_load_id(stream, batch_id))

    return write


def upsert_batches(warehouse: Warehouse, layer: str, table: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that keeps one row per key, replaced by each batch's new values.

    The values are totals, not changes, so replaying a batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if warehouse.exists(spark, layer, table):
            old, new = warehouse.read(spark, layer, table).alias("old"), batch.alias("new")
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
            batch = batch.unionByName(old.join(new, same, "left_anti"))
        warehouse.write(batch, layer, table)

    return write


def latest(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest row per key of a changelog (null keys are keys too)."""
    keys = list(keys)
    values = [c for c in changelog.columns if c not in keys and c not in (BATCH, LOAD_ID)]
    newest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, warehouse: Warehouse, layer: str, table: str,
                      keys: Sequence[str]) -> int:
    """Replace a changelog's batches with one load holding the latest row per key.

    Run it between stream runs, not while the stream writes.  The compacted
    rows keep the newest batch number, so later batches still win in
    ``latest``.  Returns that batch number, or -1 for an empty changelog.
    """
    log = warehouse.read(spark, layer, table)
    newest = log.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return -1
    rows = latest(log, keys).withColumns({BATCH: F.lit(newest).cast("bigint"), LOAD_ID: F.lit(f"compacted-{newest:012d}")})
    warehouse.write(rows.select(*log.columns), layer, table)
    return newest
