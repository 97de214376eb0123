"""Stored histories of the customer, product and seller tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..sources.catalog import Warehouse
from ..sources.schemas import columns

#: Source and id of each table that has a history.
RECORDS = {"customers": "customer_id", "products": "product_id", "sellers": "seller_id"}


def take_in(spark: SparkSession, warehouse: Warehouse, source: str, load: DataFrame, day: date) -> None:
    """Merge the whole table of ``source``, as it arrived on ``day``, into its history; loads come in the order of their days."""
    table, key, at = f"{source}_history", RECORDS[source], F.lit(day)
    load = load.select(*columns(source))
    if warehouse.exists(spark, "silver", table):
        merged = history.merge_load(warehouse.read(spark, "silver", table), load, key, at)
    else:
        merged = history.open_versions(load, key, at)
    warehouse.write(merged, "silver", table)


def table_as_of(spark: SparkSession, warehouse: Warehouse, source: str, day: date) -> DataFrame:
    """The table of ``source`` as it was on ``day``, one row per record."""
    return history.as_of(warehouse.read(spark, "silver", f"{source}_history"), F.lit(day))


def record_versions(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every version of all records with what sets it apart in reports: its ZIP prefix or category (null where it has none)."""
    def versions(source: str) -> DataFrame:
        rows = warehouse.read(spark, "silver", f"{source}_history")
        place = f"{source[:-1]}_zip_code_prefix"
        named = {name: F.col(c) if c in rows.columns else F.lit(None).cast("string")
                 for name, c in (("zip_code_prefix", place), ("product_category_name", "product_category_name"))}
        return rows.select(F.lit(source).alias("table_name"), F.col(RECORDS[source]).alias("record_id"),
                           *[c.alias(name) for name, c in named.items()], *history.SPAN)

    return reduce(DataFrame.unionByName, map(versions, RECORDS))
