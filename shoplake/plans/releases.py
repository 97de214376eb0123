"""Releases of the gold tables: built in one environment, checked, then published to another together or not at all.

A release is written to a folder that nobody reads yet.  One commit then names
the folders of all its tables, so readers find either the last release or the new
one.  Take every table from the same call of ``published`` to have them of one release.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold
from ..sources.catalog import Warehouse
from ..sources.raw import Sources
from .refresh import GOLD_TABLES, build_silver_and_gold

KEYS = {"customer_summary": gold.CUSTOMER_KEYS, "product_summary": gold.PRODUCT_KEYS, "seller_summary": gold.SELLER_KEYS}
CHECKS, RELEASE = "release_checks", "release"


def check_gold(tables: dict[str, DataFrame]) -> list[tuple[str, bool]]:
    """Each check of the gold tables and whether it passed.

    No table is empty, no key repeats (nulls are equal), and customers and
    products add up to the same revenue.
    """
    found = []
    for table, rows in tables.items():
        found.append((f"{table} has rows", not rows.isEmpty()))
        found.append((f"{table} has one row per key", rows.groupBy(*KEYS[table]).count().where("count > 1").isEmpty()))
    customers, products = (tables[t].agg(F.sum("total_revenue")).first()[0] for t in ("customer_summary", "product_summary"))
    return [*found, ("customers and products have the same revenue", customers == products)]


def release_gold(spark: SparkSession, sources: Sources, built_in: Warehouse, published_to: Warehouse,
                 refresh_id: str | None = None) -> bool:
    """Build the gold tables and publish them if they pass every check; returns whether they did.

    The outcome of each check is kept in ``gold.release_checks`` of the
    environment that builds.
    """
    refresh_id = refresh_id or uuid.uuid4().hex
    build_silver_and_gold(spark, sources, built_in)
    tables = {t: built_in.read(spark, "gold", t) for t in GOLD_TABLES}
    outcomes = check_gold(tables)
    rows = spark.createDataFrame([(refresh_id, *o) for o in outcomes], "refresh_id string, check string, passed boolean")
    built_in.write_load(rows.coalesce(1), "gold", CHECKS, refresh_id)
    if not all(passed for _, passed in outcomes):
        return False
    folder = f"{published_to.layer_folder('gold')}/releases/{uuid.uuid4().hex}"
    for table, rows in tables.items():
        rows.write.parquet(f"{folder}/{table}")
    named = spark.createDataFrame([(t, f"{folder}/{t}") for t in tables], "table_name string, folder string")
    published_to.write(named.coalesce(1), "gold", RELEASE)
    return True


def published(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """The gold tables of the last release by name; none before the first one."""
    if not warehouse.exists(spark, "gold", RELEASE):
        return {}
    return {r["table_name"]: spark.read.parquet(r["folder"]) for r in warehouse.read(spark, "gold", RELEASE).collect()}
