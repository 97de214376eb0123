"""Data-quality profiles of the raw extracts.

Each profile is one aggregation per table (all columns counted in a single
pass), combined with ``unionByName``; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count, row_count) for every column of every table.

    Only SQL nulls count; empty strings and NaN are values.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)]))
        parts.append(counts.select(F.lit(name).alias("table_name"), stacked.alias("_c"), "_rows")
                     .select("table_name", "_c.column_name", "_c.null_count",
                             F.col("_rows").alias("row_count")))
    return _union(parts)


def key_text(df: DataFrame, keys: Sequence[str]) -> Column:
    """Key fields as text joined by '|', integers in decimal."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, key_value, occurrences) for intended keys found in two or more rows.

    Rows with a null key field are ignored.
    """
    parts = []
    for name, df in tables.items():
        k = list(keys[name])
        parts.append(df.dropna(how="any", subset=k).groupBy(*k)
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .filter(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), key_text(df, k).alias("key_value"),
                             "occurrences"))
    return _union(parts)


def identity_conflicts(customers: DataFrame) -> DataFrame:
    """People holding several customer ids or several ZIP prefixes."""
    return (customers.filter(F.col("customer_unique_id").isNotNull())
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("customer_id").alias("customer_ids"),
                 F.count_distinct("customer_zip_code_prefix").alias("zip_prefixes"))
            .filter((F.col("customer_ids") > 1) | (F.col("zip_prefixes") > 1)))


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                 relation: str) -> DataFrame:
    """One row: child rows whose non-null reference matches no parent key, and null references.

    Both sides are reduced to one row per key before the join, so a reference
    that many rows share is one row there.
    """
    keys = (parent.select(F.col(parent_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
            .withColumn("_hit", F.lit(True)))
    refs = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    joined = refs.join(keys, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "null_rows")


# (child table, column, parent table, column) for every reference between the raw extracts.
RELATIONS = [
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
]


def orphan_references(tables: Mapping[str, DataFrame], prefix: str = "shop_") -> DataFrame:
    """Orphan and null reference counts for each relation between the raw extracts."""
    return _union([
        orphan_count(tables[c], cc, tables[p], pc, f"{prefix}{c}.{cc}->{prefix}{p}.{pc}")
        for c, cc, p, pc in RELATIONS])


def quarantine_rules() -> list[tuple[str, Column]]:
    """Validity rules for raw reviews, in the order they are checked: (reason, failed)."""
    return [
        ("null_review_id", F.col("review_id").isNull()),
        ("null_order_id", F.col("order_id").isNull()),
        ("score_out_of_range", F.col("review_score").isNotNull() & ~F.col("review_score").between(1, 5)),
    ]


def review_fault(rules: list[tuple[str, Column]] | None = None) -> Column:
    """The first rule a review row fails, or null when it passes them all."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(rules or quarantine_rules()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): quarantined rows carry the ``reason`` they were rejected for."""
    marked = reviews.withColumn("reason", review_fault())
    accepted = marked.filter(F.col("reason").isNull()).drop("reason")
    quarantined = marked.filter(F.col("reason").isNotNull())
    return accepted, quarantined
