"""Data-quality jobs over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..sources.raw import load_sources
from ..sources.schemas import INTENDED_KEYS, SOURCE_SCHEMAS, raw_table_name


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = load_sources(spark, source_dir).as_dict()
    return {raw_table_name(k): v for k, v in src.items()}


def _null_profile_sql() -> str:
    parts = []
    for name, schema in SOURCE_SCHEMAS.items():
        table = raw_table_name(name)
        for c in schema.fieldNames():
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _duplicate_keys_sql() -> str:
    parts = []
    for name, keys in INTENDED_KEYS.items():
        table = raw_table_name(name)
        text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT '{table}' AS table_name, {text} AS key_value, count(*) AS occurrences "
                     f"FROM {table} WHERE {not_null} GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _orphan_references_sql() -> str:
    parts = []
    for child, cc, parent, pc in quality.RELATIONS:
        c, p = raw_table_name(child), raw_table_name(parent)
        parts.append(
            f"SELECT '{c}.{cc}->{p}.{pc}' AS relation, "
            f"count(*) FILTER (WHERE {cc} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {p} WHERE {p}.{pc} = {c}.{cc})) AS orphan_rows, "
            f"count(*) FILTER (WHERE {cc} IS NULL) AS null_rows FROM {c}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
DUPLICATE_KEYS_SQL = _duplicate_keys_sql()
ORPHAN_REFERENCES_SQL = _orphan_references_sql()

IDENTITY_CONFLICTS_SQL = """
SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids,
       count(DISTINCT customer_zip_code_prefix) AS zip_prefixes
FROM shop_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT customer_zip_code_prefix) > 1"""

QUARANTINE_BAD_REVIEWS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN review_id IS NULL THEN 'null_review_id'
                 WHEN order_id IS NULL THEN 'null_order_id'
                 WHEN review_score IS NOT NULL AND review_score NOT BETWEEN 1 AND 5 THEN 'score_out_of_range'
            END AS reason
  FROM shop_reviews) t
WHERE reason IS NOT NULL"""


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count per column of every raw source table."""
    return quality.null_profile(_raw_tables(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intended key values found in two or more rows of each raw table."""
    keys = {raw_table_name(k): v for k, v in INTENDED_KEYS.items()}
    return quality.duplicate_keys(_raw_tables(spark, source_dir), keys)


def identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with several customer ids or ZIP prefixes."""
    return quality.identity_conflicts(load_sources(spark, source_dir).customers)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose reference points at no row of the referenced raw table."""
    return quality.orphan_references(load_sources(spark, source_dir).as_dict())
