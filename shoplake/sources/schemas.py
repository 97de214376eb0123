"""Declared schemas of the seven raw extracts.

Fields are in file order; CSV extracts bind to them by position.  Every field
is nullable and nothing is inferred.  Bronze tables add ``ingestion_timestamp``
as their last column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, F32 = T.StringType(), T.IntegerType(), T.FloatType()
TS, D, MONEY = T.TimestampType(), T.DateType(), T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", F32),
    ("product_length_cm", F32), ("product_height_cm", F32), ("product_width_cm", F32),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)
PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY),
)
REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", D), ("review_answer_timestamp", S),
)

# Source name -> declared schema, in the order the loads run.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
}

# Intended (never enforced) key of each source.
INTENDED_KEYS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
}

# Sources whose quoted fields may span lines.
MULTILINE_SOURCES = frozenset({"reviews"})

RAW_PREFIX = "shop_"
STAMP = "ingestion_timestamp"


def raw_table_name(source: str) -> str:
    """Name of a raw extract table, e.g. ``shop_orders`` for ``orders``."""
    return f"{RAW_PREFIX}{source}"


def columns(source: str) -> list[str]:
    """Declared column names of a source, in file order."""
    return SOURCE_SCHEMAS[source].fieldNames()
