"""Declared schemas of the nine raw marketplace tables.

Every raw (bronze) column is nullable; the cleaning layer decides what a NULL
means. Money is exact ``decimal(18,2)``, coordinates ``decimal(23,20)`` so that
DISTINCT over points never merges two different coordinates, and timestamps
carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
COORD = DecimalType(23, 20)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "raw_customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "raw_order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "raw_order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "raw_order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "raw_products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
    ),
    "raw_sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", IntegerType()),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    "raw_category_translation": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
}

# The feed of order rows: numbered rows, of which some take an earlier one back.
ORDER_FEED_SCHEMA = StructType([
    StructField("row_id", LongType(), True),
    StructField("retracts_row_id", LongType(), True),
    *RAW_SCHEMAS["raw_orders"].fields,
])

# Raw table name -> bronze/silver table name.
LAYER_NAMES: dict[str, str] = {
    "raw_orders": "orders",
    "raw_customers": "customers",
    "raw_order_items": "order_items",
    "raw_order_payments": "order_payments",
    "raw_order_reviews": "order_reviews",
    "raw_products": "products",
    "raw_sellers": "sellers",
    "raw_geolocation": "geolocation",
    "raw_category_translation": "product_category_translation",
}

# The six keyed silver tables and their primary key.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_reviews": "review_id",
    "products": "product_id",
    "sellers": "seller_id",
    "product_category_translation": "product_category_name",
}

# Order statuses whose items count as revenue in the roadmap analyses.
REVENUE_STATUSES: tuple[str, ...] = ("delivered", "shipped", "invoiced")
