"""Cleaning: raw (bronze) tables → silver tables.

Each function maps one raw DataFrame to its silver DataFrame. Keyed tables keep
one row per key under a total order (the ordering column, then every other raw
column, ascending with NULLs last), so reruns and different partitionings give
identical rows. City and state are trimmed of U+0020 spaces only; tabs stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import clean_city, clean_lower, clean_state, trim_spaces
from marketlens.functions.columns import fail_where
from marketlens.operators import keep_first
from marketlens.schemas import LAYER_NAMES
from marketlens.sources.raw import read_raw


# Which raw row wins per key: the earliest purchase (orders) or creation date
# (reviews), then every other raw column in table order; ascending, NULLs last.
ORDERS_FIRST = [
    "order_purchase_timestamp",
    "customer_id",
    "order_status",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
REVIEWS_FIRST = [
    "review_creation_date",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_answer_timestamp",
]


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer_id; city and state normalized."""
    first = keep_first(
        raw,
        "customer_id",
        ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    )
    return first.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        clean_city("customer_city").alias("customer_city"),
        clean_state("customer_state").alias("customer_state"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """The earliest purchase row per order_id; status trimmed and lower-cased."""
    first = keep_first(raw, "order_id", ORDERS_FIRST)
    return first.select(
        "order_id",
        "customer_id",
        clean_lower("order_status").alias("order_status"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per product_id; NULL category becomes 'Unknown'; misspelt columns renamed."""
    others = [c for c in raw.columns if c != "product_id"]
    first = keep_first(raw, "product_id", others)
    return first.select(
        "product_id",
        F.coalesce("product_category_name", F.lit("Unknown")).alias("product_category_name"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """One row per seller_id; city and state normalized."""
    first = keep_first(raw, "seller_id", ["seller_zip_code_prefix", "seller_city", "seller_state"])
    return first.select(
        "seller_id",
        "seller_zip_code_prefix",
        clean_city("seller_city").alias("seller_city"),
        clean_state("seller_state").alias("seller_state"),
    )


def _non_negative(c: str) -> F.Column:
    return F.when(F.col(c) >= 0, F.col(c)).alias(c)


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Every item row with an order_id; negative price or freight becomes NULL."""
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        _non_negative("price"),
        _non_negative("freight_value"),
    )


def clean_order_payments(raw: DataFrame) -> DataFrame:
    """Every payment row with an order_id; type trimmed and lower-cased; negative value NULL."""
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "payment_sequential",
        clean_lower("payment_type").alias("payment_type"),
        "payment_installments",
        _non_negative("payment_value"),
    )


def clean_order_reviews(raw: DataFrame) -> DataFrame:
    """The earliest row per review_id; scores outside 1..5 NULL; blank comments NULL."""
    first = keep_first(raw, "review_id", REVIEWS_FIRST)
    return first.select(
        "review_id",
        "order_id",
        F.when(F.col("review_score").between(1, 5), F.col("review_score")).alias("review_score"),
        F.nullif(trim_spaces("review_comment_title"), F.lit("")).alias("review_comment_title"),
        F.nullif(trim_spaces("review_comment_message"), F.lit("")).alias("review_comment_message"),
        "review_creation_date",
        "review_answer_timestamp",
    )


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Normalize city and state, then keep distinct points."""
    return raw.select(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        clean_city("geolocation_city").alias("geolocation_city"),
        clean_state("geolocation_state").alias("geolocation_state"),
    ).distinct()


def clean_category_translation(raw: DataFrame) -> DataFrame:
    """Distinct pairs; a NULL or repeated category name fails the job when the rows are computed."""
    pairs = raw.select("product_category_name", "product_category_name_english").distinct()
    per_name = F.count(F.lit(1)).over(Window.partitionBy("product_category_name"))
    bad = F.col("product_category_name").isNull() | (F.col("_n") > 1)
    message = "product_category_translation: NULL or repeated product_category_name"
    return fail_where(pairs.withColumn("_n", per_name), bad, message).drop("_n")


# Raw table -> cleaning function.
CLEANERS = {
    "raw_customers": clean_customers,
    "raw_orders": clean_orders,
    "raw_products": clean_products,
    "raw_sellers": clean_sellers,
    "raw_order_items": clean_order_items,
    "raw_order_payments": clean_order_payments,
    "raw_order_reviews": clean_order_reviews,
    "raw_geolocation": clean_geolocation,
    "raw_category_translation": clean_category_translation,
}


# The same cleaning as DuckDB SQL over views named after the raw tables: the
# reference the tests compare the Spark plans with. Each CTE is one silver table.
SILVER_SQL_CTES = """
silver_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         coalesce(trim(customer_city, ' '), 'Unknown') AS customer_city,
         upper(coalesce(trim(customer_state, ' '), 'NA')) AS customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
          customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
          customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
        FROM raw_customers WHERE customer_id IS NOT NULL) t
  WHERE rn = 1
),
silver_orders AS (
  SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
          order_purchase_timestamp ASC NULLS LAST, customer_id ASC NULLS LAST,
          order_status ASC NULLS LAST, order_approved_at ASC NULLS LAST,
          order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
          order_estimated_delivery_date ASC NULLS LAST) AS rn
        FROM raw_orders WHERE order_id IS NOT NULL) t
  WHERE rn = 1
),
silver_products AS (
  SELECT product_id, coalesce(product_category_name, 'Unknown') AS product_category_name,
         product_name_lenght AS product_name_length,
         product_description_lenght AS product_description_length,
         product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          product_category_name ASC NULLS LAST, product_name_lenght ASC NULLS LAST,
          product_description_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
          product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
          product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) t
  WHERE rn = 1
),
silver_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
         coalesce(trim(seller_city, ' '), 'Unknown') AS seller_city,
         upper(coalesce(trim(seller_state, ' '), 'NA')) AS seller_state
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY
          seller_zip_code_prefix ASC NULLS LAST, seller_city ASC NULLS LAST,
          seller_state ASC NULLS LAST) AS rn
        FROM raw_sellers WHERE seller_id IS NOT NULL) t
  WHERE rn = 1
),
silver_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CASE WHEN price >= 0 THEN price END AS price,
         CASE WHEN freight_value >= 0 THEN freight_value END AS freight_value
  FROM raw_order_items WHERE order_id IS NOT NULL
),
silver_order_payments AS (
  SELECT order_id, payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
         payment_installments, CASE WHEN payment_value >= 0 THEN payment_value END AS payment_value
  FROM raw_order_payments WHERE order_id IS NOT NULL
),
silver_order_reviews AS (
  SELECT review_id, order_id,
         CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END AS review_score,
         nullif(trim(review_comment_title, ' '), '') AS review_comment_title,
         nullif(trim(review_comment_message, ' '), '') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
          review_creation_date ASC NULLS LAST, order_id ASC NULLS LAST, review_score ASC NULLS LAST,
          review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST,
          review_answer_timestamp ASC NULLS LAST) AS rn
        FROM raw_order_reviews WHERE review_id IS NOT NULL) t
  WHERE rn = 1
),
silver_geolocation AS (
  SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         coalesce(trim(geolocation_city, ' '), 'Unknown') AS geolocation_city,
         upper(coalesce(trim(geolocation_state, ' '), 'NA')) AS geolocation_state
  FROM raw_geolocation
),
silver_category_translation AS (
  SELECT DISTINCT product_category_name, product_category_name_english FROM raw_category_translation
)"""


def silver_sql(table: str) -> str:
    """DuckDB SQL returning one silver table."""
    return f"WITH {SILVER_SQL_CTES}\nSELECT * FROM {table}"


SILVER_CUSTOMERS_SQL = silver_sql("silver_customers")
SILVER_ORDERS_SQL = silver_sql("silver_orders")
SILVER_PRODUCTS_SQL = silver_sql("silver_products")
SILVER_SELLERS_SQL = silver_sql("silver_sellers")
SILVER_ORDER_ITEMS_SQL = silver_sql("silver_order_items")
SILVER_ORDER_PAYMENTS_SQL = silver_sql("silver_order_payments")
SILVER_ORDER_REVIEWS_SQL = silver_sql("silver_order_reviews")
SILVER_GEOLOCATION_SQL = silver_sql("silver_geolocation")
SILVER_CATEGORY_TRANSLATION_SQL = silver_sql("silver_category_translation")


def silver_tables(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """All nine silver tables, by silver name, cleaned lazily from the raw files under ``base_path``."""
    return {LAYER_NAMES[raw]: clean(read_raw(spark, base_path, raw)) for raw, clean in CLEANERS.items()}


def silver_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean customers from ``raw_customers`` under ``base_path``."""
    return clean_customers(read_raw(spark, base_path, "raw_customers"))


def silver_orders(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean orders from ``raw_orders`` under ``base_path``."""
    return clean_orders(read_raw(spark, base_path, "raw_orders"))


def silver_products(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean products from ``raw_products`` under ``base_path``."""
    return clean_products(read_raw(spark, base_path, "raw_products"))


def silver_sellers(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean sellers from ``raw_sellers`` under ``base_path``."""
    return clean_sellers(read_raw(spark, base_path, "raw_sellers"))


def silver_order_items(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean order items from ``raw_order_items`` under ``base_path``."""
    return clean_order_items(read_raw(spark, base_path, "raw_order_items"))


def silver_order_payments(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean payments from ``raw_order_payments`` under ``base_path``."""
    return clean_order_payments(read_raw(spark, base_path, "raw_order_payments"))


def silver_order_reviews(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean reviews from ``raw_order_reviews`` under ``base_path``."""
    return clean_order_reviews(read_raw(spark, base_path, "raw_order_reviews"))


def silver_geolocation(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean zip geolocation points from ``raw_geolocation`` under ``base_path``."""
    return clean_geolocation(read_raw(spark, base_path, "raw_geolocation"))


def silver_category_translation(spark: SparkSession, base_path: str) -> DataFrame:
    """Clean category translation from ``raw_category_translation`` under ``base_path``."""
    return clean_category_translation(read_raw(spark, base_path, "raw_category_translation"))
