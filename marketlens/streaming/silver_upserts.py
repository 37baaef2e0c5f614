"""Keep silver orders and reviews current from newly arrived raw rows.

The full refresh re-cleans every raw row. These jobs instead merge only the
raw files that arrived since the last run into the keyed silver table, by key,
with the same rule for which row wins. After every raw file has been read the
table equals the full refresh's, whatever the batches or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.silver import (
    ORDERS_FIRST,
    REVIEWS_FIRST,
    SILVER_ORDER_REVIEWS_SQL,
    SILVER_ORDERS_SQL,
    clean_order_reviews,
    clean_orders,
)
from marketlens.plans.warehouse import warehouse_path
from marketlens.schemas import ORDER_FEED_SCHEMA, RAW_SCHEMAS
from marketlens.sources.raw import raw_path
from marketlens.streaming.upsert import KeyedUpsert, RetractableUpsert, file_version


def orders_upsert(root: str) -> KeyedUpsert:
    """The silver orders table kept under ``root``, merged by order_id."""
    return KeyedUpsert(root, RAW_SCHEMAS["raw_orders"], "order_id", ORDERS_FIRST, clean_orders)


def reviews_upsert(root: str) -> KeyedUpsert:
    """The silver reviews table kept under ``root``, merged by review_id."""
    return KeyedUpsert(root, RAW_SCHEMAS["raw_order_reviews"], "review_id", REVIEWS_FIRST, clean_order_reviews)


def _run(spark: SparkSession, upsert: KeyedUpsert, source: str) -> DataFrame:
    upsert.run(spark, source)
    return upsert.table(spark)


def _state(spark: SparkSession, base_path: str, raw: str, name: str) -> str:
    """Where the table made from ``raw`` is kept.

    A folder of files has one state, to which new files are merged. A raw table
    that is a single file is replaced whole by the next export, so every
    version of the file has a state of its own.
    """
    return f"{warehouse_path(spark, base_path)}/stream/{name}{file_version(spark, raw_path(base_path, raw))}"


def orders_incremental_upsert(spark: SparkSession, base_path: str) -> DataFrame:
    """Merge the raw orders under ``base_path`` not yet read into silver orders; return the table.

    The table and the stream's progress live in the warehouse folder of
    ``base_path``, so a second run reads only files added since the first.
    """
    root = _state(spark, base_path, "raw_orders", "silver_orders")
    return _run(spark, orders_upsert(root), raw_path(base_path, "raw_orders"))


def reviews_incremental_upsert(spark: SparkSession, base_path: str) -> DataFrame:
    """Merge the raw reviews under ``base_path`` not yet read into silver reviews; return the table."""
    root = _state(spark, base_path, "raw_order_reviews", "silver_order_reviews")
    return _run(spark, reviews_upsert(root), raw_path(base_path, "raw_order_reviews"))


def order_feed_upsert(root: str) -> RetractableUpsert:
    """The silver orders table kept under ``root`` from a feed that also takes rows back."""
    return RetractableUpsert(root, ORDER_FEED_SCHEMA, "order_id", ORDERS_FIRST, clean_orders)


def orders_incremental_upsert_deletes(spark: SparkSession, base_path: str) -> DataFrame:
    """Merge the rows of the order feed not yet read, retractions included, into silver orders; return the table."""
    root = _state(spark, base_path, "raw_order_feed", "silver_orders_feed")
    return _run(spark, order_feed_upsert(root), raw_path(base_path, "raw_order_feed"))


# Once every raw row has been read, the tables equal the full refresh.
ORDERS_INCREMENTAL_UPSERT_SQL = SILVER_ORDERS_SQL
REVIEWS_INCREMENTAL_UPSERT_SQL = SILVER_ORDER_REVIEWS_SQL

# The orders table over the feed's rows that no other row takes back.
ORDERS_INCREMENTAL_UPSERT_DELETES_SQL = f"""WITH raw_orders AS (
  SELECT * EXCLUDE (row_id, retracts_row_id) FROM raw_order_feed f
  WHERE retracts_row_id IS NULL AND order_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM raw_order_feed r WHERE r.retracts_row_id = f.row_id AND r.order_id = f.order_id))
SELECT * FROM ({SILVER_ORDERS_SQL}) t"""
