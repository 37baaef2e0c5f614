"""Relationships that the star schema assumes: references between its views, and the grain of its facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace

#: Fact, its key column, and the view that holds each key.
REFERENCES = (
    ("fact_orders", "customer_id", "dim_customers"),
    ("fact_order_items", "order_id", "fact_orders"),
    ("fact_order_items", "product_id", "dim_products"),
    ("fact_order_items", "seller_id", "dim_sellers"),
    ("fact_payments", "order_id", "fact_orders"),
    ("fact_reviews", "order_id", "fact_orders"),
)
#: Facts and the columns that together number their rows.
GRAINS = (
    ("fact_order_items", ("order_id", "order_item_id")),
    ("fact_payments", ("order_id", "payment_sequential")),
)


def _summed(per_key: DataFrame, table: str, keys: str, refers_to: str | None, violations: F.Column) -> DataFrame:
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return per_key.agg(
        total("n").alias("row_count"), total(F.when(F.col("null_key"), F.col("n"))).alias("null_keys"), total(F.when(~F.col("null_key"), violations)).alias("violations")
    ).select(F.lit(table).alias("table_name"), F.lit(keys).alias("key_columns"), F.lit(refers_to).cast("string").alias("refers_to"), "row_count", "null_keys", "violations")


def relationship_audit(g: Gold) -> DataFrame:
    """One row per reference and per grain: rows, rows with a NULL key, and rows that break the rule.

    A reference is broken by rows whose key the other view lacks, a grain by
    rows beyond the first of each key. Rows are counted by key before they meet
    the other view, so a frequent key is one row there. Nothing fails.
    """
    parts = []
    for table, key, refers_to in REFERENCES:
        counted = getattr(g, table).groupBy(key).agg(F.count(F.lit(1)).alias("n")).withColumn("null_key", F.col(key).isNull())
        there = getattr(g, refers_to).select(key, F.lit(True).alias("there")).where(F.col(key).isNotNull()).distinct()
        parts.append(_summed(counted.join(there, key, "left"), table, key, refers_to, F.when(F.col("there").isNull(), F.col("n"))))
    for table, keys in GRAINS:
        null_key = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys))
        counted = getattr(g, table).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("null_key", null_key)
        parts.append(_summed(counted, table, ", ".join(keys), None, F.col("n") - 1))
    return reduce(DataFrame.unionByName, parts)


def gold_relationship_audit(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """The relationship audit over raw tables, saved silver or published gold."""
    return relationship_audit(marketplace(spark, tables))


GOLD_RELATIONSHIP_AUDIT_SQL = f"{GOLD_SQL_WITH}\n" + "\nUNION ALL ".join(
    [
        f"SELECT '{table}' AS table_name, '{key}' AS key_columns, '{other}' AS refers_to, count(*) AS row_count, "
        f"count(*) - count({key}) AS null_keys, "
        f"count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) AS violations FROM {table}"
        for table, key, other in REFERENCES
    ]
    + [
        f"SELECT '{table}', '{a}, {b}', NULL, count(*), count(*) FILTER (WHERE {a} IS NULL OR {b} IS NULL), "
        f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) - count(DISTINCT CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN ({a}, {b}) END) FROM {table}"
        for table, (a, b) in GRAINS
    ]
)
