"""Order-grain and item-grain frames shared by the analyses.

Facts are reduced to one row per order *before* they meet each other, so no
analysis multiplies items by payments by reviews unless its definition asks
for that fan-out. Revenue of an item is ``price + freight_value`` with each
NULL as 0; money stays decimal until the final cast to double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import day_delay
from marketlens.operators.materialize import materialize
from marketlens.plans.gold import Gold
from marketlens.schemas import REVENUE_STATUSES


def item_revenue() -> Column:
    """price + freight_value of one item row, each NULL as 0."""
    return F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))


def order_totals(g: Gold) -> DataFrame:
    """One row per order_id of the item rows: goods, freight, revenue (decimals, 0 when NULL) and row counts."""
    return g.fact_order_items.groupBy("order_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).alias("goods"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).alias("freight"),
        F.sum(item_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("item_rows"),
        F.count("order_item_id").alias("item_ids"),
    )


def order_scores(g: Gold) -> DataFrame:
    """One row per order_id with at least one non-NULL review score: its mean score."""
    return (
        g.fact_reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"))
    )


def delay_days() -> Column:
    """Delivery minus estimate in fractional days; NULL if either is NULL."""
    return day_delay("order_delivered_customer_date", "order_estimated_delivery_date")


def on_time() -> Column:
    """Delivered no later than the estimate; NULL estimate or delivery is not on time."""
    return F.coalesce(
        F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), F.lit(False)
    )


def persons(g: Gold) -> DataFrame:
    """customer_id → customer_unique_id and state, for orders to find their person."""
    return g.dim_customers.select("customer_id", "customer_unique_id", "customer_state")


def order_facts(g: Gold, *, person: bool = False, totals: bool = False) -> DataFrame:
    """Every order, with its ``persons`` columns and its ``order_totals`` columns if asked for.

    They are NULL for an order without a customer row or without items. A gold
    from ``with_order_facts`` has them at hand, and nothing is joined.
    """
    if g.order_facts is not None:
        return g.order_facts
    orders = g.fact_orders
    if totals:
        orders = orders.join(order_totals(g), "order_id", "left")
    return orders.join(persons(g), "customer_id", "left") if person else orders


def with_order_facts(g: Gold) -> Gold:
    """The same gold with ``order_facts`` computed once, for jobs of many analyses that read them."""
    return g.replaced({"order_facts": materialize(order_facts(g, person=True, totals=True))})


def revenue_orders(g: Gold, statuses: Sequence[str] = REVENUE_STATUSES, **facts: bool) -> DataFrame:
    """``order_facts`` of the orders whose clean status is one of ``statuses``."""
    return order_facts(g, **facts).where(F.col("order_status").isin(list(statuses)))


def revenue_items(g: Gold, statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Item rows of orders with a revenue status, with their ``revenue`` and the order's columns."""
    orders = revenue_orders(g, statuses).select("order_id", "customer_id", "order_date")
    return g.fact_order_items.join(orders, "order_id").withColumn("revenue", item_revenue())


def money(c: str | Column) -> Column:
    """Cast an exact money value to double for output."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def labels(spark, name: str, values: Sequence[str]) -> DataFrame:
    """A fixed list of output labels with their display order, for results that always have every label."""
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{name} string, _ord int")
