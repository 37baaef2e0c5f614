"""The main analyses over the saved warehouse as one long table for a dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.analytics import customers, logistics, overview, payments, products, revenue, reviews, sellers
from marketlens.analytics.common import with_order_facts
from marketlens.functions import short_key
from marketlens.plans.gold import Gold
from marketlens.plans.versions import current_version
from marketlens.plans.warehouse import input_tag, published_gold, publish_gold, refresh_silver, warehouse_path
from marketlens.schemas import LAYER_NAMES
from marketlens.sources.raw import read_raw

#: The analyses and the key column of each; None for a single row.
ANALYSES = {
    overview.scorecard: None,
    overview.monthly_growth: "month",
    overview.status_mix: "status",
    customers.new_customers_sellers: "month",
    overview.review_kpis: None,
    revenue.monthly_revenue_yoy: "month",
    products.revenue_by_category: "product_category_name",
    revenue.revenue_by_state: "customer_state",
    customers.repeat_purchase_rate: "cohort",
    logistics.lead_time_distribution: "lead_band",
    payments.payment_method_mix: "payment_type",
    reviews.review_trend: "month",
    revenue.seller_pareto: "seller_id",
    customers.customer_concentration: "top_pct",
    sellers.seller_concentration: "top_n",
}
RAW_TABLES = ("raw_orders", "raw_customers", "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_products")
#: Ids by which the analyses join and count, and which none of them returns.
INNER_IDS = ("order_id", "customer_id", "customer_unique_id", "product_id")
VIEWS = ("fact_orders", "dim_customers", "fact_order_items", "fact_payments", "fact_reviews", "dim_products")


def with_short_ids(gold: Gold) -> Gold:
    """The same gold views with ``INNER_IDS`` as short keys, for many analyses that each shuffle them."""
    short = lambda view: view.withColumns({c: short_key(c) for c in INNER_IDS if c in view.columns})
    return gold.replaced({name: short(getattr(gold, name)) for name in VIEWS})


def dashboard(spark: SparkSession, gold: Gold) -> DataFrame:
    """One row per analysis, row and figure: ``analysis``, ``row_key`` ('all' for a single row), ``metric`` and ``value``."""
    gold, parts = with_order_facts(with_short_ids(gold)), []
    for analysis, key in ANALYSES.items():
        found = analysis(spark, gold)
        figures = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in found.columns if c != key]
        row_key = F.lit("all") if key is None else F.col(key).cast("string")
        parts.append(found.select(F.lit(analysis.__name__).alias("analysis"), row_key.alias("row_key"), F.inline(F.array(*figures))))
    return reduce(DataFrame.unionByName, parts)


def _saved(spark: SparkSession, base_path: str) -> str:
    return f"{warehouse_path(spark, base_path)}/dashboard/silver"


def refresh_dashboard_tables(spark: SparkSession, base_path: str) -> None:
    """Clean the raw tables that the dashboard needs and save them as a new version, which later dashboards read."""
    bronze = {LAYER_NAMES[raw]: read_raw(spark, base_path, raw) for raw in RAW_TABLES}
    refresh_silver(spark, bronze, _saved(spark, base_path))


def dashboard_from_saved_gold(spark: SparkSession, base_path: str) -> DataFrame:
    """The dashboard over the saved tables of ``base_path``, which the first call cleans and saves.

    Later calls publish the dashboard's own gold views over the same saved tables
    and read those alone. Raw rows that arrive meanwhile count from the next
    ``refresh_dashboard_tables`` on.
    """
    if current_version(spark, _saved(spark, base_path)) is None:
        refresh_dashboard_tables(spark, base_path)
    schema = f"dashboard_{input_tag(base_path)}"
    publish_gold(spark, _saved(spark, base_path), schema, f"{warehouse_path(spark, base_path)}/dashboard/gold.db", VIEWS)
    return dashboard(spark, published_gold(spark, schema, VIEWS))
