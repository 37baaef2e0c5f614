"""Star schema: silver tables → four dimensions and four facts.

:class:`Gold` holds the eight gold DataFrames. They are lazy projections of
silver, so an analysis that uses three of them reads only those raw columns.
The dimensions come from keyed silver tables, so the DISTINCT of their
definition is already satisfied and is not planned again (Catalyst does not
know the keys and would add a shuffle).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.materialize import materialize
from marketlens.plans.silver import CLEANERS, SILVER_SQL_CTES
from marketlens.plans.versions import read_layer
from marketlens.schemas import LAYER_NAMES
from marketlens.sources.raw import read_raw


class Gold:
    """The eight gold views, each built on first use from a silver-table loader.

    A job touching two views plans only their raw scans; the loader is called at
    most once per silver table.
    """

    #: Orders with their totals and person, if a job has them computed once for its analyses.
    order_facts: DataFrame | None = None

    def __init__(self, load_silver: Callable[[str], DataFrame]):
        self._load = load_silver
        self._silver: dict[str, DataFrame] = {}

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            self._silver[name] = self._load(name)
        return self._silver[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in GOLD_COLUMNS:
            raise AttributeError(name)
        table, columns = GOLD_COLUMNS[name]
        rows = self.silver(table)
        if name == "dim_date":
            rows = rows.selectExpr(f"{DAY} AS date_id").where("date_id IS NOT NULL").distinct()
        view = rows.selectExpr(*columns)
        setattr(self, name, view)
        return view

    def views(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_VIEWS}

    def replaced(self, views: Mapping[str, DataFrame]) -> Gold:
        """The same gold with some views taken from ``views``."""
        other = copy(self)
        for name, view in views.items():
            setattr(other, name, view)
        return other

    def computed_once(self, *names: str) -> Gold:
        """The same gold with the named views written to the checkpoint folder, for jobs that read them many times."""
        return self.replaced({name: materialize(getattr(self, name)) for name in names})


#: The day of an order, by which the date dimension and the order fact meet.
DAY = "to_date(order_purchase_timestamp)"
#: Each gold view's silver table and its columns as SQL expressions; those of ``dim_date`` are over the distinct days.
GOLD_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "dim_customers": ("customers", ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")),
    "dim_products": (
        "products", ("product_id", "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
    ),
    "dim_sellers": ("sellers", ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    "dim_date": (
        "orders",
        ("date_id", "year(date_id) AS year", "month(date_id) AS month", "day(date_id) AS day", "rpad(date_format(date_id, 'MMMM'), 9, ' ') AS month_name"),
    ),
    "fact_orders": (
        "orders", ("order_id", "customer_id", "order_status", f"{DAY} AS order_date", "order_delivered_customer_date", "order_estimated_delivery_date"),
    ),
    "fact_order_items": (
        "order_items", ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    ),
    "fact_payments": ("order_payments", ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")),
    "fact_reviews": ("order_reviews", ("review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp")),
}
GOLD_VIEWS: tuple[str, ...] = tuple(GOLD_COLUMNS)


def view_sql(view: str, silver_path: str) -> str:
    """The SELECT of a gold view over the silver tables saved in ``silver_path``."""
    table, columns = GOLD_COLUMNS[view]
    source = f"parquet.`{silver_path}/{table}`"
    if view == "dim_date":
        source = f"(SELECT DISTINCT {DAY} AS date_id FROM {source} WHERE {DAY} IS NOT NULL)"
    return f"SELECT {', '.join(columns)} FROM {source}"


def gold_from_silver(silver: dict[str, DataFrame]) -> Gold:
    """The eight gold views over silver DataFrames keyed by silver table name."""
    return Gold(silver.__getitem__)


def marketplace(spark: SparkSession, tables: str | Gold) -> Gold:
    """Gold views computed lazily from the raw files in the folder ``tables``; a ``Gold`` is returned as it is.

    Every analysis opens its tables with this function, so it runs over raw
    files as well as over saved silver tables or published views.
    """
    if isinstance(tables, Gold):
        return tables

    def load(name: str) -> DataFrame:
        raw = RAW_BY_LAYER_NAME[name]
        return CLEANERS[raw](read_raw(spark, tables, raw))

    return Gold(load)


def gold_from_saved_silver(spark: SparkSession, silver_path: str) -> Gold:
    """Gold views over the silver tables that the last complete refresh wrote under ``silver_path``."""
    return gold_from_silver(read_layer(spark, silver_path))


def dim_date(spark: SparkSession, base_path: str) -> DataFrame:
    """Date dimension: every day with at least one order."""
    return marketplace(spark, base_path).dim_date


def fact_orders(spark: SparkSession, base_path: str) -> DataFrame:
    """Order fact: one row per clean order."""
    return marketplace(spark, base_path).fact_orders


RAW_BY_LAYER_NAME = {layer: raw for raw, layer in LAYER_NAMES.items()}

# Gold views as DuckDB CTEs on top of SILVER_SQL_CTES; analyses' reference SQL starts with GOLD_SQL_WITH.
GOLD_SQL_CTES = """
dim_customers AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM silver_customers
),
dim_products AS (
  SELECT DISTINCT product_id, product_category_name, product_weight_g, product_length_cm,
         product_height_cm, product_width_cm
  FROM silver_products
),
dim_sellers AS (
  SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM silver_sellers
),
dim_date AS (
  SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
         CAST(day(date_id) AS INTEGER) AS day, rpad(monthname(date_id), 9, ' ') AS month_name
  FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS date_id FROM silver_orders
        WHERE order_purchase_timestamp IS NOT NULL) d
),
fact_orders AS (
  SELECT order_id, customer_id, order_status, CAST(order_purchase_timestamp AS DATE) AS order_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM silver_orders
),
fact_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM silver_order_items
),
fact_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
  FROM silver_order_payments
),
fact_reviews AS (
  SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
  FROM silver_order_reviews
)"""

GOLD_SQL_WITH = f"WITH {SILVER_SQL_CTES},{GOLD_SQL_CTES}"

DIM_DATE_SQL = f"{GOLD_SQL_WITH}\nSELECT * FROM dim_date"
FACT_ORDERS_SQL = f"{GOLD_SQL_WITH}\nSELECT * FROM fact_orders"
