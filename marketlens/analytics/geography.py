"""State-level analyses: freight, supply by seller state, supply-demand gap, concentration, corridors.

Per-state results have one row per state (a short, fixed list), so their
share and rank windows run over a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import money, persons, revenue_items
from marketlens.analytics.overview import share_of_total
from marketlens.functions import days_between, month_str, pct
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace

REVENUE_ITEMS_CTE = """
ri AS (SELECT i.*, o.customer_id, coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS revenue
       FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
       WHERE o.order_status IN ('delivered', 'shipped', 'invoiced'))"""


def freight_by_state(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean item freight per customer state (any order status)."""
    g = marketplace(spark, tables)
    items = (
        g.fact_order_items.where(F.col("freight_value").isNotNull())
        .select("order_id", "freight_value")
        .join(g.fact_orders.select("order_id", "customer_id"), "order_id")
        .join(persons(g).select("customer_id", "customer_state"), "customer_id")
    )
    return items.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.avg(money("freight_value")).alias("avg_freight")
    )


FREIGHT_BY_STATE_SQL = f"""{GOLD_SQL_WITH}
SELECT c.customer_state, count(*) AS items, avg(CAST(i.freight_value AS DOUBLE)) AS avg_freight
FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id WHERE i.freight_value IS NOT NULL GROUP BY 1"""


def freight_cost_trend(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean item freight per month of the item's shipping limit date, over all item rows."""
    g = marketplace(spark, tables)
    items = g.fact_order_items.where(F.col("freight_value").isNotNull() & F.col("shipping_limit_date").isNotNull())
    return items.groupBy(month_str("shipping_limit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("items"), F.avg(money("freight_value")).alias("avg_freight")
    )


FREIGHT_COST_TREND_SQL = f"""{GOLD_SQL_WITH}
SELECT strftime(shipping_limit_date, '%Y-%m') AS month, count(*) AS items,
       avg(CAST(freight_value AS DOUBLE)) AS avg_freight
FROM fact_order_items WHERE freight_value IS NOT NULL AND shipping_limit_date IS NOT NULL GROUP BY 1"""


def _sold_by_state(g):
    return revenue_items(g).join(g.dim_sellers.select("seller_id", "seller_state"), "seller_id")


def _bought_by_state(g):
    return revenue_items(g).join(persons(g).select("customer_id", "customer_state"), "customer_id")


def seller_supply_by_state(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Revenue (price + freight) and orders supplied by sellers of each state, revenue statuses only."""
    g = marketplace(spark, tables)
    return _sold_by_state(g).groupBy("seller_state").agg(
        money(F.sum("revenue")).alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


SELLER_SUPPLY_BY_STATE_SQL = f"""{GOLD_SQL_WITH},{REVENUE_ITEMS_CTE}
SELECT s.seller_state, CAST(sum(ri.revenue) AS DOUBLE) AS revenue, count(DISTINCT ri.order_id) AS orders
FROM ri JOIN dim_sellers s ON ri.seller_id = s.seller_id GROUP BY 1"""


def supply_demand_gap(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per state: share of revenue bought by its customers minus share sold by its sellers."""
    g = marketplace(spark, tables)
    bought = _bought_by_state(g).groupBy(F.col("customer_state").alias("state")).agg(F.sum("revenue").alias("_b"))
    sold = _sold_by_state(g).groupBy(F.col("seller_state").alias("state")).agg(F.sum("revenue").alias("_s"))
    both = bought.withColumn("bought_share_pct", share_of_total("_b")).join(
        sold.withColumn("sold_share_pct", share_of_total("_s")), "state", "full"
    )
    b = F.coalesce("bought_share_pct", F.lit(0.0))
    s = F.coalesce("sold_share_pct", F.lit(0.0))
    return both.select("state", b.alias("bought_share_pct"), s.alias("sold_share_pct"), (b - s).alias("gap_pct"))


SUPPLY_DEMAND_GAP_SQL = f"""{GOLD_SQL_WITH},{REVENUE_ITEMS_CTE},
b AS (SELECT c.customer_state AS state, 100.0 * sum(revenue) / sum(sum(revenue)) OVER () AS p
      FROM ri JOIN dim_customers c ON ri.customer_id = c.customer_id GROUP BY 1),
s AS (SELECT s.seller_state AS state, 100.0 * sum(revenue) / sum(sum(revenue)) OVER () AS p
      FROM ri JOIN dim_sellers s ON ri.seller_id = s.seller_id GROUP BY 1)
SELECT coalesce(b.state, s.state) AS state, CAST(coalesce(b.p, 0) AS DOUBLE) AS bought_share_pct,
       CAST(coalesce(s.p, 0) AS DOUBLE) AS sold_share_pct, CAST(coalesce(b.p, 0) - coalesce(s.p, 0) AS DOUBLE) AS gap_pct
FROM b FULL OUTER JOIN s ON b.state = s.state"""


def state_concentration(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Customer states ranked by revenue with share and cumulative share."""
    g = marketplace(spark, tables)
    s = _bought_by_state(g).groupBy("customer_state").agg(F.sum("revenue").alias("_rev"))
    order = Window.orderBy(F.col("_rev").desc(), F.col("customer_state").asc())
    total = F.sum("_rev").over(Window.partitionBy())
    return s.select(
        "customer_state",
        money("_rev").alias("revenue"),
        F.row_number().over(order).cast("bigint").alias("state_rank"),
        pct(F.col("_rev"), total).alias("share_pct"),
        pct(F.sum("_rev").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), total).alias(
            "cumulative_pct"
        ),
    )


STATE_CONCENTRATION_SQL = f"""{GOLD_SQL_WITH},{REVENUE_ITEMS_CTE},
s AS (SELECT c.customer_state, sum(revenue) AS rev FROM ri JOIN dim_customers c ON ri.customer_id = c.customer_id
      GROUP BY 1)
SELECT customer_state, CAST(rev AS DOUBLE) AS revenue,
       row_number() OVER (ORDER BY rev DESC, customer_state) AS state_rank,
       100.0 * CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS share_pct,
       100.0 * CAST(sum(rev) OVER (ORDER BY rev DESC, customer_state ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST(sum(rev) OVER () AS DOUBLE) AS cumulative_pct FROM s"""


def state_corridors(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Revenue, share and rank of each route from seller state to customer state."""
    g = marketplace(spark, tables)
    items = _sold_by_state(g).join(persons(g).select("customer_id", "customer_state"), "customer_id")
    c = items.groupBy("seller_state", "customer_state").agg(F.sum("revenue").alias("_rev"))
    order = Window.orderBy(F.col("_rev").desc(), F.col("seller_state").asc(), F.col("customer_state").asc())
    return c.select(
        "seller_state",
        "customer_state",
        money("_rev").alias("revenue"),
        pct(F.col("_rev"), F.sum("_rev").over(Window.partitionBy())).alias("share_pct"),
        F.row_number().over(order).cast("bigint").alias("corridor_rank"),
    )


STATE_CORRIDORS_SQL = f"""{GOLD_SQL_WITH},{REVENUE_ITEMS_CTE},
c AS (SELECT s.seller_state, c.customer_state, sum(revenue) AS rev FROM ri
      JOIN dim_sellers s ON ri.seller_id = s.seller_id JOIN dim_customers c ON ri.customer_id = c.customer_id
      GROUP BY 1, 2)
SELECT seller_state, customer_state, CAST(rev AS DOUBLE) AS revenue,
       100.0 * CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS share_pct,
       row_number() OVER (ORDER BY rev DESC, seller_state, customer_state) AS corridor_rank FROM c"""


EARTH_RADIUS_KM = 6371


def _zip_positions(g: Gold) -> DataFrame:
    """Median latitude and longitude, in radians, of the distinct points of each zip prefix."""
    points = g.silver("geolocation").select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")
    )
    middle = lambda c: F.radians(F.percentile(F.col(c).cast("double"), 0.5))
    return points.dropna().distinct().groupBy("zip").agg(middle("lat").alias("lat"), middle("lng").alias("lng"))


def freight_by_distance(spark: SparkSession, tables: str | Gold, band_km: int = 250) -> DataFrame:
    """Freight and delivery time of items by great-circle distance between seller and customer.

    Distances are rounded down to a multiple of ``band_km``; items where either
    position is unknown are one band of their own, NULL. Items meet the sellers
    before their orders, so a large seller's items are spread again by order.
    """
    g = marketplace(spark, tables)
    at = _zip_positions(g)
    place = lambda side: at.select(F.col("zip").alias(f"{side}_zip"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
    sellers = g.dim_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip")).join(place("from"), "from_zip")
    customers = g.dim_customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip")).join(place("to"), "to_zip")
    orders = g.fact_orders.select("order_id", "customer_id", days_between("order_date", "order_delivered_customer_date").alias("days"))
    items = (
        g.fact_order_items.select("order_id", "seller_id", money("freight_value").alias("freight"))
        .join(sellers, "seller_id", "left")
        .join(orders.join(customers, "customer_id", "left"), "order_id", "left")
    )
    half = lambda a, b: F.sin((F.col(b) - F.col(a)) / 2) ** 2
    chord = half("from_lat", "to_lat") + F.cos("from_lat") * F.cos("to_lat") * half("from_lng", "to_lng")
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    known = F.when(chord.isNotNull(), distance)
    return items.groupBy((F.floor(known / band_km) * band_km).cast("int").alias("distance_from_km")).agg(
        F.count(F.lit(1)).alias("items"), F.avg("freight").alias("avg_freight"), F.avg("days").alias("avg_delivery_days")
    )


FREIGHT_BY_DISTANCE_SQL = f"""{GOLD_SQL_WITH},
zips AS (SELECT zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng FROM (
         SELECT DISTINCT geolocation_zip_code_prefix AS zip, CAST(geolocation_lat AS DOUBLE) AS lat,
                CAST(geolocation_lng AS DOUBLE) AS lng FROM silver_geolocation
         WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) p WHERE zip IS NOT NULL GROUP BY 1),
d AS (SELECT i.freight_value, date_diff('day', o.order_date, CAST(o.order_delivered_customer_date AS DATE)) AS days,
             CASE WHEN a.zip IS NOT NULL AND b.zip IS NOT NULL THEN {EARTH_RADIUS_KM} * acos(
               least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng))) END AS km
      FROM fact_order_items i LEFT JOIN dim_sellers s ON i.seller_id = s.seller_id
      LEFT JOIN zips a ON s.seller_zip_code_prefix = a.zip
      LEFT JOIN fact_orders o ON i.order_id = o.order_id LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
      LEFT JOIN zips b ON c.customer_zip_code_prefix = b.zip)
SELECT CAST(floor(km / 250) * 250 AS INTEGER) AS distance_from_km, count(*) AS items,
       avg(CAST(freight_value AS DOUBLE)) AS avg_freight, avg(days) AS avg_delivery_days
FROM d GROUP BY 1"""
