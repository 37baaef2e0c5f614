"""Seller analyses: volume and revenue, reviews, delivery, concentration, size and onboarding.

Per-seller averages of order-level values (score, delay) are taken over
distinct (order, seller) pairs, so an order with three items of one seller
counts once for that seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import delay_days, money, order_scores, revenue_items
from marketlens.functions import days_between, month_start, month_str, pct
from marketlens.operators import cut_point_score, join_unique, quantile_row
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace

ORDER_SCORES_CTE = """
sc AS (SELECT order_id, avg(review_score) AS score FROM fact_reviews WHERE review_score IS NOT NULL GROUP BY 1)"""
DELAY_SQL = "date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400.0"


def _seller_pairs(g: Gold) -> DataFrame:
    return g.fact_order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()


def seller_volume_revenue_frame(g: Gold) -> DataFrame:
    items = revenue_items(g).where(F.col("seller_id").isNotNull())
    per_pair = items.groupBy("seller_id", "order_id").agg(F.sum("revenue").alias("revenue"))
    return per_pair.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))


def seller_volume_revenue(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Orders, revenue (price + freight) and revenue per order per seller, revenue statuses only."""
    s = seller_volume_revenue_frame(marketplace(spark, tables))
    return s.select(
        "seller_id", "orders", money("revenue").alias("revenue"),
        F.try_divide(money("revenue"), F.col("orders").cast("double")).alias("revenue_per_order"),
    )


SELLER_VOLUME_CTE = """
svr AS (SELECT i.seller_id, count(DISTINCT i.order_id) AS orders,
               sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS revenue
        FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
        WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') AND i.seller_id IS NOT NULL GROUP BY 1)"""

SELLER_VOLUME_REVENUE_SQL = f"""{GOLD_SQL_WITH},{SELLER_VOLUME_CTE}
SELECT seller_id, orders, CAST(revenue AS DOUBLE) AS revenue, CAST(revenue AS DOUBLE) / orders AS revenue_per_order
FROM svr"""


def _review_by_seller(g: Gold) -> DataFrame:
    return (
        _seller_pairs(g)
        .join(order_scores(g), "order_id")
        .groupBy("seller_id")
        .agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("reviewed_orders"))
    )


def review_by_seller(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order review score and reviewed orders per seller."""
    return _review_by_seller(marketplace(spark, tables))


REVIEW_BY_SELLER_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
pairs AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL)
SELECT seller_id, avg(score) AS avg_score, count(*) AS reviewed_orders
FROM pairs JOIN sc ON pairs.order_id = sc.order_id GROUP BY 1"""


def _seller_delivery(g: Gold) -> DataFrame:
    orders = g.fact_orders.select(
        "order_id", "order_delivered_customer_date", delay_days().alias("delay")
    )
    pairs = _seller_pairs(g).join(orders, "order_id")
    agg = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay").alias("avg_delay_days"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count_if(F.col("delay") <= 0).alias("_on_time"),
    )
    return agg.select(
        "seller_id", "orders", "avg_delay_days", "delivered", pct("_on_time", "delivered").alias("on_time_pct"),
        (F.col("orders") - F.col("delivered")).alias("undelivered"),
    )


def seller_delivery(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per seller: mean delivery delay against the estimate, on-time rate and undelivered orders."""
    return _seller_delivery(marketplace(spark, tables))


SELLER_DELIVERY_SQL = f"""{GOLD_SQL_WITH},
pairs AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL),
p AS (SELECT pairs.seller_id, o.order_delivered_customer_date AS d, {DELAY_SQL} AS delay
      FROM pairs JOIN fact_orders o ON pairs.order_id = o.order_id)
SELECT seller_id, count(*) AS orders, avg(delay) AS avg_delay_days, count(d) AS delivered,
       100.0 * count(*) FILTER (WHERE delay <= 0) / nullif(count(d), 0) AS on_time_pct,
       count(*) - count(d) AS undelivered
FROM p GROUP BY 1"""


def bottom_sellers(spark: SparkSession, tables: str | Gold, min_orders: int = 5, n: int = 20) -> DataFrame:
    """The ``n`` worst sellers with at least ``min_orders`` orders by z(score) − z(delay)."""
    g = marketplace(spark, tables)
    cand = (
        _seller_delivery(g)
        .where((F.col("orders") >= min_orders) & F.col("avg_delay_days").isNotNull())
        .select("seller_id", "orders", "avg_delay_days")
        .join(_review_by_seller(g).where(F.col("avg_score").isNotNull()).select("seller_id", "avg_score"), "seller_id")
    )
    stats = cand.agg(
        F.avg("avg_score").alias("_ms"), F.stddev_pop("avg_score").alias("_ss"),
        F.avg("avg_delay_days").alias("_md"), F.stddev_pop("avg_delay_days").alias("_sd"),
    )

    def z(v: str, m: str, s: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(v) - F.col(m), F.nullif(F.col(s), F.lit(0.0))), F.lit(0.0))

    scored = with_row(cand, stats).withColumn(
        "quality", z("avg_score", "_ms", "_ss") - z("avg_delay_days", "_md", "_sd")
    )
    worst = scored.orderBy(F.col("quality").asc(), F.col("seller_id").asc()).limit(n)
    return worst.select(
        F.row_number().over(Window.orderBy(F.col("quality").asc(), F.col("seller_id").asc())).cast("bigint").alias(
            "worst_rank"
        ),
        "seller_id", "orders", "avg_score", "avg_delay_days", "quality",
    )


BOTTOM_SELLERS_SQL = f"""WITH d AS ({SELLER_DELIVERY_SQL}), r AS ({REVIEW_BY_SELLER_SQL}),
c AS (SELECT d.seller_id, d.orders, r.avg_score, d.avg_delay_days FROM d JOIN r ON d.seller_id = r.seller_id
      WHERE d.orders >= 5 AND d.avg_delay_days IS NOT NULL AND r.avg_score IS NOT NULL),
z AS (SELECT *, coalesce((avg_score - avg(avg_score) OVER ()) / nullif(stddev_pop(avg_score) OVER (), 0), 0)
               - coalesce((avg_delay_days - avg(avg_delay_days) OVER ()) / nullif(stddev_pop(avg_delay_days) OVER (), 0), 0)
               AS quality FROM c)
SELECT row_number() OVER (ORDER BY quality, seller_id) AS worst_rank, seller_id, orders, avg_score, avg_delay_days,
       quality FROM z ORDER BY quality, seller_id LIMIT 20"""


def shipping_lag(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per seller: mean days from purchase to shipping limit, and from shipping limit to delivery."""
    g = marketplace(spark, tables)
    items = g.fact_order_items.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", "shipping_limit_date"
    ).join(g.fact_orders.select("order_id", "order_date", "order_delivered_customer_date"), "order_id")
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(days_between("order_date", "shipping_limit_date")).alias("avg_days_to_limit"),
        F.avg(days_between("shipping_limit_date", "order_delivered_customer_date")).alias("avg_limit_to_delivery"),
    )


SHIPPING_LAG_SQL = f"""{GOLD_SQL_WITH}
SELECT i.seller_id, count(*) AS items,
       avg(date_diff('day', o.order_date, CAST(i.shipping_limit_date AS DATE))) AS avg_days_to_limit,
       avg(date_diff('day', CAST(i.shipping_limit_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)))
         AS avg_limit_to_delivery
FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id WHERE i.seller_id IS NOT NULL GROUP BY 1"""

CONCENTRATION_TOPS = (1, 5, 10, 50)


def seller_concentration(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Share of revenue taken by the top 1, 5, 10 and 50 sellers.

    Only the largest ``max(tops)`` sellers are sorted (a bounded top-k); the
    denominator is the total over all sellers.
    """
    g = marketplace(spark, tables)
    s = seller_volume_revenue_frame(g)
    total = s.agg(F.sum("revenue").alias("_total"), F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    top = (
        s.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
        .limit(max(CONCENTRATION_TOPS))
        .select(
            F.row_number().over(order).alias("_k"),
            F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        )
    )
    levels = with_row(spark.createDataFrame([(t,) for t in CONCENTRATION_TOPS], "top_n int"), total).where(
        F.col("_n") > 0
    ).withColumn("sellers", F.least(F.col("top_n").cast("bigint"), F.col("_n")))
    return F.broadcast(levels).join(top, F.col("_k") == F.col("sellers")).select(
        "top_n", "sellers", pct("_cum", "_total").alias("revenue_pct")
    )


SELLER_CONCENTRATION_SQL = f"""{GOLD_SQL_WITH},{SELLER_VOLUME_CTE},
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, seller_id) AS k,
             sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total, count(*) OVER () AS n FROM svr)
SELECT CAST(l.top_n AS INTEGER) AS top_n, r.k AS sellers,
       100.0 * CAST(r.cum AS DOUBLE) / nullif(CAST(r.total AS DOUBLE), 0) AS revenue_pct
FROM (VALUES (1), (5), (10), (50)) AS l(top_n) JOIN r ON r.k = least(l.top_n, r.n)"""


def seller_size_review(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean review score by quintile of seller order volume (exact cut points, ties share a quintile)."""
    g = marketplace(spark, tables)
    pairs = _seller_pairs(g)
    vol = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_vol"))
    cuts = ["_c20", "_c40", "_c60", "_c80"]
    q = quantile_row(vol, "_vol", [0.2, 0.4, 0.6, 0.8], cuts)
    quint = with_row(vol, q).select("seller_id", cut_point_score("_vol", cuts).alias("size_quintile"))
    sellers = quint.groupBy("size_quintile").agg(F.count(F.lit(1)).alias("sellers"))
    # The pairs of a large seller are dealt to several tasks.
    scored = (
        join_unique(pairs.join(order_scores(g), "order_id"), quint, "seller_id", "order_id")
        .groupBy("size_quintile")
        .agg(F.count(F.lit(1)).alias("scored_orders"), F.avg("score").alias("avg_score"))
    )
    return sellers.join(scored, "size_quintile", "left").select(
        "size_quintile", "sellers", F.coalesce("scored_orders", F.lit(0)).alias("scored_orders"), "avg_score"
    )


SELLER_SIZE_REVIEW_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
pairs AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL),
v AS (SELECT seller_id, count(*) AS vol FROM pairs GROUP BY 1),
q AS (SELECT quantile_cont(vol, [0.2, 0.4, 0.6, 0.8]) AS c FROM v),
s AS (SELECT seller_id, CAST(1 + (vol > c[1])::INT + (vol > c[2])::INT + (vol > c[3])::INT + (vol > c[4])::INT
             AS INTEGER) AS size_quintile FROM v, q),
n AS (SELECT size_quintile, count(*) AS sellers FROM s GROUP BY 1),
r AS (SELECT s.size_quintile, count(*) AS scored_orders, avg(sc.score) AS avg_score
      FROM pairs JOIN sc ON pairs.order_id = sc.order_id JOIN s ON pairs.seller_id = s.seller_id GROUP BY 1)
SELECT n.size_quintile, n.sellers, coalesce(r.scored_orders, 0) AS scored_orders, r.avg_score
FROM n LEFT JOIN r ON n.size_quintile = r.size_quintile"""

ORDER_TYPES = ("single", "multi")


def multi_seller_friction(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Delivery delay and review score of single-seller orders against orders split across sellers."""
    g = marketplace(spark, tables)
    n_sellers = _seller_pairs(g).groupBy("order_id").agg(F.count(F.lit(1)).alias("_s"))
    o = (
        g.fact_orders.select("order_id", delay_days().alias("delay"))
        .join(n_sellers, "order_id")
        .join(order_scores(g), "order_id", "left")
        .withColumn("order_type", F.when(F.col("_s") >= 2, "multi").otherwise("single"))
    )
    agg = o.groupBy("order_type").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("delay").alias("avg_delay_days"), F.avg("score").alias("avg_score")
    )
    types = spark.createDataFrame([(t,) for t in ORDER_TYPES], "order_type string")
    return F.broadcast(types).join(agg, "order_type", "left").select(
        "order_type", F.coalesce("orders", F.lit(0)).alias("orders"), "avg_delay_days", "avg_score"
    )


MULTI_SELLER_FRICTION_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
ns AS (SELECT order_id, count(DISTINCT seller_id) AS s FROM fact_order_items WHERE seller_id IS NOT NULL GROUP BY 1),
o AS (SELECT CASE WHEN ns.s >= 2 THEN 'multi' ELSE 'single' END AS order_type, {DELAY_SQL} AS delay, sc.score
      FROM fact_orders o JOIN ns ON o.order_id = ns.order_id LEFT JOIN sc ON o.order_id = sc.order_id),
a AS (SELECT order_type, count(*) AS orders, avg(delay) AS avg_delay_days, avg(score) AS avg_score FROM o GROUP BY 1)
SELECT t.order_type, coalesce(a.orders, 0) AS orders, a.avg_delay_days, a.avg_score
FROM (VALUES ('single'), ('multi')) AS t(order_type) LEFT JOIN a ON t.order_type = a.order_type"""


def seller_onboarding(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Review score and delivery delay by whole months since the seller's first order."""
    g = marketplace(spark, tables)
    orders = g.fact_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", month_start("order_date").alias("m"), delay_days().alias("delay")
    )
    pairs = _seller_pairs(g).join(orders, "order_id")
    first = pairs.groupBy("seller_id").agg(F.min("m").alias("_first"))
    months = (
        (F.year("m") - F.year("_first")) * 12 + (F.month("m") - F.month("_first"))
    ).cast("int")
    # The pairs of a large seller are dealt to several tasks.
    dated = join_unique(pairs, first, "seller_id", "order_id").withColumn("months_active", months)
    p = dated.join(order_scores(g), "order_id", "left")
    return p.groupBy("months_active").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("delay").alias("avg_delay_days"), F.avg("score").alias("avg_score")
    )


SELLER_ONBOARDING_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
pairs AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL),
p AS (SELECT pairs.seller_id, pairs.order_id, date_trunc('month', o.order_date) AS m, {DELAY_SQL} AS delay
      FROM pairs JOIN fact_orders o ON pairs.order_id = o.order_id WHERE o.order_date IS NOT NULL),
f AS (SELECT p.*, min(m) OVER (PARTITION BY seller_id) AS first FROM p)
SELECT CAST((year(m) - year(first)) * 12 + month(m) - month(first) AS INTEGER) AS months_active, count(*) AS pairs,
       avg(delay) AS avg_delay_days, avg(sc.score) AS avg_score
FROM f LEFT JOIN sc ON f.order_id = sc.order_id GROUP BY 1"""


def seller_delivery_monthly(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per seller and purchase month: orders, delivered orders, on-time share and mean delay.

    Follows a seller's service over time; ``seller_delivery`` has the lifetime
    figures. An order of several sellers counts for each of them once.
    """
    g = marketplace(spark, tables)
    orders = g.fact_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_delivered_customer_date", delay_days().alias("delay"), month_start("order_date").alias("_month")
    )
    agg = _seller_pairs(g).join(orders, "order_id").groupBy("seller_id", "_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count_if(F.col("delay") <= 0).alias("_on_time"),
        F.avg("delay").alias("avg_delay_days"),
    )
    return agg.select(
        "seller_id", month_str("_month").alias("month"), "orders", "delivered", pct("_on_time", "delivered").alias("on_time_pct"), "avg_delay_days"
    )


SELLER_DELIVERY_MONTHLY_SQL = f"""{GOLD_SQL_WITH},
pairs AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL),
p AS (SELECT pairs.seller_id, strftime(o.order_date, '%Y-%m') AS month, o.order_delivered_customer_date AS d, {DELAY_SQL} AS delay
      FROM pairs JOIN fact_orders o ON pairs.order_id = o.order_id WHERE o.order_date IS NOT NULL)
SELECT seller_id, month, count(*) AS orders, count(d) AS delivered,
       100.0 * count(*) FILTER (WHERE delay <= 0) / nullif(count(d), 0) AS on_time_pct, avg(delay) AS avg_delay_days
FROM p GROUP BY 1, 2"""
