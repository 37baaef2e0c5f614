"""Delivery and order-flow analyses: cancellations, lead times, delays, funnel, seasonality, distance.

delay = (delivered − estimated) in seconds / 86400, NULL when either is
missing; on time means delay ≤ 0, and a missing estimate is never on time.
lead = calendar days from the purchase day to the delivery day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import delay_days, labels, on_time, order_scores, persons
from marketlens.analytics.overview import share_of_total
from marketlens.functions import corr_pop, days_between, month_str, pct
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace

DELAY_SQL = "date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400.0"
ON_TIME_SQL = "o.order_delivered_customer_date <= o.order_estimated_delivery_date"


def _dated(g: Gold) -> DataFrame:
    return g.fact_orders.where(F.col("order_date").isNotNull())


def cancellation_trend(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Share of orders cancelled per purchase month, both spellings of the status accepted."""
    o = _dated(marketplace(spark, tables))
    agg = o.groupBy(month_str("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status").isin("canceled", "cancelled")).alias("cancelled"),
    )
    return agg.withColumn("cancel_pct", pct("cancelled", "orders"))


CANCELLATION_TREND_SQL = f"""{GOLD_SQL_WITH}
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE order_status IN ('canceled', 'cancelled')) AS cancelled,
       100.0 * count(*) FILTER (WHERE order_status IN ('canceled', 'cancelled')) / count(*) AS cancel_pct
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1"""

LEAD_BANDS = ("0-3", "4-7", "8-14", "15-30", "31+", "undelivered")


def lead_time_distribution(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Orders by purchase-to-delivery days in five bands plus undelivered; always six rows."""
    g = marketplace(spark, tables)
    lead = days_between("order_date", "order_delivered_customer_date")
    band = (
        F.when(F.col("order_delivered_customer_date").isNull(), "undelivered")
        .when(lead <= 3, "0-3")
        .when(lead <= 7, "4-7")
        .when(lead <= 14, "8-14")
        .when(lead <= 30, "15-30")
        .otherwise("31+")
    )
    counted = g.fact_orders.where(
        F.col("order_delivered_customer_date").isNull() | F.col("order_date").isNotNull()
    )
    agg = counted.groupBy(band.alias("lead_band")).agg(F.count(F.lit(1)).alias("orders"))
    full = F.broadcast(labels(spark, "lead_band", LEAD_BANDS)).join(agg, "lead_band", "left").select(
        "lead_band", F.coalesce("orders", F.lit(0)).alias("orders")
    )
    return full.withColumn("pct", share_of_total("orders"))


LEAD_TIME_DISTRIBUTION_SQL = f"""{GOLD_SQL_WITH},
b AS (SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
                  WHEN date_diff('day', order_date, CAST(order_delivered_customer_date AS DATE)) <= 3 THEN '0-3'
                  WHEN date_diff('day', order_date, CAST(order_delivered_customer_date AS DATE)) <= 7 THEN '4-7'
                  WHEN date_diff('day', order_date, CAST(order_delivered_customer_date AS DATE)) <= 14 THEN '8-14'
                  WHEN date_diff('day', order_date, CAST(order_delivered_customer_date AS DATE)) <= 30 THEN '15-30'
                  ELSE '31+' END AS lead_band
      FROM fact_orders WHERE order_delivered_customer_date IS NULL OR order_date IS NOT NULL),
a AS (SELECT lead_band, count(*) AS orders FROM b GROUP BY 1),
f AS (SELECT l.lead_band, coalesce(a.orders, 0) AS orders FROM
      (VALUES ('0-3'), ('4-7'), ('8-14'), ('15-30'), ('31+'), ('undelivered')) AS l(lead_band)
      LEFT JOIN a ON l.lead_band = a.lead_band)
SELECT lead_band, orders, 100.0 * orders / nullif(sum(orders) OVER (), 0) AS pct FROM f"""


def _delivery_stats(df: DataFrame, key: F.Column) -> DataFrame:
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.avg(delay_days()).alias("avg_delay_days"),
        F.count_if(delay_days() <= 0).alias("_on_time"),
    )
    return agg.withColumn("on_time_pct", pct("_on_time", "delivered")).withColumn(
        "undelivered", F.col("orders") - F.col("delivered")
    ).drop("_on_time")


def delivery_accuracy_monthly(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per purchase month: mean delay against the estimate, on-time rate and undelivered orders."""
    s = _delivery_stats(_dated(marketplace(spark, tables)), month_str("order_date").alias("month"))
    return s.select("month", "orders", "delivered", "avg_delay_days", "on_time_pct", "undelivered")


def _delivery_stats_sql(key: str, source: str, where: str = "") -> str:
    return f"""SELECT {key}, count(*) AS orders, count(o.order_delivered_customer_date) AS delivered,
       avg({DELAY_SQL}) AS avg_delay_days,
       100.0 * count(*) FILTER (WHERE {DELAY_SQL} <= 0) / nullif(count(o.order_delivered_customer_date), 0)
         AS on_time_pct, count(*) - count(o.order_delivered_customer_date) AS undelivered
FROM {source} {where} GROUP BY 1"""


DELIVERY_ACCURACY_MONTHLY_SQL = f"""{GOLD_SQL_WITH}
{_delivery_stats_sql("strftime(o.order_date, '%Y-%m') AS month", "fact_orders o", "WHERE o.order_date IS NOT NULL")}"""


def delivery_by_state(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per customer state: mean delay against the estimate, on-time rate and undelivered orders."""
    g = marketplace(spark, tables)
    o = g.fact_orders.join(persons(g).select("customer_id", "customer_state"), "customer_id")
    s = _delivery_stats(o, F.col("customer_state"))
    return s.select("customer_state", "orders", "delivered", "avg_delay_days", "on_time_pct", "undelivered")


DELIVERY_BY_STATE_SQL = f"""{GOLD_SQL_WITH}
{_delivery_stats_sql("c.customer_state", "fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id")}"""


def orders_by_weekday(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Orders and share per purchase weekday (0 = Monday) with a weekend flag."""
    o = _dated(marketplace(spark, tables))
    agg = o.groupBy(F.weekday("order_date").alias("weekday")).agg(F.count(F.lit(1)).alias("orders"))
    return agg.select(
        "weekday", "orders", share_of_total("orders").alias("share_pct"), F.col("weekday").isin(5, 6).alias("is_weekend")
    )


ORDERS_BY_WEEKDAY_SQL = f"""{GOLD_SQL_WITH}
SELECT CAST(isodow(order_date) - 1 AS INTEGER) AS weekday, count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct, isodow(order_date) - 1 IN (5, 6) AS is_weekend
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 4"""


def order_seasonality(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Orders per (year, month) and their index against that year's mean month with orders."""
    o = _dated(marketplace(spark, tables))
    agg = o.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return agg.withColumn("seasonal_index", F.col("orders") / F.avg("orders").over(Window.partitionBy("year")))


ORDER_SEASONALITY_SQL = f"""{GOLD_SQL_WITH}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS orders,
       count(*) / avg(count(*)) OVER (PARTITION BY CAST(year(order_date) AS INTEGER)) AS seasonal_index
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"""

FUNNEL = ("placed", "has items", "not cancelled", "delivered", "on time")


def order_bottlenecks(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Order funnel from placed to delivered on time, with orders lost at each stage."""
    g = marketplace(spark, tables)
    has_items = g.fact_order_items.select("order_id").distinct().withColumn("_items", F.lit(True))
    o = g.fact_orders.join(has_items, "order_id", "left")
    s2 = F.coalesce(F.col("_items"), F.lit(False))
    s3 = s2 & ~F.coalesce(F.col("order_status").isin("canceled", "cancelled", "unavailable"), F.lit(False))
    s4 = s3 & F.col("order_delivered_customer_date").isNotNull()
    s5 = s4 & on_time()
    counts = o.agg(
        F.count(F.lit(1)).alias("c1"), F.count_if(s2).alias("c2"), F.count_if(s3).alias("c3"),
        F.count_if(s4).alias("c4"), F.count_if(s5).alias("c5"),
    )
    stages = counts.select(
        F.col("c1").alias("_placed"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), F.col(f"c{i + 1}").alias("orders"))
                    for i, name in enumerate(FUNNEL)
                ]
            )
        ).alias("s"),
    ).select("s.stage_no", "s.stage", "s.orders", "_placed")
    prev = F.lag("orders").over(Window.orderBy("stage_no"))
    return stages.select(
        "stage_no", "stage", "orders", F.coalesce(prev - F.col("orders"), F.lit(0)).cast("bigint").alias("lost"),
        pct("orders", "_placed").alias("pct_of_placed"),
    )


ORDER_BOTTLENECKS_SQL = f"""{GOLD_SQL_WITH},
f AS (SELECT o.*, o.order_id IN (SELECT order_id FROM fact_order_items) AS s2 FROM fact_orders o),
g AS (SELECT *, s2 AND NOT coalesce(order_status IN ('canceled', 'cancelled', 'unavailable'), false) AS s3 FROM f),
h AS (SELECT *, s3 AND order_delivered_customer_date IS NOT NULL AS s4 FROM g),
k AS (SELECT *, s4 AND coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS s5 FROM h),
c AS (SELECT count(*) AS c1, count(*) FILTER (WHERE s2) AS c2, count(*) FILTER (WHERE s3) AS c3,
             count(*) FILTER (WHERE s4) AS c4, count(*) FILTER (WHERE s5) AS c5 FROM k),
u AS (SELECT 1 AS stage_no, 'placed' AS stage, c1 AS orders, c1 AS p FROM c
      UNION ALL SELECT 2, 'has items', c2, c1 FROM c UNION ALL SELECT 3, 'not cancelled', c3, c1 FROM c
      UNION ALL SELECT 4, 'delivered', c4, c1 FROM c UNION ALL SELECT 5, 'on time', c5, c1 FROM c)
SELECT stage_no, stage, orders, coalesce(lag(orders) OVER (ORDER BY stage_no) - orders, 0) AS lost,
       100.0 * orders / nullif(p, 0) AS pct_of_placed FROM u"""


def delay_elasticity(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean review score per whole day of delay, its change from the previous day present, and the steepest drop.

    The per-day result is bounded by the range of delays in days, so its
    windows run over a few hundred rows at most.
    """
    g = marketplace(spark, tables)
    o = (
        g.fact_orders.select("order_id", delay_days().alias("delay"))
        .where(F.col("delay").isNotNull())
        .join(order_scores(g), "order_id")
    )
    per_day = o.groupBy(F.ceil("delay").cast("bigint").alias("delay_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("score").alias("avg_score")
    )
    w = Window.orderBy("delay_day")
    changed = per_day.withColumn("score_change", F.col("avg_score") - F.lag("avg_score").over(w))
    neg = changed.withColumn("_neg", F.when(F.col("score_change") < 0, F.col("score_change")))
    steep = F.min(F.when(F.col("_neg").isNotNull(), F.struct(F.col("_neg"), F.col("delay_day")))).over(
        Window.partitionBy()
    )
    return neg.withColumn("_steep", steep).select(
        "delay_day", "orders", "avg_score", "score_change",
        F.coalesce(F.col("_steep.delay_day") == F.col("delay_day"), F.lit(False)).alias("steepest_drop"),
    )


DELAY_ELASTICITY_SQL = f"""{GOLD_SQL_WITH},
sc AS (SELECT order_id, avg(review_score) AS score FROM fact_reviews WHERE review_score IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(ceil({DELAY_SQL}) AS BIGINT) AS delay_day, sc.score FROM fact_orders o
      JOIN sc ON o.order_id = sc.order_id WHERE {DELAY_SQL} IS NOT NULL),
a AS (SELECT delay_day, count(*) AS orders, avg(score) AS avg_score FROM d GROUP BY 1),
c AS (SELECT *, avg_score - lag(avg_score) OVER (ORDER BY delay_day) AS score_change FROM a),
m AS (SELECT delay_day AS dd FROM c WHERE score_change < 0 ORDER BY score_change, delay_day LIMIT 1)
SELECT delay_day, orders, avg_score, score_change, coalesce(delay_day = (SELECT dd FROM m), false) AS steepest_drop
FROM c"""


def _distance_pairs(g: Gold) -> DataFrame:
    """Distinct (order, seller) pairs of delivered-with-estimate orders with both zip prefixes known.

    Orders are joined last, so the result is spread by order: sums per seller
    then combine before their shuffle, and no task holds all pairs of a large seller.
    """
    orders = (
        g.fact_orders.select("order_id", "customer_id", delay_days().alias("delay"))
        .where(F.col("delay").isNotNull())
        .join(g.dim_customers.select("customer_id", "customer_zip_code_prefix", "customer_state"), "customer_id")
        .where(F.col("customer_zip_code_prefix").isNotNull())
    )
    sellers = g.dim_sellers.select("seller_id", "seller_zip_code_prefix").where(
        F.col("seller_zip_code_prefix").isNotNull()
    )
    pairs = g.fact_order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    return (
        pairs.join(sellers, "seller_id")
        .join(orders, "order_id")
        .withColumn("distance", F.abs(F.col("customer_zip_code_prefix") - F.col("seller_zip_code_prefix")).cast("double"))
    )


DISTANCE_PAIRS_CTE = f"""
dp AS (SELECT pairs.order_id, pairs.seller_id, c.customer_state, {DELAY_SQL} AS delay,
              CAST(abs(c.customer_zip_code_prefix - s.seller_zip_code_prefix) AS DOUBLE) AS distance
       FROM (SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL) pairs
       JOIN fact_orders o ON pairs.order_id = o.order_id
       JOIN dim_customers c ON o.customer_id = c.customer_id
       JOIN dim_sellers s ON pairs.seller_id = s.seller_id
       WHERE {DELAY_SQL} IS NOT NULL AND c.customer_zip_code_prefix IS NOT NULL
         AND s.seller_zip_code_prefix IS NOT NULL)"""


def distance_delay(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Share of delivery-delay variance explained by zip-prefix distance (R²) and lying between sellers."""
    p = _distance_pairs(marketplace(spark, tables))
    overall = p.agg(
        F.count(F.lit(1)).alias("pairs"),
        corr_pop("distance", "delay").alias("_r"),
        F.avg("delay").alias("_mu"),
    )
    per_seller = p.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("delay").alias("_ms"))
    between = with_row(per_seller, overall.select("_mu")).agg(
        F.sum(F.col("_n") * (F.col("_ms") - F.col("_mu")) ** 2).alias("_between")
    )
    total = with_row(p, overall.select("_mu")).agg(
        F.sum((F.col("delay") - F.col("_mu")) ** 2).alias("_total")
    )
    return with_row(with_row(overall, between), total).select(
        "pairs",
        (F.col("_r") * F.col("_r")).alias("r2_distance"),
        F.try_divide(F.col("_between"), F.nullif(F.col("_total"), F.lit(0.0))).alias("seller_between_share"),
    )


DISTANCE_DELAY_SQL = f"""{GOLD_SQL_WITH},{DISTANCE_PAIRS_CTE},
m AS (SELECT avg(delay) AS mu FROM dp),
bs AS (SELECT sum(n * (ms - mu) * (ms - mu)) AS b FROM (SELECT count(*) AS n, avg(delay) AS ms FROM dp GROUP BY seller_id) t, m),
tt AS (SELECT sum((delay - mu) * (delay - mu)) AS t FROM dp, m),
r AS (SELECT count(*) AS pairs, covar_pop(distance, delay) / nullif(stddev_pop(distance) * stddev_pop(delay), 0) AS r FROM dp)
SELECT pairs, r * r AS r2_distance, b / nullif(t, 0) AS seller_between_share FROM r, bs, tt"""


def regional_promise_gap(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per customer state: mean delay and mean delay left after a least-squares fit on zip distance."""
    p = _distance_pairs(marketplace(spark, tables))
    fit = p.agg(
        F.coalesce(F.try_divide(F.covar_pop("distance", "delay"), F.nullif(F.var_pop("distance"), F.lit(0.0))), F.lit(0.0)).alias("_b"),
        F.avg("distance").alias("_mx"),
        F.avg("delay").alias("_my"),
    ).withColumn("_a", F.col("_my") - F.col("_b") * F.col("_mx"))
    resid = with_row(p, fit).withColumn(
        "_res", F.col("delay") - (F.col("_a") + F.col("_b") * F.col("distance"))
    )
    return resid.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("delay").alias("avg_delay_days"), F.avg("_res").alias("avg_residual_days")
    )


REGIONAL_PROMISE_GAP_SQL = f"""{GOLD_SQL_WITH},{DISTANCE_PAIRS_CTE},
f AS (SELECT coalesce(covar_pop(distance, delay) / nullif(var_pop(distance), 0), 0) AS b,
             avg(distance) AS mx, avg(delay) AS my FROM dp)
SELECT customer_state, count(*) AS pairs, avg(delay) AS avg_delay_days,
       avg(delay - ((my - b * mx) + b * distance)) AS avg_residual_days FROM dp, f GROUP BY 1"""


def weekday_delivery(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Lead time and delay per purchase weekday, with weekday/weekend subtotals and a grand total."""
    g = marketplace(spark, tables)
    o = _dated(g).where(F.col("order_delivered_customer_date").isNotNull()).select(
        F.weekday("order_date").alias("weekday"),
        days_between("order_date", "order_delivered_customer_date").alias("_lead"),
        delay_days().alias("_delay"),
    ).withColumn("is_weekend", F.col("weekday").isin(5, 6))
    return o.rollup("is_weekend", "weekday").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_lead").alias("avg_lead_days"), F.avg("_delay").alias("avg_delay_days")
    ).select("is_weekend", "weekday", "orders", "avg_lead_days", "avg_delay_days")


WEEKDAY_DELIVERY_SQL = f"""{GOLD_SQL_WITH},
d AS (SELECT CAST(isodow(o.order_date) - 1 AS INTEGER) AS weekday, isodow(o.order_date) - 1 IN (5, 6) AS is_weekend,
             date_diff('day', o.order_date, CAST(o.order_delivered_customer_date AS DATE)) AS lead, {DELAY_SQL} AS delay
      FROM fact_orders o WHERE o.order_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT is_weekend, weekday, count(*) AS orders, avg(lead) AS avg_lead_days, avg(delay) AS avg_delay_days
FROM d GROUP BY ROLLUP (is_weekend, weekday)"""


def estimate_padding_trend(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per purchase month: promised days, actual lead days, the padding between them and the on-time rate."""
    g = marketplace(spark, tables)
    o = _dated(g).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    agg = o.groupBy(month_str("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_between("order_date", "order_estimated_delivery_date")).alias("avg_promised_days"),
        F.avg(days_between("order_date", "order_delivered_customer_date")).alias("avg_lead_days"),
        pct(F.count_if(on_time()), F.count(F.lit(1))).alias("on_time_pct"),
    )
    return agg.select(
        "month", "orders", "avg_promised_days", "avg_lead_days",
        (F.col("avg_promised_days") - F.col("avg_lead_days")).alias("avg_gap_days"), "on_time_pct",
    )


ESTIMATE_PADDING_TREND_SQL = f"""{GOLD_SQL_WITH},
a AS (SELECT strftime(o.order_date, '%Y-%m') AS month, count(*) AS orders,
             avg(date_diff('day', o.order_date, CAST(o.order_estimated_delivery_date AS DATE))) AS avg_promised_days,
             avg(date_diff('day', o.order_date, CAST(o.order_delivered_customer_date AS DATE))) AS avg_lead_days,
             100.0 * count(*) FILTER (WHERE {ON_TIME_SQL}) / count(*) AS on_time_pct
      FROM fact_orders o WHERE o.order_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL GROUP BY 1)
SELECT month, orders, avg_promised_days, avg_lead_days, avg_promised_days - avg_lead_days AS avg_gap_days,
       on_time_pct FROM a"""
