"""Review analyses: trend, state, delay, payment type, response time, freight ratio, timing, order size.

An order's score is the mean of its non-NULL review scores; analyses by
order use it so an order with two reviews weighs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import delay_days, labels, order_scores, order_totals, persons
from marketlens.functions import corr_pop, day_delay, month_str, pct
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace

ORDER_SCORES_CTE = """
sc AS (SELECT order_id, avg(review_score) AS score FROM fact_reviews WHERE review_score IS NOT NULL GROUP BY 1)"""
DELAY_SQL = "date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400.0"


def review_trend(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean review score per month of review creation."""
    g = marketplace(spark, tables)
    r = g.fact_reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_score").isNotNull())
    return r.groupBy(month_str("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )


REVIEW_TREND_SQL = f"""{GOLD_SQL_WITH}
SELECT strftime(review_creation_date, '%Y-%m') AS month, count(*) AS reviews, avg(review_score) AS avg_score
FROM fact_reviews WHERE review_creation_date IS NOT NULL AND review_score IS NOT NULL GROUP BY 1"""


def review_by_state(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order review score per customer state."""
    g = marketplace(spark, tables)
    o = (
        g.fact_orders.select("order_id", "customer_id")
        .join(order_scores(g), "order_id")
        .join(persons(g).select("customer_id", "customer_state"), "customer_id")
    )
    return o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), F.avg("score").alias("avg_score"))


REVIEW_BY_STATE_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE}
SELECT c.customer_state, count(*) AS orders, avg(sc.score) AS avg_score
FROM fact_orders o JOIN sc ON o.order_id = sc.order_id JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY 1"""

DELAY_BANDS = ("undelivered", "no estimate", "<=-7", "-7..0", "0..3", "3..7", ">7")


def review_by_delay(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order review score by how early or late the order arrived against its estimate; seven rows."""
    g = marketplace(spark, tables)
    d = delay_days()
    band = (
        F.when(F.col("order_delivered_customer_date").isNull(), "undelivered")
        .when(F.col("order_estimated_delivery_date").isNull(), "no estimate")
        .when(d <= -7, "<=-7")
        .when(d <= 0, "-7..0")
        .when(d <= 3, "0..3")
        .when(d <= 7, "3..7")
        .otherwise(">7")
    )
    o = g.fact_orders.join(order_scores(g), "order_id")
    agg = o.groupBy(band.alias("delay_band")).agg(F.count(F.lit(1)).alias("orders"), F.avg("score").alias("avg_score"))
    return F.broadcast(labels(spark, "delay_band", DELAY_BANDS)).join(agg, "delay_band", "left").select(
        "delay_band", F.coalesce("orders", F.lit(0)).alias("orders"), "avg_score"
    )


REVIEW_BY_DELAY_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
b AS (SELECT CASE WHEN o.order_delivered_customer_date IS NULL THEN 'undelivered'
                  WHEN o.order_estimated_delivery_date IS NULL THEN 'no estimate'
                  WHEN {DELAY_SQL} <= -7 THEN '<=-7' WHEN {DELAY_SQL} <= 0 THEN '-7..0'
                  WHEN {DELAY_SQL} <= 3 THEN '0..3' WHEN {DELAY_SQL} <= 7 THEN '3..7' ELSE '>7' END AS delay_band,
             sc.score FROM fact_orders o JOIN sc ON o.order_id = sc.order_id),
a AS (SELECT delay_band, count(*) AS orders, avg(score) AS avg_score FROM b GROUP BY 1)
SELECT l.delay_band, coalesce(a.orders, 0) AS orders, a.avg_score
FROM (VALUES ('undelivered'), ('no estimate'), ('<=-7'), ('-7..0'), ('0..3'), ('3..7'), ('>7')) AS l(delay_band)
LEFT JOIN a ON l.delay_band = a.delay_band"""


def review_by_payment_type(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order review score per payment type; an order counts once per type it used."""
    g = marketplace(spark, tables)
    pairs = g.fact_payments.where(F.col("payment_type").isNotNull()).select("order_id", "payment_type").distinct()
    return (
        pairs.join(order_scores(g), "order_id")
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("score").alias("avg_score"))
    )


REVIEW_BY_PAYMENT_TYPE_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
pairs AS (SELECT DISTINCT order_id, payment_type FROM fact_payments WHERE payment_type IS NOT NULL)
SELECT payment_type, count(*) AS orders, avg(score) AS avg_score FROM pairs JOIN sc ON pairs.order_id = sc.order_id
GROUP BY 1"""


def _reviews_after_delivery(spark: SparkSession, tables: str | Gold) -> DataFrame:
    g = marketplace(spark, tables)
    delivered = g.fact_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "order_delivered_customer_date"
    )
    r = g.fact_reviews.where(F.col("review_score").isNotNull() & F.col("review_creation_date").isNotNull())
    return r.join(delivered, "order_id")


def review_response_time(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean days from delivery to review per score, and the correlation of days with score."""
    r = _reviews_after_delivery(spark, tables).withColumn(
        "_days", day_delay("review_creation_date", "order_delivered_customer_date")
    )
    corr = r.agg(corr_pop("_days", "review_score").alias("correlation"))
    per_score = r.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"), F.avg("_days").alias("avg_days"))
    return with_row(per_score, corr)


REVIEWS_AFTER_DELIVERY_CTE = """
rd AS (SELECT r.review_score, r.review_creation_date, o.order_delivered_customer_date AS d
       FROM fact_reviews r JOIN fact_orders o ON r.order_id = o.order_id
       WHERE r.review_score IS NOT NULL AND r.review_creation_date IS NOT NULL
         AND o.order_delivered_customer_date IS NOT NULL)"""

REVIEW_RESPONSE_TIME_SQL = f"""{GOLD_SQL_WITH},{REVIEWS_AFTER_DELIVERY_CTE},
x AS (SELECT review_score, date_diff('second', d, review_creation_date) / 86400.0 AS days FROM rd),
c AS (SELECT covar_pop(days, review_score) / nullif(stddev_pop(days) * stddev_pop(review_score), 0) AS correlation FROM x)
SELECT review_score, count(*) AS reviews, avg(days) AS avg_days, any_value(c.correlation) AS correlation
FROM x, c GROUP BY 1"""

RATIO_BANDS = ("<0.1", "0.1-0.25", "0.25-0.5", ">=0.5")


def freight_ratio_review(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """For orders delivered on time: mean review score by band of freight / price; four rows."""
    g = marketplace(spark, tables)
    on_time = g.fact_orders.where(
        F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
    ).select("order_id")
    t = order_totals(g).where(F.col("goods") > 0).select("order_id", "goods", "freight")
    o = on_time.join(t, "order_id").join(order_scores(g), "order_id")
    # Exact decimals: a ratio of just 0.1 belongs to the band that starts there.
    below = lambda times: F.col("freight") * times < F.col("goods")
    band = F.when(below(10), "<0.1").when(below(4), "0.1-0.25").when(below(2), "0.25-0.5").otherwise(">=0.5")
    agg = o.groupBy(band.alias("ratio_band")).agg(F.count(F.lit(1)).alias("orders"), F.avg("score").alias("avg_score"))
    return F.broadcast(labels(spark, "ratio_band", RATIO_BANDS)).join(agg, "ratio_band", "left").select(
        "ratio_band", F.coalesce("orders", F.lit(0)).alias("orders"), "avg_score"
    )


FREIGHT_RATIO_REVIEW_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
t AS (SELECT order_id, coalesce(sum(freight_value), 0) AS freight, sum(price) AS goods
      FROM fact_order_items GROUP BY 1 HAVING coalesce(sum(price), 0) > 0),
o AS (SELECT CASE WHEN freight * 10 < goods THEN '<0.1' WHEN freight * 4 < goods THEN '0.1-0.25'
                  WHEN freight * 2 < goods THEN '0.25-0.5' ELSE '>=0.5' END AS ratio_band, sc.score
      FROM fact_orders f JOIN t ON f.order_id = t.order_id JOIN sc ON f.order_id = sc.order_id
      WHERE f.order_delivered_customer_date <= f.order_estimated_delivery_date),
a AS (SELECT ratio_band, count(*) AS orders, avg(score) AS avg_score FROM o GROUP BY 1)
SELECT l.ratio_band, coalesce(a.orders, 0) AS orders, a.avg_score
FROM (VALUES ('<0.1'), ('0.1-0.25'), ('0.25-0.5'), ('>=0.5')) AS l(ratio_band) LEFT JOIN a ON l.ratio_band = a.ratio_band"""


def review_timing_split(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Score distribution of reviews written before delivery, within a day after it, and later."""
    r = _reviews_after_delivery(spark, tables)
    secs = F.timestamp_diff("SECOND", F.col("order_delivered_customer_date"), F.col("review_creation_date"))
    timing = F.when(secs < 0, "before").when(secs <= 86400, "within a day").otherwise("later")
    agg = r.groupBy(timing.alias("timing"), "review_score").agg(F.count(F.lit(1)).alias("reviews"))
    return agg.withColumn("pct", pct(F.col("reviews"), F.sum("reviews").over(Window.partitionBy("timing"))))


REVIEW_TIMING_SPLIT_SQL = f"""{GOLD_SQL_WITH},{REVIEWS_AFTER_DELIVERY_CTE},
t AS (SELECT CASE WHEN review_creation_date < d THEN 'before'
                  WHEN date_diff('second', d, review_creation_date) <= 86400 THEN 'within a day' ELSE 'later' END
             AS timing, review_score FROM rd)
SELECT timing, review_score, count(*) AS reviews,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY timing) AS pct FROM t GROUP BY 1, 2"""

SIZE_BANDS = ("1", "2", "3", "4+")


def order_size_review(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Review score and share of low scores (≤ 2) by number of item rows in the order; four rows."""
    g = marketplace(spark, tables)
    o = (
        g.fact_orders.select("order_id")
        .join(order_totals(g).select("order_id", "item_rows"), "order_id")
        .join(order_scores(g), "order_id")
    )
    band = F.when(F.col("item_rows") >= 4, "4+").otherwise(F.col("item_rows").cast("string"))
    agg = o.groupBy(band.alias("size_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("score").alias("avg_score"),
        pct(F.count_if(F.col("score") <= 2), F.count(F.lit(1))).alias("pct_low"),
    )
    return F.broadcast(labels(spark, "size_band", SIZE_BANDS)).join(agg, "size_band", "left").select(
        "size_band", F.coalesce("orders", F.lit(0)).alias("orders"), "avg_score", "pct_low"
    )


ORDER_SIZE_REVIEW_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
n AS (SELECT order_id, count(*) AS k FROM fact_order_items GROUP BY 1),
o AS (SELECT CASE WHEN k >= 4 THEN '4+' ELSE CAST(k AS VARCHAR) END AS size_band, sc.score
      FROM fact_orders f JOIN n ON f.order_id = n.order_id JOIN sc ON f.order_id = sc.order_id),
a AS (SELECT size_band, count(*) AS orders, avg(score) AS avg_score,
             100.0 * count(*) FILTER (WHERE score <= 2) / count(*) AS pct_low FROM o GROUP BY 1)
SELECT l.size_band, coalesce(a.orders, 0) AS orders, a.avg_score, a.pct_low
FROM (VALUES ('1'), ('2'), ('3'), ('4+')) AS l(size_band) LEFT JOIN a ON l.size_band = a.size_band"""
