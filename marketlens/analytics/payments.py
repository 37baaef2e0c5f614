"""Payment analyses: method mix, installments, reconciliation against items, and drift.

Payment type is the clean (trimmed, lower-cased) value, so 'credit card' and
'credit_card' stay two types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import labels, money, order_scores, order_totals
from marketlens.analytics.overview import share_of_total
from marketlens.analytics.revenue import INSTALLMENT_BUCKETS, installment_bucket
from marketlens.functions import month_str, pct
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace


def payment_method_mix(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Share of paid orders using each payment type; an order with two types counts for both."""
    g = marketplace(spark, tables)
    typed = g.fact_payments.where(F.col("payment_type").isNotNull()).select("order_id", "payment_type")
    paid = typed.agg(F.count_distinct("order_id").alias("_paid"))
    by_type = typed.distinct().groupBy("payment_type").agg(F.count(F.lit(1)).alias("orders"))
    return with_row(by_type, paid).select(
        "payment_type", "orders", pct("orders", "_paid").alias("pct_of_paid_orders")
    )


PAYMENT_METHOD_MIX_SQL = f"""{GOLD_SQL_WITH},
t AS (SELECT order_id, payment_type FROM fact_payments WHERE payment_type IS NOT NULL)
SELECT payment_type, count(DISTINCT order_id) AS orders,
       100.0 * count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM t) AS pct_of_paid_orders
FROM t GROUP BY 1"""


def installment_distribution(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Payment rows and their share per installment count (NULL counts left out)."""
    g = marketplace(spark, tables)
    agg = (
        g.fact_payments.where(F.col("payment_installments").isNotNull())
        .groupBy("payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    return agg.withColumn("share_pct", share_of_total("payments"))


INSTALLMENT_DISTRIBUTION_SQL = f"""{GOLD_SQL_WITH}
SELECT payment_installments, count(*) AS payments, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fact_payments WHERE payment_installments IS NOT NULL GROUP BY 1"""


def reconciliation_frame(g: Gold) -> DataFrame:
    """Per order id in orders, items or payments: paid, ordered (price + freight) and their difference (decimals)."""
    paid = g.fact_payments.groupBy("order_id").agg(F.coalesce(F.sum("payment_value"), F.lit(0)).alias("paid"))
    ordered = order_totals(g).select("order_id", F.col("revenue").alias("ordered"))
    ids = g.fact_orders.select("order_id")
    r = ids.join(ordered, "order_id", "full").join(paid, "order_id", "full")
    diff = F.col("paid") - F.col("ordered")
    label = (
        F.when(F.col("ordered").isNull(), "no items")
        .when(F.col("paid").isNull(), "no payment")
        .when(F.abs(diff) <= 0.01, "match")
        .when(F.col("paid") > F.col("ordered"), "over")
        .otherwise("under")
    )
    return r.select("order_id", "paid", "ordered", diff.alias("difference"), label.alias("reconciliation"))


def payment_reconciliation(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per order: amount paid against price plus freight ordered, as match, over, under, no items or no payment."""
    r = reconciliation_frame(marketplace(spark, tables))
    return r.select(
        "order_id", money("paid").alias("paid"), money("ordered").alias("ordered"),
        money("difference").alias("difference"), "reconciliation",
    )


RECONCILIATION_CTE = """
pd AS (SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM fact_payments GROUP BY 1),
od AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS ordered FROM fact_order_items GROUP BY 1),
ids AS (SELECT order_id FROM fact_orders UNION SELECT order_id FROM pd UNION SELECT order_id FROM od),
rec AS (SELECT ids.order_id, pd.paid, od.ordered, pd.paid - od.ordered AS difference,
               CASE WHEN od.ordered IS NULL THEN 'no items' WHEN pd.paid IS NULL THEN 'no payment'
                    WHEN abs(pd.paid - od.ordered) <= 0.01 THEN 'match' WHEN pd.paid > od.ordered THEN 'over'
                    ELSE 'under' END AS reconciliation
        FROM ids LEFT JOIN pd ON ids.order_id = pd.order_id LEFT JOIN od ON ids.order_id = od.order_id)"""

PAYMENT_RECONCILIATION_SQL = f"""{GOLD_SQL_WITH},{RECONCILIATION_CTE}
SELECT order_id, CAST(paid AS DOUBLE) AS paid, CAST(ordered AS DOUBLE) AS ordered,
       CAST(difference AS DOUBLE) AS difference, reconciliation FROM rec"""


def installment_behavior(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order value and review score by the bucket of an order's highest installment count."""
    g = marketplace(spark, tables)
    inst = g.fact_payments.groupBy("order_id").agg(F.max("payment_installments").alias("_max"))
    o = (
        g.fact_orders.select("order_id")
        .join(inst, "order_id")
        .join(order_totals(g).select("order_id", "revenue"), "order_id", "left")
        .join(order_scores(g), "order_id", "left")
    )
    agg = o.groupBy(installment_bucket("_max").alias("installment_bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(money("revenue")).alias("aov"), F.avg("score").alias("avg_score")
    )
    return F.broadcast(labels(spark, "installment_bucket", INSTALLMENT_BUCKETS)).join(
        agg, "installment_bucket", "left"
    ).select("installment_bucket", F.coalesce("orders", F.lit(0)).alias("orders"), "aov", "avg_score")


INSTALLMENT_BEHAVIOR_SQL = f"""{GOLD_SQL_WITH},
i AS (SELECT order_id, max(payment_installments) AS k FROM fact_payments GROUP BY 1),
r AS (SELECT order_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DOUBLE) AS revenue
      FROM fact_order_items GROUP BY 1),
sc AS (SELECT order_id, avg(review_score) AS score FROM fact_reviews WHERE review_score IS NOT NULL GROUP BY 1),
o AS (SELECT CASE WHEN k <= 1 THEN '1 (Full)' WHEN k <= 3 THEN '2-3' WHEN k <= 6 THEN '4-6' WHEN k <= 12 THEN '7-12'
                  ELSE '13+' END AS installment_bucket, r.revenue, sc.score
      FROM fact_orders f JOIN i ON f.order_id = i.order_id LEFT JOIN r ON f.order_id = r.order_id
      LEFT JOIN sc ON f.order_id = sc.order_id),
a AS (SELECT installment_bucket, count(*) AS orders, avg(revenue) AS aov, avg(score) AS avg_score FROM o GROUP BY 1)
SELECT l.installment_bucket, coalesce(a.orders, 0) AS orders, a.aov, a.avg_score
FROM (VALUES ('1 (Full)'), ('2-3'), ('4-6'), ('7-12'), ('13+')) AS l(installment_bucket)
LEFT JOIN a ON l.installment_bucket = a.installment_bucket"""


def payment_type_monthly(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Amount paid and payment rows per purchase month and payment type."""
    g = marketplace(spark, tables)
    p = g.fact_payments.where(F.col("payment_type").isNotNull()).join(
        g.fact_orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id"
    )
    return p.groupBy(month_str("order_date").alias("month"), "payment_type").agg(
        money(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("total_value"), F.count(F.lit(1)).alias("payments")
    )


PAYMENT_TYPE_MONTHLY_SQL = f"""{GOLD_SQL_WITH}
SELECT strftime(o.order_date, '%Y-%m') AS month, p.payment_type,
       CAST(coalesce(sum(p.payment_value), 0) AS DOUBLE) AS total_value, count(*) AS payments
FROM fact_payments p JOIN fact_orders o ON p.order_id = o.order_id
WHERE o.order_date IS NOT NULL AND p.payment_type IS NOT NULL GROUP BY 1, 2"""


def payment_drift(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Monthly difference between amounts paid and ordered, in money and as % of the amount ordered."""
    g = marketplace(spark, tables)
    r = reconciliation_frame(g).where(F.col("reconciliation").isin("match", "over", "under"))
    dated = g.fact_orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    m = r.join(dated, "order_id").groupBy(month_str("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("ordered")).alias("ordered"),
        money(F.sum("difference")).alias("drift"),
    )
    m = m.withColumn("drift_pct", pct("drift", "ordered"))
    return m.withColumn("drift_pct_change", F.col("drift_pct") - F.lag("drift_pct").over(Window.orderBy("month")))


PAYMENT_DRIFT_SQL = f"""{GOLD_SQL_WITH},{RECONCILIATION_CTE},
m AS (SELECT strftime(o.order_date, '%Y-%m') AS month, count(*) AS orders, CAST(sum(ordered) AS DOUBLE) AS ordered,
             CAST(sum(difference) AS DOUBLE) AS drift
      FROM rec JOIN fact_orders o ON rec.order_id = o.order_id
      WHERE rec.reconciliation IN ('match', 'over', 'under') AND o.order_date IS NOT NULL GROUP BY 1),
p AS (SELECT *, 100.0 * drift / nullif(ordered, 0) AS drift_pct FROM m)
SELECT *, drift_pct - lag(drift_pct) OVER (ORDER BY month) AS drift_pct_change FROM p"""
