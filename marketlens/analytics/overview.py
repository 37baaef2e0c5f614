"""Executive overview: scorecards, monthly growth, order status and review health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import (
    money,
    on_time,
    order_facts,
    order_scores,
    order_totals,
    revenue_orders,
)
from marketlens.functions import month_str, pct, r2
from marketlens.operators.materialize import materialize
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace

PENDING_STATUSES = ("approved", "created", "invoiced", "processing", "shipped", "unavailable")


def wide_orders(g: Gold) -> DataFrame:
    """Orders left-joined to items, payments, reviews and customer: one row per item × payment × review.

    The customer comes first, while there is one row per order to shuffle by ``customer_id``.
    """
    return (
        g.fact_orders.join(g.dim_customers, "customer_id", "left")
        .join(g.fact_order_items, "order_id", "left")
        .join(g.fact_payments, "order_id", "left")
        .join(g.fact_reviews, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "order_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
            "review_id",
            "review_score",
            "review_creation_date",
            "review_answer_timestamp",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        )
    )


def order_wide(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """The fanned-out wide frame of every order with its items, payments, reviews and customer."""
    return wide_orders(marketplace(spark, tables))


WIDE_ORDERS_SELECT = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
       i.price, i.freight_value, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       r.review_id, r.review_score, r.review_creation_date, r.review_answer_timestamp,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM fact_orders o
LEFT JOIN fact_order_items i ON o.order_id = i.order_id
LEFT JOIN fact_payments p ON o.order_id = p.order_id
LEFT JOIN fact_reviews r ON o.order_id = r.order_id
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id"""

ORDER_WIDE_SQL = f"{GOLD_SQL_WITH}{WIDE_ORDERS_SELECT}"


def scorecard_joined_rows(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """The KPI scorecard as totals over the fanned-out wide rows (payments and deliveries inflated).

    The wide frame is never materialized: each order's items, payments and
    reviews are counted first, and every row total is an order-grain sum
    weighted by the multiplicity the fan-out would give it. An order with many
    items, payments and reviews therefore costs one row, not their product.
    """
    g = marketplace(spark, tables)
    items = g.fact_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_i"))
    pays = g.fact_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_p"),
        F.sum("payment_value").alias("s_pv"),
        F.sum("payment_installments").alias("s_pi"),
    )
    revs = g.fact_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_r"),
        F.sum("review_score").alias("s_rs"),
        F.count("review_score").alias("c_rs"),
    )
    o = (
        g.fact_orders.select(
            "order_id", "customer_id", "order_delivered_customer_date", "order_estimated_delivery_date"
        )
        .join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .join(revs, "order_id", "left")
    )
    mi = F.coalesce(F.col("n_i"), F.lit(1))
    mp = F.coalesce(F.col("n_p"), F.lit(1))
    mr = F.coalesce(F.col("n_r"), F.lit(1))
    rows = mi * mp * mr
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    totals = o.agg(
        F.coalesce(F.sum(F.col("s_pi") * mi * mr), F.lit(0)).cast("bigint").alias("total_installments"),
        F.coalesce(F.sum(F.col("s_pv") * mi * mr), F.lit(0)).cast("double").alias("total_payment"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.try_divide(
            F.sum(F.col("s_rs") * mi * mp).cast("double"), F.sum(F.col("c_rs") * mi * mp).cast("double")
        ).alias("avg_review_score"),
        F.coalesce(F.sum(F.when(delivered.isNotNull(), rows)), F.lit(0)).cast("bigint").alias("total_delivered"),
        F.coalesce(F.sum(F.when(delivered <= estimate, rows)), F.lit(0)).cast("bigint").alias("on_time"),
        F.coalesce(F.sum(F.when(delivered > estimate, rows)), F.lit(0)).cast("bigint").alias("late_orders"),
    )
    sellers = (
        g.fact_order_items.join(g.fact_orders.select("order_id"), "order_id", "left_semi")
        .agg(F.count_distinct("seller_id").alias("active_sellers"))
    )
    return with_row(totals, sellers).select(
        "total_installments",
        "total_payment",
        (F.col("total_payment") / 1_000_000).alias("total_payment_millions"),
        "total_orders",
        "active_customers",
        "active_sellers",
        F.try_divide(F.col("total_payment"), F.col("total_orders").cast("double")).alias("aov"),
        "avg_review_score",
        "total_delivered",
        "on_time",
        "late_orders",
        pct("on_time", "total_delivered").alias("on_time_pct"),
    )


SCORECARD_JOINED_ROWS_SQL = f"""{GOLD_SQL_WITH},
w AS ({WIDE_ORDERS_SELECT})
SELECT CAST(coalesce(sum(payment_installments), 0) AS BIGINT) AS total_installments,
       CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS total_payment,
       CAST(coalesce(sum(payment_value), 0) AS DOUBLE) / 1000000 AS total_payment_millions,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT seller_id) AS active_sellers,
       CAST(coalesce(sum(payment_value), 0) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS aov,
       avg(review_score) AS avg_review_score,
       count(order_delivered_customer_date) AS total_delivered,
       count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS on_time,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       100.0 * count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)
         / nullif(count(order_delivered_customer_date), 0) AS on_time_pct
FROM w"""


def growth_pct(value: str) -> F.Column:
    """(value / previous row's value − 1) × 100, rounded half to even; NULL for the first row or a 0 base."""
    prev = F.lag(F.col(value)).over(Window.orderBy("month"))
    return r2((F.try_divide(F.col(value).cast("double"), prev.cast("double")) - 1) * 100)


def monthly_growth(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Month-over-month growth of revenue (price + freight) and orders, against the previous month present."""
    g = marketplace(spark, tables)
    per_order = order_facts(g, totals=True).where(F.col("order_date").isNotNull())
    monthly = per_order.groupBy(month_str("order_date").alias("month")).agg(
        money(F.coalesce(F.sum("goods"), F.lit(0)) + F.coalesce(F.sum("freight"), F.lit(0))).alias(
            "total_revenue"
        ),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return monthly.select(
        "month",
        "total_revenue",
        "total_orders",
        growth_pct("total_revenue").alias("mom_revenue_growth_pct"),
        growth_pct("total_orders").alias("mom_order_growth_pct"),
    )


MONTHLY_GROWTH_SQL = f"""{GOLD_SQL_WITH},
m AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month,
         CAST(coalesce(sum(i.price), 0) + coalesce(sum(i.freight_value), 0) AS DOUBLE) AS total_revenue,
         count(DISTINCT o.order_id) AS total_orders
  FROM fact_orders o LEFT JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_date IS NOT NULL GROUP BY 1
)
SELECT month, total_revenue, total_orders,
  round_even((total_revenue / nullif(lag(total_revenue) OVER (ORDER BY month), 0) - 1) * 100, 2)
    AS mom_revenue_growth_pct,
  round_even((total_orders / nullif(lag(total_orders) OVER (ORDER BY month), 0) - 1) * 100, 2)
    AS mom_order_growth_pct
FROM m"""


def share_of_total(value: str) -> F.Column:
    """value / sum of value over the whole (small, aggregated) result × 100."""
    return pct(F.col(value), F.sum(value).over(Window.partitionBy()))


def status_mix(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Share of orders per status, with in-progress statuses merged into 'Pending'."""
    g = marketplace(spark, tables)
    status = F.when(F.col("order_status").isin(list(PENDING_STATUSES)), F.lit("Pending")).otherwise(
        F.col("order_status")
    )
    counts = (
        g.fact_orders.where(F.col("order_status").isNotNull())
        .groupBy(status.alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return counts.select("status", "orders", r2(share_of_total("orders")).alias("percentage"))


STATUS_MIX_SQL = f"""{GOLD_SQL_WITH},
s AS (
  SELECT CASE WHEN order_status IN ('approved','created','invoiced','processing','shipped','unavailable')
              THEN 'Pending' ELSE order_status END AS status, count(*) AS orders
  FROM fact_orders WHERE order_status IS NOT NULL GROUP BY 1
)
SELECT status, orders, round_even(100.0 * orders / sum(orders) OVER (), 2) AS percentage FROM s"""


def status_summary(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Orders and revenue (price + freight) per clean order status, with shares of both."""
    g = marketplace(spark, tables)
    per_order = g.fact_orders.where(F.col("order_status").isNotNull()).join(
        order_totals(g).select("order_id", "revenue"), "order_id", "left"
    )
    by_status = per_order.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue"),
    )
    return by_status.select(
        "order_status",
        "total_orders",
        "total_revenue",
        r2(share_of_total("total_orders")).alias("order_share_pct"),
        r2(share_of_total("total_revenue")).alias("revenue_share_pct"),
    )


STATUS_SUMMARY_SQL = f"""{GOLD_SQL_WITH},
per_order AS (
  SELECT o.order_id, o.order_status,
         coalesce(sum(i.price), 0) + coalesce(sum(i.freight_value), 0) AS revenue
  FROM fact_orders o LEFT JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_status IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT order_status, count(*) AS total_orders, CAST(sum(revenue) AS DOUBLE) AS total_revenue
  FROM per_order GROUP BY 1
)
SELECT order_status, total_orders, total_revenue,
  round_even(100.0 * total_orders / nullif(sum(total_orders) OVER (), 0), 2) AS order_share_pct,
  round_even(100.0 * total_revenue / nullif(sum(total_revenue) OVER (), 0), 2) AS revenue_share_pct
FROM s"""


def revenue_at_risk(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Revenue of orders not (yet) delivered against all revenue, from the status summary."""
    return risk_of_statuses(status_summary(spark, tables))


def risk_of_statuses(summary: DataFrame) -> DataFrame:
    """``revenue_at_risk`` of a status summary that is already built."""
    totals = summary.agg(
        F.coalesce(F.sum(F.when(F.col("order_status") != "delivered", F.col("total_revenue"))), F.lit(0.0)).alias(
            "revenue_at_risk"
        ),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
    )
    return totals.select("revenue_at_risk", "total_revenue", pct("revenue_at_risk", "total_revenue").alias("risk_pct"))


REVENUE_AT_RISK_SQL = f"""WITH s AS ({STATUS_SUMMARY_SQL})
SELECT coalesce(sum(total_revenue) FILTER (WHERE order_status <> 'delivered'), 0) AS revenue_at_risk,
       coalesce(sum(total_revenue), 0) AS total_revenue,
       100.0 * coalesce(sum(total_revenue) FILTER (WHERE order_status <> 'delivered'), 0)
         / nullif(coalesce(sum(total_revenue), 0), 0) AS risk_pct
FROM s"""


def review_distribution(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Number and share of reviews per non-NULL review score."""
    g = marketplace(spark, tables)
    counts = (
        g.fact_reviews.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("number_of_reviews"))
    )
    return counts.select(
        "review_score", "number_of_reviews", r2(share_of_total("number_of_reviews")).alias("percentage")
    )


REVIEW_DISTRIBUTION_SQL = f"""{GOLD_SQL_WITH}
SELECT review_score, count(*) AS number_of_reviews,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage
FROM fact_reviews WHERE review_score IS NOT NULL GROUP BY 1"""


def review_kpis(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Review count, mean score, and five-star and one-star shares (NULL scores in the denominators)."""
    g = marketplace(spark, tables)
    s = F.col("review_score")
    return g.fact_reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg(s).alias("avg_score"),
        pct(F.count_if(s == 5), F.count(F.lit(1))).alias("five_star_pct"),
        pct(F.count_if(s == 1), F.count(F.lit(1))).alias("one_star_pct"),
    )


REVIEW_KPIS_SQL = f"""{GOLD_SQL_WITH}
SELECT count(*) AS total_reviews, avg(review_score) AS avg_score,
       100.0 * count(*) FILTER (WHERE review_score = 5) / nullif(count(*), 0) AS five_star_pct,
       100.0 * count(*) FILTER (WHERE review_score = 1) / nullif(count(*), 0) AS one_star_pct
FROM fact_reviews"""

SEGMENTS = ("Satisfied (4-5)", "Neutral (3)", "Unsatisfied (1-2)")


def satisfaction_segments(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Reviews counted as satisfied (4-5), neutral (3) and unsatisfied (1-2); always three rows."""
    g = marketplace(spark, tables)
    s = F.col("review_score")
    counts = g.fact_reviews.agg(
        F.count_if(s >= 4).alias("a"), F.count_if(s == 3).alias("b"), F.count_if(s <= 2).alias("c")
    )
    long = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(SEGMENTS[0]).alias("customer_segment"), F.col("a").alias("orders")),
                F.struct(F.lit(SEGMENTS[1]).alias("customer_segment"), F.col("b").alias("orders")),
                F.struct(F.lit(SEGMENTS[2]).alias("customer_segment"), F.col("c").alias("orders")),
            )
        ).alias("s"),
        (F.col("a") + F.col("b") + F.col("c")).alias("_total"),
    )
    return long.select(
        "s.customer_segment", "s.orders", r2(pct(F.col("s.orders"), F.col("_total"))).alias("percentage")
    )


SATISFACTION_SEGMENTS_SQL = f"""{GOLD_SQL_WITH},
c AS (
  SELECT count(*) FILTER (WHERE review_score >= 4) AS a, count(*) FILTER (WHERE review_score = 3) AS b,
         count(*) FILTER (WHERE review_score <= 2) AS c FROM fact_reviews
),
l AS (
  SELECT 'Satisfied (4-5)' AS customer_segment, a AS orders, a + b + c AS t FROM c
  UNION ALL SELECT 'Neutral (3)', b, a + b + c FROM c
  UNION ALL SELECT 'Unsatisfied (1-2)', c, a + b + c FROM c
)
SELECT customer_segment, orders, round_even(100.0 * orders / nullif(t, 0), 2) AS percentage FROM l"""


def scorecard(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Executive KPIs at the right grain: each fact is reduced to the order before they meet."""
    g = marketplace(spark, tables)
    rev = revenue_orders(g, totals=True).where(F.col("item_rows").isNotNull()).agg(
        money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        F.count(F.lit(1)).alias("revenue_orders"),
    )
    base = order_facts(g, person=True).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("persons"),
        pct(F.count_if(on_time()), F.count("order_delivered_customer_date")).alias("on_time_pct"),
    )
    ids = g.fact_orders.select("order_id")
    sellers = g.fact_order_items.join(ids, "order_id", "left_semi").agg(
        F.count_distinct("seller_id").alias("sellers")
    )
    paid = g.fact_payments.join(ids, "order_id", "left_semi").agg(
        money(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("total_paid")
    )
    score = order_scores(g).join(ids, "order_id", "left_semi").agg(F.avg("score").alias("avg_score"))
    return (
        with_row(with_row(with_row(with_row(rev, base), sellers), paid), score)
        .select(
            "revenue",
            "revenue_orders",
            F.try_divide(F.col("revenue"), F.col("revenue_orders").cast("double")).alias("aov"),
            "orders",
            "persons",
            "sellers",
            "total_paid",
            "avg_score",
            "on_time_pct",
        )
    )


SCORECARD_SQL = f"""{GOLD_SQL_WITH},
rev AS (
  SELECT CAST(coalesce(sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)), 0) AS DOUBLE) AS revenue,
         count(DISTINCT o.order_id) AS revenue_orders
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_status IN ('delivered', 'shipped', 'invoiced')
),
base AS (
  SELECT count(*) AS orders, count(DISTINCT c.customer_unique_id) AS persons,
         100.0 * count(*) FILTER (WHERE o.order_delivered_customer_date <= o.order_estimated_delivery_date)
           / nullif(count(o.order_delivered_customer_date), 0) AS on_time_pct
  FROM fact_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
),
s AS (SELECT count(DISTINCT seller_id) AS sellers FROM fact_order_items
      WHERE order_id IN (SELECT order_id FROM fact_orders)),
p AS (SELECT CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS total_paid FROM fact_payments
      WHERE order_id IN (SELECT order_id FROM fact_orders)),
sc AS (SELECT avg(score) AS avg_score FROM (
        SELECT order_id, avg(review_score) AS score FROM fact_reviews WHERE review_score IS NOT NULL
        AND order_id IN (SELECT order_id FROM fact_orders) GROUP BY 1) t)
SELECT revenue, revenue_orders, revenue / nullif(revenue_orders, 0) AS aov, orders, persons, sellers,
       total_paid, avg_score, on_time_pct
FROM rev, base, s, p, sc"""


def _metrics(df: DataFrame, section: str, item: F.Column, metrics: list[str]) -> DataFrame:
    """Long rows (section, item, metric, value) of the chosen numeric columns of one result."""
    return df.select(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("_m"),
    ).select("section", "item", "_m.metric", "_m.value")


def executive_overview_report(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """The overview as one tidy table: scorecards, growth, status mix and risk, and review health.

    Each section keeps its own result's grain; rows are (section, item, metric,
    value) so the whole report is a single DataFrame that a dashboard can pivot. The
    facts that several sections read are cleaned once.
    """
    tables = marketplace(spark, tables).computed_once("fact_orders", "fact_order_items", "fact_reviews")
    sc, by_status = scorecard(spark, tables), materialize(status_summary(spark, tables))
    sections = [
        _metrics(sc, "scorecard", F.lit(None), sc.columns),
        _metrics(
            scorecard_joined_rows(spark, tables),
            "scorecard_joined_rows",
            F.lit(None),
            ["total_payment", "total_orders", "aov", "avg_review_score", "on_time_pct"],
        ),
        _metrics(
            monthly_growth(spark, tables),
            "monthly_growth",
            F.col("month"),
            ["total_revenue", "total_orders", "mom_revenue_growth_pct", "mom_order_growth_pct"],
        ),
        _metrics(status_mix(spark, tables), "status_mix", F.col("status"), ["orders", "percentage"]),
        _metrics(
            by_status,
            "status_summary",
            F.col("order_status"),
            ["total_orders", "total_revenue", "order_share_pct", "revenue_share_pct"],
        ),
        _metrics(
            risk_of_statuses(by_status),
            "revenue_at_risk",
            F.lit(None),
            ["revenue_at_risk", "total_revenue", "risk_pct"],
        ),
        _metrics(
            review_distribution(spark, tables),
            "review_distribution",
            F.col("review_score"),
            ["number_of_reviews", "percentage"],
        ),
        _metrics(
            review_kpis(spark, tables),
            "review_kpis",
            F.lit(None),
            ["total_reviews", "avg_score", "five_star_pct", "one_star_pct"],
        ),
        _metrics(
            satisfaction_segments(spark, tables),
            "satisfaction_segments",
            F.col("customer_segment"),
            ["orders", "percentage"],
        ),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


__all__ = [
    "executive_overview_report",
    "monthly_growth",
    "order_wide",
    "revenue_at_risk",
    "review_distribution",
    "review_kpis",
    "satisfaction_segments",
    "scorecard",
    "scorecard_joined_rows",
    "status_mix",
    "status_summary",
    "wide_orders",
]
