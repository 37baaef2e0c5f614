"""Revenue analyses: trend and year-over-year, states, order-value outliers, repeat buyers,
payment mix, seller Pareto and freight share.

Three revenues appear, each named in its docstring: price + freight (goods
plus shipping), price alone (goods revenue) and payment value (amount paid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import labels, money, order_facts, order_totals, persons
from marketlens.analytics.overview import _metrics, share_of_total
from marketlens.functions import month_start, month_str, pct, r2
from marketlens.operators import iqr_flag, month_spine, quantile_row, ranked_running_total, zscore_flag
from marketlens.operators.materialize import materialize
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace

INSTALLMENT_BUCKETS = ("1 (Full)", "2-3", "4-6", "7-12", "13+")


def installment_bucket(c: str) -> F.Column:
    """'1 (Full)' for ≤ 1, '2-3', '4-6', '7-12', and '13+' for everything else, NULL included."""
    x = F.col(c)
    return (
        F.when(x <= 1, "1 (Full)")
        .when(x <= 3, "2-3")
        .when(x <= 6, "4-6")
        .when(x <= 12, "7-12")
        .otherwise("13+")
    )


def monthly_revenue_frame(g: Gold) -> DataFrame:
    """Revenue (price + freight) of dated orders per month on a gap-free calendar: m, revenue (double).

    Items are totalled per order before the join, so the join is one-to-one.
    """
    dated = order_facts(g, totals=True).where(F.col("order_date").isNotNull())
    monthly = dated.groupBy(month_start("order_date").alias("m")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    cal = month_spine(monthly, "m").join(monthly, "m", "left")
    return cal.select("m", money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"))


def monthly_revenue_yoy(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Monthly revenue (price + freight) on a gap-free calendar with the month a year earlier."""
    w = Window.orderBy("m")
    return (
        monthly_revenue_frame(marketplace(spark, tables))
        .withColumn("last_year_revenue", F.lag("revenue", 12).over(w))
        .select(
            month_str("m").alias("month"),
            "revenue",
            "last_year_revenue",
            (
                F.try_divide(F.col("revenue") - F.col("last_year_revenue"), F.nullif("last_year_revenue", F.lit(0.0)))
                * 100
            ).alias("yoy_pct"),
        )
    )


MONTHLY_REVENUE_YOY_SQL = f"""{GOLD_SQL_WITH},
m AS (
  SELECT date_trunc('month', o.order_date) AS m,
         sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS revenue
  FROM fact_orders o LEFT JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_date IS NOT NULL GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM m
),
s AS (
  SELECT cal.m, CAST(coalesce(m.revenue, 0) AS DOUBLE) AS revenue FROM cal LEFT JOIN m ON cal.m = m.m
)
SELECT strftime(m, '%Y-%m') AS month, revenue, lag(revenue, 12) OVER (ORDER BY m) AS last_year_revenue,
       (revenue - lag(revenue, 12) OVER (ORDER BY m)) / nullif(lag(revenue, 12) OVER (ORDER BY m), 0) * 100
         AS yoy_pct
FROM s"""


def revenue_by_state(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Revenue (price + freight), orders and distinct persons per customer state."""
    g = marketplace(spark, tables)
    o = order_facts(g, person=True, totals=True).where(F.col("customer_state").isNotNull())
    return o.groupBy("customer_state").agg(
        r2(money(F.coalesce(F.sum("revenue"), F.lit(0)))).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )


REVENUE_BY_STATE_SQL = f"""{GOLD_SQL_WITH}
SELECT c.customer_state,
       round_even(CAST(coalesce(sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)), 0) AS DOUBLE), 2)
         AS total_revenue,
       count(DISTINCT o.order_id) AS total_orders, count(DISTINCT c.customer_unique_id) AS customers
FROM fact_orders o LEFT JOIN fact_order_items i ON o.order_id = i.order_id
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL GROUP BY 1"""


def order_values_frame(g: Gold) -> DataFrame:
    """Per order id of the item rows: goods value, freight, item count and total value (doubles)."""
    t = order_totals(g)
    return t.select(
        "order_id",
        money("goods").alias("order_value"),
        money("freight").alias("freight_value"),
        F.col("item_ids").alias("total_items"),
        money(F.col("goods") + F.col("freight")).alias("total_order_value"),
    )


def order_values(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Goods value, freight, item count and total order value per order id in the items."""
    return order_values_frame(marketplace(spark, tables))


ORDER_VALUES_CTE = """
ov AS (
  SELECT order_id, CAST(coalesce(sum(price), 0) AS DOUBLE) AS order_value,
         CAST(coalesce(sum(freight_value), 0) AS DOUBLE) AS freight_value,
         count(order_item_id) AS total_items,
         CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DOUBLE) AS total_order_value
  FROM fact_order_items GROUP BY 1
)"""
ORDER_VALUES_SQL = f"{GOLD_SQL_WITH},{ORDER_VALUES_CTE}\nSELECT * FROM ov"


def outliers_iqr(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Order values flagged outside the 1.5 × IQR fences of all order totals."""
    return iqr_flag(order_values(spark, tables), "total_order_value", "iqr_outlier")


OUTLIERS_IQR_SQL = f"""{GOLD_SQL_WITH},{ORDER_VALUES_CTE},
q AS (SELECT quantile_cont(total_order_value, 0.25) AS q1, quantile_cont(total_order_value, 0.75) AS q3 FROM ov)
SELECT ov.*, coalesce(total_order_value < q1 - 1.5 * (q3 - q1) OR total_order_value > q3 + 1.5 * (q3 - q1), false)
  AS iqr_outlier
FROM ov, q"""


def outliers_zscore(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Order values with their population z-score and a flag beyond three deviations."""
    return zscore_flag(order_values(spark, tables), "total_order_value", "z_score", "z_outlier")


OUTLIERS_ZSCORE_SQL = f"""{GOLD_SQL_WITH},{ORDER_VALUES_CTE},
s AS (SELECT avg(total_order_value) AS mu, stddev_pop(total_order_value) AS sd FROM ov)
SELECT ov.*, (total_order_value - mu) / nullif(sd, 0) AS z_score,
       coalesce(abs((total_order_value - mu) / nullif(sd, 0)) > 3, false) AS z_outlier
FROM ov, s"""


def order_value_summary(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of total order value."""
    return summarize_order_values(materialize(order_values(spark, tables)))


def summarize_order_values(ov: DataFrame) -> DataFrame:
    """``order_value_summary`` of order values that are already written."""
    x = F.col("total_order_value")
    basic = ov.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    q = quantile_row(ov, "total_order_value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return with_row(basic, q).select("count", "mean", "std", "min", "p25", "p50", "p75", "max")


ORDER_VALUE_SUMMARY_SQL = f"""{GOLD_SQL_WITH},{ORDER_VALUES_CTE}
SELECT count(total_order_value) AS count, avg(total_order_value) AS mean, stddev_samp(total_order_value) AS std,
       min(total_order_value) AS min, quantile_cont(total_order_value, 0.25) AS p25,
       quantile_cont(total_order_value, 0.5) AS p50, quantile_cont(total_order_value, 0.75) AS p75,
       max(total_order_value) AS max
FROM ov"""


def outlier_summary(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Orders flagged and not flagged by the IQR and z-score methods, and the share flagged."""
    return summarize_outliers(materialize(order_values(spark, tables)))


def summarize_outliers(ov: DataFrame) -> DataFrame:
    """``outlier_summary`` of order values that are already written: both flags are counted in one pass."""
    iqr = iqr_flag(ov, "total_order_value", "iqr_outlier", materialized=True)
    both = zscore_flag(iqr, "total_order_value", "z_score", "z_outlier", materialized=True)
    flags = {"iqr": F.col("iqr_outlier"), "zscore": F.col("z_outlier")}
    counts = both.agg(*[F.struct(F.count_if(f).alias("flagged"), F.count_if(~f).alias("not_flagged")).alias(m) for m, f in flags.items()])
    rows = counts.select(F.inline(F.array(*[F.struct(F.lit(m).alias("method"), f"{m}.flagged", f"{m}.not_flagged") for m in flags])))
    return rows.select(
        "method", "flagged", "not_flagged", pct("flagged", F.col("flagged") + F.col("not_flagged")).alias("flagged_pct")
    )


OUTLIER_SUMMARY_SQL = f"""WITH i AS ({OUTLIERS_IQR_SQL}), z AS ({OUTLIERS_ZSCORE_SQL}),
u AS (
  SELECT 'iqr' AS method, count(*) FILTER (WHERE iqr_outlier) AS flagged,
         count(*) FILTER (WHERE NOT iqr_outlier) AS not_flagged FROM i
  UNION ALL
  SELECT 'zscore', count(*) FILTER (WHERE z_outlier), count(*) FILTER (WHERE NOT z_outlier) FROM z
)
SELECT method, flagged, not_flagged, 100.0 * flagged / nullif(flagged + not_flagged, 0) AS flagged_pct FROM u"""


def order_value_quantiles_approx(spark: SparkSession, tables: str | Gold, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and IQR fences of total order value from a bounded quantile sketch.

    ``percentile_approx`` merges fixed-size sketches map-side, so memory does not
    grow with the number of orders; its rank error is at most n / ``accuracy``.
    """
    ov = order_values(spark, tables)
    q = ov.agg(F.percentile_approx("total_order_value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    rows = q.select(
        F.posexplode("q").alias("_i", "value"),
        (q1 - 1.5 * (q3 - q1)).alias("lower_fence"),
        (q3 + 1.5 * (q3 - q1)).alias("upper_fence"),
    )
    return rows.select(
        F.element_at(F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_i") + 1).alias("quantile"),
        "value",
        "lower_fence",
        "upper_fence",
    )


def orders_with_customers_frame(g: Gold) -> DataFrame:
    return g.fact_orders.join(g.dim_customers, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def orders_with_customers(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Every order with its customer's attributes (NULL without a customer row)."""
    return orders_with_customers_frame(marketplace(spark, tables))


ORDERS_WITH_CUSTOMERS_SQL = f"""{GOLD_SQL_WITH}
SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM fact_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id"""


def items_enriched(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Every item row with its order's status and dates and its product's category and size."""
    g = marketplace(spark, tables)
    return (
        g.fact_order_items.join(g.fact_orders, "order_id", "left")
        .join(g.dim_products, "product_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
            "customer_id",
            "order_status",
            "order_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            "product_category_name",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        )
    )


ITEMS_ENRICHED_SQL = f"""{GOLD_SQL_WITH}
SELECT i.*, o.customer_id, o.order_status, o.order_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, p.product_category_name, p.product_weight_g, p.product_length_cm,
       p.product_height_cm, p.product_width_cm
FROM fact_order_items i LEFT JOIN fact_orders o ON i.order_id = o.order_id
LEFT JOIN dim_products p ON i.product_id = p.product_id"""


def delivered_orders(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Orders whose clean status is exactly 'delivered', with their purchase month."""
    g = marketplace(spark, tables)
    return g.fact_orders.where(F.col("order_status") == "delivered").withColumn(
        "year_month", month_str("order_date")
    )


DELIVERED_ORDERS_SQL = f"""{GOLD_SQL_WITH}
SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM fact_orders WHERE order_status = 'delivered'"""


def customer_types_frame(g: Gold) -> DataFrame:
    """Per person: distinct orders (all statuses and dates) and 'Repeat' (> 1) or 'One-Time'."""
    per_person = (
        g.fact_orders.select("order_id", "customer_id")
        .join(persons(g).select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return per_person.withColumn(
        "customer_type", F.when(F.col("order_count") > 1, "Repeat").otherwise("One-Time")
    )


def customer_types(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """One-time or repeat buyer per person, by their number of distinct orders."""
    return customer_types_frame(marketplace(spark, tables))


CUSTOMER_TYPES_CTE = """
ct AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS order_count,
         CASE WHEN count(DISTINCT o.order_id) > 1 THEN 'Repeat' ELSE 'One-Time' END AS customer_type
  FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL GROUP BY 1
)"""
CUSTOMER_TYPES_SQL = f"{GOLD_SQL_WITH},{CUSTOMER_TYPES_CTE}\nSELECT * FROM ct"


def _typed_order_goods(g: Gold) -> DataFrame:
    """Orders with their goods revenue (price only, 0 without items) and their person's lifetime type."""
    goods = order_totals(g).select("order_id", "goods")
    return (
        g.fact_orders.select("order_id", "customer_id", "order_date")
        .join(persons(g).select("customer_id", "customer_unique_id"), "customer_id")
        .join(customer_types_frame(g).select("customer_unique_id", "customer_type"), "customer_unique_id")
        .join(goods, "order_id", "left")
    )


def _type_sum(t: str) -> F.Column:
    return money(F.coalesce(F.sum(F.when(F.col("customer_type") == t, F.col("goods"))), F.lit(0)))


def repeat_revenue_monthly(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Monthly goods revenue (price only) of one-time and repeat buyers, by lifetime type."""
    o = _typed_order_goods(marketplace(spark, tables)).where(F.col("order_date").isNotNull())
    return o.groupBy(month_str("order_date").alias("month")).agg(
        _type_sum("One-Time").alias("one_time_revenue"), _type_sum("Repeat").alias("repeat_revenue")
    )


TYPED_ORDERS_CTE = f"""{CUSTOMER_TYPES_CTE},
goods AS (SELECT order_id, coalesce(sum(price), 0) AS goods FROM fact_order_items GROUP BY 1),
typed AS (
  SELECT o.order_id, o.order_date, ct.customer_type, g.goods
  FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN ct ON c.customer_unique_id = ct.customer_unique_id
  LEFT JOIN goods g ON o.order_id = g.order_id
)"""

REPEAT_REVENUE_MONTHLY_SQL = f"""{GOLD_SQL_WITH},{TYPED_ORDERS_CTE}
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(coalesce(sum(goods) FILTER (WHERE customer_type = 'One-Time'), 0) AS DOUBLE) AS one_time_revenue,
       CAST(coalesce(sum(goods) FILTER (WHERE customer_type = 'Repeat'), 0) AS DOUBLE) AS repeat_revenue
FROM typed WHERE order_date IS NOT NULL GROUP BY 1"""


def repeat_revenue_share(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Total goods revenue of one-time and repeat buyers (undated orders included) and the repeat share."""
    o = _typed_order_goods(marketplace(spark, tables))
    t = o.agg(_type_sum("One-Time").alias("one_time_revenue"), _type_sum("Repeat").alias("repeat_revenue"))
    return t.select(
        "one_time_revenue",
        "repeat_revenue",
        pct("repeat_revenue", F.col("one_time_revenue") + F.col("repeat_revenue")).alias("pct_repeat"),
    )


REPEAT_REVENUE_SHARE_SQL = f"""{GOLD_SQL_WITH},{TYPED_ORDERS_CTE},
t AS (
  SELECT CAST(coalesce(sum(goods) FILTER (WHERE customer_type = 'One-Time'), 0) AS DOUBLE) AS one_time_revenue,
         CAST(coalesce(sum(goods) FILTER (WHERE customer_type = 'Repeat'), 0) AS DOUBLE) AS repeat_revenue
  FROM typed
)
SELECT one_time_revenue, repeat_revenue,
       100.0 * repeat_revenue / nullif(one_time_revenue + repeat_revenue, 0) AS pct_repeat FROM t"""


def payments_with_order_revenue(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Every payment row with its order's goods revenue (price only; NULL without item rows)."""
    g = marketplace(spark, tables)
    goods = order_totals(g).select("order_id", money("goods").alias("order_revenue"))
    return g.fact_payments.join(goods, "order_id", "left").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "order_revenue"
    )


PAYMENTS_WITH_ORDER_REVENUE_SQL = f"""{GOLD_SQL_WITH},
goods AS (SELECT order_id, CAST(coalesce(sum(price), 0) AS DOUBLE) AS order_revenue
          FROM fact_order_items GROUP BY 1)
SELECT p.*, g.order_revenue FROM fact_payments p LEFT JOIN goods g ON p.order_id = g.order_id"""


def revenue_by_payment_type(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Amount paid per clean payment type and its share of all payments."""
    g = marketplace(spark, tables)
    by_type = (
        g.fact_payments.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(money(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("revenue"))
    )
    return by_type.select("payment_type", "revenue", r2(share_of_total("revenue")).alias("share_pct"))


REVENUE_BY_PAYMENT_TYPE_SQL = f"""{GOLD_SQL_WITH},
t AS (SELECT payment_type, CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS revenue
      FROM fact_payments WHERE payment_type IS NOT NULL GROUP BY 1)
SELECT payment_type, revenue, round_even(100.0 * revenue / nullif(sum(revenue) OVER (), 0), 2) AS share_pct
FROM t"""


def revenue_by_installments(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Payments in five installment buckets: total paid, mean payment and count of values; always five rows."""
    g = marketplace(spark, tables)
    agg = g.fact_payments.groupBy(installment_bucket("payment_installments").alias("installment_bucket")).agg(
        money(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("total_revenue"),
        F.avg(money("payment_value")).alias("avg_order_value"),
        F.count("payment_value").alias("order_count"),
    )
    return (
        F.broadcast(labels(spark, "installment_bucket", INSTALLMENT_BUCKETS))
        .join(agg, "installment_bucket", "left")
        .select("installment_bucket", "total_revenue", "avg_order_value", "order_count")
    )


INSTALLMENT_BUCKET_SQL = """CASE WHEN {c} <= 1 THEN '1 (Full)' WHEN {c} <= 3 THEN '2-3' WHEN {c} <= 6 THEN '4-6'
  WHEN {c} <= 12 THEN '7-12' ELSE '13+' END"""
BUCKET_LABELS_SQL = """(VALUES ('1 (Full)'), ('2-3'), ('4-6'), ('7-12'), ('13+')) AS l(installment_bucket)"""

REVENUE_BY_INSTALLMENTS_SQL = f"""{GOLD_SQL_WITH},
a AS (
  SELECT {INSTALLMENT_BUCKET_SQL.format(c="payment_installments")} AS installment_bucket,
         CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS total_revenue,
         avg(CAST(payment_value AS DOUBLE)) AS avg_order_value, count(payment_value) AS order_count
  FROM fact_payments GROUP BY 1
)
SELECT l.installment_bucket, a.total_revenue, a.avg_order_value, a.order_count
FROM {BUCKET_LABELS_SQL} LEFT JOIN a ON l.installment_bucket = a.installment_bucket"""


def seller_revenue(g: Gold) -> DataFrame:
    """Goods revenue (price only, decimal) per non-NULL seller over every item row."""
    return (
        g.fact_order_items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"))
    )


def seller_pareto(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Sellers ranked by goods revenue with cumulative revenue and cumulative share."""
    rev = materialize(seller_revenue(marketplace(spark, tables)))
    total = rev.agg(F.sum("revenue").alias("_total"))
    ranked = ranked_running_total(
        rev, "revenue", "seller_id", rank_col="seller_rank", running_col="_cum", materialized=True
    )
    return with_row(ranked, total).select(
        "seller_id",
        money("revenue").alias("revenue"),
        money("_cum").alias("cumulative_revenue"),
        pct("_cum", "_total").alias("cumulative_pct"),
        "seller_rank",
    )


SELLER_PARETO_SQL = f"""{GOLD_SQL_WITH},
s AS (SELECT seller_id, coalesce(sum(price), 0) AS revenue FROM fact_order_items
      WHERE seller_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT seller_id, revenue,
         sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) AS cum,
         row_number() OVER (ORDER BY revenue DESC, seller_id) AS seller_rank,
         sum(revenue) OVER () AS total
  FROM s
)
SELECT seller_id, CAST(revenue AS DOUBLE) AS revenue, CAST(cum AS DOUBLE) AS cumulative_revenue,
       100.0 * CAST(cum AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS cumulative_pct, seller_rank
FROM r"""


def top_sellers(spark: SparkSession, tables: str | Gold, n: int = 50) -> DataFrame:
    """The top ``n`` sellers by goods revenue with seller_pareto's columns.

    Only the first ``n`` rows are ever sorted (``TakeOrderedAndProject``); their
    running totals need a window over those ``n`` rows and the global total.
    """
    rev = seller_revenue(marketplace(spark, tables))
    total = rev.agg(F.sum("revenue").alias("_total"))
    top = rev.orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return (
        with_row(
            top.withColumn("seller_rank", F.row_number().over(w).cast("bigint")).withColumn(
                "_cum", F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            ),
            total,
        )
        .select(
            "seller_id",
            money("revenue").alias("revenue"),
            money("_cum").alias("cumulative_revenue"),
            pct("_cum", "_total").alias("cumulative_pct"),
            "seller_rank",
        )
    )


TOP_SELLERS_SQL = f"WITH p AS ({SELLER_PARETO_SQL}) SELECT * FROM p WHERE seller_rank <= 50"


def sellers_within_80pct(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """How many sellers make up the first 80% of goods revenue, out of all sellers."""
    return count_within_80pct(seller_pareto(spark, tables))


def count_within_80pct(pareto: DataFrame) -> DataFrame:
    """``sellers_within_80pct`` of a Pareto table that is already built."""
    c = pareto.agg(
        F.count_if(F.col("cumulative_pct") <= 80).alias("sellers_for_80pct"), F.count(F.lit(1)).alias("total_sellers")
    )
    return c.select("sellers_for_80pct", "total_sellers", pct("sellers_for_80pct", "total_sellers").alias("pct_of_sellers"))


SELLERS_WITHIN_80PCT_SQL = f"""WITH p AS ({SELLER_PARETO_SQL})
SELECT count(*) FILTER (WHERE cumulative_pct <= 80) AS sellers_for_80pct, count(*) AS total_sellers,
       100.0 * count(*) FILTER (WHERE cumulative_pct <= 80) / nullif(count(*), 0) AS pct_of_sellers FROM p"""


def freight_share_monthly(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per purchase month: goods revenue, freight revenue, their total and freight's share."""
    g = marketplace(spark, tables)
    per_order = order_totals(g).select("order_id", "goods", "freight").join(
        g.fact_orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id"
    )
    m = per_order.groupBy(month_str("order_date").alias("month")).agg(
        money(F.sum("goods")).alias("product_revenue"), money(F.sum("freight")).alias("freight_revenue")
    )
    total = F.col("product_revenue") + F.col("freight_revenue")
    return m.select(
        "month", "product_revenue", "freight_revenue", total.alias("total"), pct("freight_revenue", total).alias("freight_pct")
    )


FREIGHT_SHARE_MONTHLY_SQL = f"""{GOLD_SQL_WITH},
m AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, CAST(coalesce(sum(i.price), 0) AS DOUBLE) AS product_revenue,
         CAST(coalesce(sum(i.freight_value), 0) AS DOUBLE) AS freight_revenue
  FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
  WHERE o.order_date IS NOT NULL GROUP BY 1
)
SELECT month, product_revenue, freight_revenue, product_revenue + freight_revenue AS total,
       100.0 * freight_revenue / nullif(product_revenue + freight_revenue, 0) AS freight_pct FROM m"""


def freight_share_average(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """The unweighted mean of the monthly freight share."""
    return freight_share_monthly(spark, tables).agg(F.avg("freight_pct").alias("avg_freight_pct"))


FREIGHT_SHARE_AVERAGE_SQL = f"WITH m AS ({FREIGHT_SHARE_MONTHLY_SQL}) SELECT avg(freight_pct) AS avg_freight_pct FROM m"


def revenue_analysis_report(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """The revenue analysis as one tidy table of (section, item, metric, value) rows.

    The tables that several sections read are cleaned once, and order values and
    the sellers' Pareto table are computed once.
    """
    tables = marketplace(spark, tables).computed_once("fact_orders", "fact_order_items", "dim_customers", "fact_payments")
    ov, pareto = materialize(order_values(spark, tables)), materialize(seller_pareto(spark, tables))
    sections = [
        _metrics(
            monthly_revenue_yoy(spark, tables), "monthly_revenue_yoy", F.col("month"),
            ["revenue", "last_year_revenue", "yoy_pct"],
        ),
        _metrics(
            revenue_by_state(spark, tables), "revenue_by_state", F.col("customer_state"),
            ["total_revenue", "total_orders", "customers"],
        ),
        _metrics(
            summarize_order_values(ov), "order_value_summary", F.lit(None),
            ["count", "mean", "std", "min", "p25", "p50", "p75", "max"],
        ),
        _metrics(summarize_outliers(ov), "outlier_summary", F.col("method"),
                 ["flagged", "not_flagged", "flagged_pct"]),
        _metrics(repeat_revenue_monthly(spark, tables), "repeat_revenue_monthly", F.col("month"),
                 ["one_time_revenue", "repeat_revenue"]),
        _metrics(repeat_revenue_share(spark, tables), "repeat_revenue_share", F.lit(None),
                 ["one_time_revenue", "repeat_revenue", "pct_repeat"]),
        _metrics(revenue_by_payment_type(spark, tables), "revenue_by_payment_type", F.col("payment_type"),
                 ["revenue", "share_pct"]),
        _metrics(revenue_by_installments(spark, tables), "revenue_by_installments",
                 F.col("installment_bucket"), ["total_revenue", "avg_order_value", "order_count"]),
        _metrics(pareto.where("seller_rank <= 50"), "top_sellers", F.col("seller_id"),
                 ["seller_rank", "revenue", "cumulative_pct"]),
        _metrics(count_within_80pct(pareto), "sellers_within_80pct", F.lit(None),
                 ["sellers_for_80pct", "total_sellers", "pct_of_sellers"]),
        _metrics(freight_share_monthly(spark, tables), "freight_share_monthly", F.col("month"),
                 ["product_revenue", "freight_revenue", "total", "freight_pct"]),
        _metrics(freight_share_average(spark, tables), "freight_share_average", F.lit(None), ["avg_freight_pct"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
