"""Customer (person) analyses: acquisition, concentration, repeat buying, RFM and churn risk.

A person is ``customer_unique_id``; ``customer_id`` is per order. Revenue is
price + freight of items of orders with a revenue status (delivered, shipped,
invoiced) unless a docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import labels, money, order_facts, order_totals, persons, revenue_items, revenue_orders
from marketlens.analytics.overview import share_of_total
from marketlens.analytics.revenue import customer_types_frame
from marketlens.functions import month_start, month_str, pct, sum0
from marketlens.operators import cut_point_score, quantile_columns, quantile_row, ranked_running_total
from marketlens.operators.materialize import materialize
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace


def new_customers_sellers(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Persons and sellers first seen in each purchase month (dated orders only)."""
    g = marketplace(spark, tables)
    dated = order_facts(g).where(F.col("order_date").isNotNull()).select("order_id", month_start("order_date").alias("m"))
    first_person = (
        _dated_person_orders(g)
        .groupBy("customer_unique_id")
        .agg(F.min(month_start("order_date")).alias("m"))
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    first_seller = (
        g.fact_order_items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .join(dated, "order_id")
        .groupBy("seller_id")
        .agg(F.min("m").alias("m"))
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("new_sellers"))
    )
    both = first_person.join(first_seller, "m", "full")
    return both.select(
        month_str("m").alias("month"),
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        F.coalesce("new_sellers", F.lit(0)).alias("new_sellers"),
    )


NEW_CUSTOMERS_SELLERS_SQL = f"""{GOLD_SQL_WITH},
d AS (SELECT order_id, customer_id, date_trunc('month', order_date) AS m FROM fact_orders
      WHERE order_date IS NOT NULL),
p AS (SELECT m, count(*) AS n FROM (SELECT c.customer_unique_id, min(d.m) AS m FROM d
        JOIN dim_customers c ON d.customer_id = c.customer_id WHERE c.customer_unique_id IS NOT NULL GROUP BY 1) t
      GROUP BY 1),
s AS (SELECT m, count(*) AS n FROM (SELECT i.seller_id, min(d.m) AS m FROM fact_order_items i
        JOIN d ON i.order_id = d.order_id WHERE i.seller_id IS NOT NULL GROUP BY 1) t GROUP BY 1)
SELECT strftime(coalesce(p.m, s.m), '%Y-%m') AS month, coalesce(p.n, 0) AS new_customers,
       coalesce(s.n, 0) AS new_sellers
FROM p FULL OUTER JOIN s ON p.m = s.m"""


def state_headcounts(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Distinct persons and sellers per clean state, with each state's share of both."""
    g = marketplace(spark, tables)
    p = g.dim_customers.groupBy(F.col("customer_state").alias("state")).agg(
        F.count_distinct("customer_unique_id").alias("persons")
    )
    s = g.dim_sellers.groupBy(F.col("seller_state").alias("state")).agg(F.count(F.lit(1)).alias("sellers"))
    both = p.join(s, "state", "full").select(
        "state",
        F.coalesce("persons", F.lit(0)).alias("persons"),
        F.coalesce("sellers", F.lit(0)).alias("sellers"),
    )
    return both.select(
        "state", "persons", "sellers", share_of_total("persons").alias("persons_pct"),
        share_of_total("sellers").alias("sellers_pct"),
    )


STATE_HEADCOUNTS_SQL = f"""{GOLD_SQL_WITH},
p AS (SELECT customer_state AS state, count(DISTINCT customer_unique_id) AS persons FROM dim_customers GROUP BY 1),
s AS (SELECT seller_state AS state, count(*) AS sellers FROM dim_sellers GROUP BY 1),
b AS (SELECT coalesce(p.state, s.state) AS state, coalesce(persons, 0) AS persons, coalesce(sellers, 0) AS sellers
      FROM p FULL OUTER JOIN s ON p.state = s.state)
SELECT state, persons, sellers, 100.0 * persons / nullif(sum(persons) OVER (), 0) AS persons_pct,
       100.0 * sellers / nullif(sum(sellers) OVER (), 0) AS sellers_pct FROM b"""


def person_revenue(g: Gold) -> DataFrame:
    """Per person with at least one revenue item: revenue (decimal) and distinct revenue orders."""
    items = revenue_items(g).join(persons(g).select("customer_id", "customer_unique_id"), "customer_id")
    return (
        items.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("customer_unique_id")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


PERSON_REVENUE_CTE = """
pr AS (
  SELECT c.customer_unique_id, sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS revenue,
         count(DISTINCT o.order_id) AS orders
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') AND c.customer_unique_id IS NOT NULL
  GROUP BY 1
)"""


def customer_pareto_frame(g: Gold) -> DataFrame:
    pr = materialize(person_revenue(g))
    totals = pr.agg(F.sum("revenue").alias("_total"), F.count(F.lit(1)).alias("_n"))
    ranked = ranked_running_total(
        pr, "revenue", "customer_unique_id", rank_col="person_rank", running_col="_cum", materialized=True
    )
    return with_row(ranked, totals).select(
        "customer_unique_id",
        money("revenue").alias("revenue"),
        "person_rank",
        pct("_cum", "_total").alias("cumulative_revenue_pct"),
        pct("person_rank", "_n").alias("cumulative_person_pct"),
    )


def customer_pareto(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Persons ranked by revenue: cumulative share of revenue against cumulative share of persons."""
    return customer_pareto_frame(marketplace(spark, tables))


CUSTOMER_PARETO_SQL = f"""{GOLD_SQL_WITH},{PERSON_REVENUE_CTE},
r AS (SELECT customer_unique_id, revenue,
             row_number() OVER (ORDER BY revenue DESC, customer_unique_id) AS person_rank,
             sum(revenue) OVER (ORDER BY revenue DESC, customer_unique_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total, count(*) OVER () AS n FROM pr)
SELECT customer_unique_id, CAST(revenue AS DOUBLE) AS revenue, person_rank,
       100.0 * CAST(cum AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS cumulative_revenue_pct,
       100.0 * person_rank / n AS cumulative_person_pct FROM r"""


def _dated_person_orders(g: Gold) -> DataFrame:
    """Dated orders of every status with a known person."""
    return (
        order_facts(g, person=True)
        .where(F.col("order_date").isNotNull() & F.col("customer_unique_id").isNotNull())
        .select("order_id", "customer_unique_id", "order_date")
    )


def repeat_purchase_rate(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Share of persons with two or more orders, per first-order month and overall ('all')."""
    g = marketplace(spark, tables)
    per_person = _dated_person_orders(g).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(month_start("order_date")).alias("m")
    )
    by_cohort = per_person.groupBy(month_str("m").alias("cohort")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("n") >= 2).alias("repeat_persons")
    )
    overall = by_cohort.agg(sum0("persons").alias("persons"), sum0("repeat_persons").alias("repeat_persons")).select(
        F.lit("all").alias("cohort"), "persons", "repeat_persons"
    )
    return by_cohort.unionByName(overall).select(
        "cohort", "persons", "repeat_persons", pct("repeat_persons", "persons").alias("repeat_rate_pct")
    )


REPEAT_PURCHASE_RATE_SQL = f"""{GOLD_SQL_WITH},
pp AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n, min(date_trunc('month', o.order_date)) AS m
       FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
       WHERE o.order_date IS NOT NULL AND c.customer_unique_id IS NOT NULL GROUP BY 1),
u AS (SELECT strftime(m, '%Y-%m') AS cohort, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons
      FROM pp GROUP BY 1
      UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE n >= 2) FROM pp)
SELECT cohort, persons, repeat_persons, 100.0 * repeat_persons / nullif(persons, 0) AS repeat_rate_pct FROM u"""

FREQUENCY_BUCKETS = ("1", "2", "3", "4", "5+")


def purchase_frequency(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Persons with 1, 2, 3, 4 or 5+ distinct orders; always five rows."""
    g = marketplace(spark, tables)
    per_person = customer_types_frame(g)
    bucket = F.when(F.col("order_count") >= 5, "5+").otherwise(F.col("order_count").cast("string"))
    counts = per_person.groupBy(bucket.alias("orders_bucket")).agg(F.count(F.lit(1)).alias("persons"))
    full = F.broadcast(labels(spark, "orders_bucket", FREQUENCY_BUCKETS)).join(counts, "orders_bucket", "left")
    full = full.select("orders_bucket", F.coalesce("persons", F.lit(0)).alias("persons"))
    return full.select("orders_bucket", "persons", share_of_total("persons").alias("persons_pct"))


PURCHASE_FREQUENCY_SQL = f"""{GOLD_SQL_WITH},
pp AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
       FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
       WHERE c.customer_unique_id IS NOT NULL GROUP BY 1),
b AS (SELECT CASE WHEN n >= 5 THEN '5+' ELSE CAST(n AS VARCHAR) END AS orders_bucket, count(*) AS persons
      FROM pp GROUP BY 1),
f AS (SELECT l.orders_bucket, coalesce(b.persons, 0) AS persons
      FROM (VALUES ('1'), ('2'), ('3'), ('4'), ('5+')) AS l(orders_bucket) LEFT JOIN b USING (orders_bucket))
SELECT orders_bucket, persons, 100.0 * persons / nullif(sum(persons) OVER (), 0) AS persons_pct FROM f"""


def top_customers(spark: SparkSession, tables: str | Gold, n: int = 100) -> DataFrame:
    """The ``n`` persons with the highest revenue, ties by id; only those rows are sorted."""
    pr = person_revenue(marketplace(spark, tables))
    top = pr.orderBy(F.col("revenue").desc(), F.col("customer_unique_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_unique_id").asc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("customer_rank"),
        "customer_unique_id",
        money("revenue").alias("revenue"),
        "orders",
    )


TOP_CUSTOMERS_SQL = f"""{GOLD_SQL_WITH},{PERSON_REVENUE_CTE}
SELECT * FROM (SELECT row_number() OVER (ORDER BY revenue DESC, customer_unique_id) AS customer_rank,
       customer_unique_id, CAST(revenue AS DOUBLE) AS revenue, orders FROM pr) t WHERE customer_rank <= 100"""


def rfm_segments(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Recency, frequency and monetary quintile scores per person and a segment label.

    Cut points are exact 20/40/60/80th percentiles (linear interpolation) over
    persons, so equal values always share a score.
    """
    g = marketplace(spark, tables)
    orders = (
        revenue_orders(g)
        .where(F.col("order_date").isNotNull())
        .select("order_id", "customer_id", "order_date")
        .join(persons(g).select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .join(order_totals(g).select("order_id", "revenue"), "order_id", "left")
    )
    latest = orders.agg(F.max("order_date").alias("_latest"))
    per_person = (
        with_row(
            orders.groupBy("customer_unique_id").agg(
                F.max("order_date").alias("_last"),
                F.count(F.lit(1)).alias("frequency"),
                money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("monetary"),
            ),
            latest,
        )
        .withColumn("recency_days", F.datediff("_latest", "_last"))
    )
    # Read three times: twice for all cut points together, then for the scores.
    per_person = materialize(per_person)
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = {m: [f"_{m}{int(p * 100)}" for p in probs] for m in ("r", "f", "m")}
    q = quantile_columns(per_person, {"recency_days": (probs, cuts["r"]), "frequency": (probs, cuts["f"]), "monetary": (probs, cuts["m"])})
    scored = with_row(per_person, q).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        cut_point_score("recency_days", cuts["r"], below=True).alias("r_score"),
        cut_point_score("frequency", cuts["f"]).alias("f_score"),
        cut_point_score("monetary", cuts["m"]).alias("m_score"),
    )
    segment = (
        F.when((F.col("r_score") >= 4) & (F.col("f_score") >= 4), "Champion")
        .when(F.col("r_score") == 1, "Lost")
        .when(F.col("r_score") == 2, "At risk")
        .otherwise("Regular")
    )
    return scored.withColumn("segment", segment)


RFM_SEGMENTS_SQL = f"""{GOLD_SQL_WITH},
o AS (SELECT o.order_id, o.order_date, c.customer_unique_id,
             (SELECT sum(coalesce(price, 0) + coalesce(freight_value, 0)) FROM fact_order_items i
              WHERE i.order_id = o.order_id) AS revenue
      FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') AND o.order_date IS NOT NULL
        AND c.customer_unique_id IS NOT NULL),
pp AS (SELECT customer_unique_id, CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM o)) AS INTEGER)
              AS recency_days, count(*) AS frequency, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS monetary
       FROM o GROUP BY 1),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM pp),
s AS (SELECT customer_unique_id, recency_days, frequency, monetary,
        CAST(1 + (recency_days < r[1])::INT + (recency_days < r[2])::INT + (recency_days < r[3])::INT
               + (recency_days < r[4])::INT AS INTEGER) AS r_score,
        CAST(1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT
               + (frequency > f[4])::INT AS INTEGER) AS f_score,
        CAST(1 + (monetary > m[1])::INT + (monetary > m[2])::INT + (monetary > m[3])::INT
               + (monetary > m[4])::INT AS INTEGER) AS m_score
      FROM pp, q)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champion' WHEN r_score = 1 THEN 'Lost'
               WHEN r_score = 2 THEN 'At risk' ELSE 'Regular' END AS segment FROM s"""


def aov_by_state(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order value per customer state over revenue-status orders with items and a customer row."""
    g = marketplace(spark, tables)
    o = (
        revenue_orders(g)
        .select("order_id", "customer_id")
        .join(order_totals(g).select("order_id", "revenue"), "order_id")
        .join(persons(g).select("customer_id", "customer_state"), "customer_id")
    )
    agg = o.groupBy("customer_state").agg(money(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return agg.withColumn("aov", F.try_divide(F.col("revenue"), F.col("orders").cast("double")))


AOV_BY_STATE_SQL = f"""{GOLD_SQL_WITH},
o AS (SELECT o.order_id, c.customer_state, sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS revenue
      FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
      JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') GROUP BY 1, 2)
SELECT customer_state, CAST(sum(revenue) AS DOUBLE) AS revenue, count(*) AS orders,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS aov FROM o GROUP BY 1"""


def aov_monthly(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order value (price + freight per order) per purchase month.

    Counts revenue-status orders with a purchase day and at least one item row;
    items are reduced to one row per order before they meet the orders.
    """
    g = marketplace(spark, tables)
    o = (
        revenue_orders(g)
        .where(F.col("order_date").isNotNull())
        .select("order_id", month_str("order_date").alias("month"))
        .join(order_totals(g).select("order_id", "revenue"), "order_id")
    )
    agg = o.groupBy("month").agg(money(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return agg.withColumn("aov", F.try_divide(F.col("revenue"), F.col("orders").cast("double")))


AOV_MONTHLY_SQL = f"""{GOLD_SQL_WITH},
o AS (SELECT o.order_id, strftime(o.order_date, '%Y-%m') AS month,
             sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS revenue
      FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') AND o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(sum(revenue) AS DOUBLE) AS revenue, count(*) AS orders,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS aov FROM o GROUP BY 1"""


def new_vs_returning_revenue(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Monthly revenue of persons' first orders against their later orders.

    The first order per person is the minimum of (order_date, order_id), an
    aggregate that combines map-side, so a very active person does not pull all
    their orders into one window task.
    """
    g = marketplace(spark, tables)
    orders = (
        revenue_orders(g)
        .where(F.col("order_date").isNotNull())
        .select("order_id", "customer_id", "order_date")
        .join(persons(g).select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
    )
    firsts = orders.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_date", "order_id"))["order_id"].alias("order_id")
    ).select("order_id", F.lit(True).alias("_first"))
    o = orders.join(firsts, "order_id", "left").join(order_totals(g).select("order_id", "revenue"), "order_id", "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    first = F.coalesce(F.col("_first"), F.lit(False))
    return o.groupBy(month_str("order_date").alias("month")).agg(
        money(F.coalesce(F.sum(F.when(first, rev)), F.lit(0))).alias("new_revenue"),
        money(F.coalesce(F.sum(F.when(~first, rev)), F.lit(0))).alias("returning_revenue"),
    )


NEW_VS_RETURNING_REVENUE_SQL = f"""{GOLD_SQL_WITH},
o AS (SELECT o.order_id, o.order_date, c.customer_unique_id,
             row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_date, o.order_id) AS k
      FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') AND o.order_date IS NOT NULL
        AND c.customer_unique_id IS NOT NULL),
r AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS revenue FROM fact_order_items GROUP BY 1)
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(coalesce(sum(coalesce(r.revenue, 0)) FILTER (WHERE k = 1), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(coalesce(r.revenue, 0)) FILTER (WHERE k > 1), 0) AS DOUBLE) AS returning_revenue
FROM o LEFT JOIN r ON o.order_id = r.order_id GROUP BY 1"""

CONCENTRATION_LEVELS = (1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100)


def customer_concentration(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Share of revenue from the top 1%, 5% and each top decile of persons."""
    g = marketplace(spark, tables)
    pr = materialize(person_revenue(g))
    ranked = ranked_running_total(
        pr, "revenue", "customer_unique_id", rank_col="_rank", running_col="_cum", materialized=True
    )
    totals = pr.agg(F.sum("revenue").alias("_total"), F.count(F.lit(1)).alias("_n"))
    levels = spark.createDataFrame([(p,) for p in CONCENTRATION_LEVELS], "top_pct int")
    wanted = (
        with_row(levels, totals)
        .where(F.col("_n") > 0)
        .withColumn("persons", ((F.col("top_pct") * F.col("_n") + 99) / 100).cast("bigint"))
    )
    hit = ranked.select("_rank", "_cum").join(F.broadcast(wanted), F.col("_rank") == F.col("persons"))
    return hit.select("top_pct", "persons", pct("_cum", "_total").alias("revenue_pct"))


CUSTOMER_CONCENTRATION_SQL = f"""{GOLD_SQL_WITH},{PERSON_REVENUE_CTE},
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, customer_unique_id) AS k,
             sum(revenue) OVER (ORDER BY revenue DESC, customer_unique_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total, count(*) OVER () AS n FROM pr),
l AS (SELECT * FROM (VALUES (1), (5), (10), (20), (30), (40), (50), (60), (70), (80), (90), (100)) AS v(top_pct))
SELECT CAST(l.top_pct AS INTEGER) AS top_pct, r.k AS persons,
       100.0 * CAST(r.cum AS DOUBLE) / nullif(CAST(r.total AS DOUBLE), 0) AS revenue_pct
FROM l JOIN r ON r.k = CAST(ceil(l.top_pct * r.n / 100.0) AS BIGINT)"""


def silent_churn(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """One-time persons whose only order is in the top quartile of order value, by state and category."""
    g = marketplace(spark, tables)
    valued = materialize(
        revenue_orders(g).select("order_id", "customer_id").join(order_totals(g).select("order_id", "revenue"), "order_id")
    )
    q3 = quantile_row(valued, "revenue", [0.75], ["_q3"])
    high = with_row(valued, q3).where(F.col("revenue").cast("double") >= F.col("_q3"))
    one_time = customer_types_frame(g).where(F.col("customer_type") == "One-Time").select("customer_unique_id")
    who = (
        high.join(persons(g), "customer_id")
        .join(one_time, "customer_unique_id", "left_semi")
        .select("order_id", "customer_unique_id", "customer_state")
    )
    cats = g.fact_order_items.select("order_id", "product_id").join(
        g.dim_products.select("product_id", "product_category_name"), "product_id"
    )
    return (
        who.join(cats, "order_id")
        .groupBy("customer_state", "product_category_name")
        .agg(F.count_distinct("customer_unique_id").alias("persons"))
    )


SILENT_CHURN_SQL = f"""{GOLD_SQL_WITH},
v AS (SELECT o.order_id, o.customer_id, CAST(sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS DOUBLE) AS value
      FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') GROUP BY 1, 2),
q AS (SELECT quantile_cont(value, 0.75) AS q3 FROM v),
ot AS (SELECT c.customer_unique_id FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
       WHERE c.customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT o.order_id) = 1),
w AS (SELECT v.order_id, c.customer_unique_id, c.customer_state FROM v, q
      JOIN dim_customers c ON v.customer_id = c.customer_id
      WHERE v.value >= q.q3 AND c.customer_unique_id IN (SELECT customer_unique_id FROM ot))
SELECT w.customer_state, p.product_category_name, count(DISTINCT w.customer_unique_id) AS persons
FROM w JOIN fact_order_items i ON w.order_id = i.order_id JOIN dim_products p ON i.product_id = p.product_id
GROUP BY 1, 2"""


def frequency_value_quadrants(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Persons and revenue by repeat-or-not × average order value above the median or not; four rows."""
    g = marketplace(spark, tables)
    pr = materialize(person_revenue(g).withColumn("aov", F.col("revenue").cast("double") / F.col("orders")))
    med = quantile_row(pr, "aov", [0.5], ["_med"])
    flagged = with_row(pr, med).select(
        (F.col("orders") >= 2).alias("is_repeat"),
        F.coalesce(F.col("aov") > F.col("_med"), F.lit(False)).alias("high_aov"),
        "revenue",
    )
    agg = flagged.groupBy("is_repeat", "high_aov").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("revenue").alias("revenue")
    )
    quads = spark.createDataFrame(
        [(False, False), (False, True), (True, False), (True, True)], "is_repeat boolean, high_aov boolean"
    )
    return F.broadcast(quads).join(agg, ["is_repeat", "high_aov"], "left").select(
        "is_repeat",
        "high_aov",
        F.coalesce("persons", F.lit(0)).alias("persons"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
    )


FREQUENCY_VALUE_QUADRANTS_SQL = f"""{GOLD_SQL_WITH},{PERSON_REVENUE_CTE},
a AS (SELECT *, CAST(revenue AS DOUBLE) / orders AS aov FROM pr),
m AS (SELECT quantile_cont(aov, 0.5) AS med FROM a),
f AS (SELECT orders >= 2 AS is_repeat, coalesce(aov > med, false) AS high_aov, revenue FROM a, m),
agg AS (SELECT is_repeat, high_aov, count(*) AS persons, sum(revenue) AS revenue FROM f GROUP BY 1, 2)
SELECT q.is_repeat, q.high_aov, coalesce(agg.persons, 0) AS persons, CAST(coalesce(agg.revenue, 0) AS DOUBLE) AS revenue
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS q(is_repeat, high_aov)
LEFT JOIN agg ON q.is_repeat = agg.is_repeat AND q.high_aov = agg.high_aov"""


def cohort_retention(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Persons by the month of their first order, and how many order again 1, 2, 3… months later.

    Every later month up to the latest order has a row, also if nobody came
    back. Orders are reduced to one row per person and month before persons
    are put into cohorts, so a very active person weighs nothing.
    """
    g = marketplace(spark, tables)
    orders = g.fact_orders.where(F.col("order_date").isNotNull()).select("customer_id", month_start("order_date").alias("m"))
    known = persons(g).where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    months = orders.join(known, "customer_id").select("customer_unique_id", "m").distinct()
    first = F.min("m").over(Window.partitionBy("customer_unique_id"))
    number = lambda m: F.year(m) * 12 + F.month(m)
    later = months.withColumn("first", first).groupBy("first", (number("m") - number("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per pair of months.
    last = F.max(number("first") + F.col("months_later")).over(Window.partitionBy())
    cohorts = later.withColumn("last", last).where("months_later = 0 and last > year(first) * 12 + month(first)")
    grid = cohorts.select("first", F.col("n").alias("persons"), F.explode(F.sequence(F.lit(1), F.col("last") - number("first"))).alias("months_later"))
    returned = F.coalesce("n", F.lit(0))
    return grid.join(later, ["first", "months_later"], "left").select(
        month_str("first").alias("cohort"), "months_later", "persons", returned.alias("returned"), pct(returned, F.col("persons")).alias("retention_pct")
    )


COHORT_RETENTION_SQL = f"""{GOLD_SQL_WITH},
o AS (SELECT DISTINCT c.customer_unique_id AS p, year(f.order_date) * 12 + month(f.order_date) AS m,
             strftime(f.order_date, '%Y-%m') AS name
      FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
      WHERE f.order_date IS NOT NULL AND c.customer_unique_id IS NOT NULL),
firsts AS (SELECT p, min(m) AS first, min(name) AS cohort FROM o GROUP BY 1),
sizes AS (SELECT first, cohort, count(*) AS persons FROM firsts GROUP BY 1, 2),
grid AS (SELECT first, cohort, persons, CAST(unnest(range(1, (SELECT max(m) FROM o) - first + 1)) AS INTEGER) AS months_later FROM sizes),
back AS (SELECT f.first, o.m - f.first AS months_later, count(*) AS returned FROM o JOIN firsts f ON o.p = f.p GROUP BY 1, 2)
SELECT g.cohort, g.months_later, g.persons, coalesce(b.returned, 0) AS returned,
       100.0 * coalesce(b.returned, 0) / g.persons AS retention_pct
FROM grid g LEFT JOIN back b ON g.first = b.first AND g.months_later = b.months_later"""
