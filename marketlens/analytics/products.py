"""Product and category analyses: revenue, Pareto, reviews, freight burden, size and price points.

Categories are the clean ``product_category_name`` values ('Unknown' for a
missing one). Small per-category results use unpartitioned windows: their
size is bounded by the category list, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.analytics.common import money, order_scores, persons, revenue_items
from marketlens.functions import corr_pop, month_start, pct
from marketlens.operators import cut_point_score, month_spine, quantile_columns, ranked_running_total
from marketlens.operators.materialize import materialize
from marketlens.operators.scalars import with_row
from marketlens.plans.gold import GOLD_SQL_WITH, Gold, marketplace


def volume() -> F.Column:
    """length × height × width in cm³ as bigint; NULL if any side is NULL."""
    return (
        F.col("product_length_cm").cast("bigint")
        * F.col("product_height_cm").cast("bigint")
        * F.col("product_width_cm").cast("bigint")
    )


def _category_revenue(g: Gold) -> DataFrame:
    items = revenue_items(g).join(g.dim_products.select("product_id", "product_category_name"), "product_id")
    return items.groupBy("product_category_name").agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
    )


def revenue_by_category(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Revenue (price + freight), orders and item rows per category, revenue statuses only."""
    c = _category_revenue(marketplace(spark, tables))
    return c.select("product_category_name", money("revenue").alias("revenue"), "orders", "items")


REVENUE_BY_CATEGORY_SQL = f"""{GOLD_SQL_WITH}
SELECT p.product_category_name, CAST(sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS DOUBLE) AS revenue,
       count(DISTINCT i.order_id) AS orders, count(*) AS items
FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
JOIN dim_products p ON i.product_id = p.product_id
WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') GROUP BY 1"""


def category_pareto(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Categories ranked by revenue with share, cumulative share and a long-tail flag beyond 80%."""
    c = _category_revenue(marketplace(spark, tables))
    order = Window.orderBy(F.col("revenue").desc(), F.col("product_category_name").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("revenue").over(Window.partitionBy())
    r = c.select(
        "product_category_name",
        F.row_number().over(order).cast("bigint").alias("category_rank"),
        "revenue",
        "orders",
        pct(F.col("revenue"), total).alias("share_pct"),
        pct(F.sum("revenue").over(running), total).alias("cumulative_pct"),
    )
    return r.select(
        "product_category_name", "category_rank", money("revenue").alias("revenue"), "orders", "share_pct",
        "cumulative_pct", (F.col("cumulative_pct") > 80).alias("is_tail"),
    )


CATEGORY_PARETO_SQL = f"""WITH c AS ({REVENUE_BY_CATEGORY_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_category_name) AS category_rank,
             100.0 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
             100.0 * sum(revenue) OVER (ORDER BY revenue DESC, product_category_name ROWS UNBOUNDED PRECEDING)
               / nullif(sum(revenue) OVER (), 0) AS cumulative_pct FROM c)
SELECT product_category_name, category_rank, revenue, orders, share_pct, cumulative_pct,
       cumulative_pct > 80 AS is_tail FROM r"""


def _order_category_pairs(g: Gold) -> DataFrame:
    return (
        g.fact_order_items.select("order_id", "product_id")
        .join(g.dim_products.select("product_id", "product_category_name"), "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )


def _review_by_category(g: Gold) -> DataFrame:
    return (
        _order_category_pairs(g)
        .join(order_scores(g), "order_id")
        .groupBy("product_category_name")
        .agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("orders"))
    )


def review_by_category(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Average order review score and reviewed orders per category; an order counts once per category."""
    return _review_by_category(marketplace(spark, tables))


ORDER_SCORES_CTE = """
sc AS (SELECT order_id, avg(review_score) AS score FROM fact_reviews WHERE review_score IS NOT NULL GROUP BY 1)"""

REVIEW_BY_CATEGORY_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
pairs AS (SELECT DISTINCT i.order_id, p.product_category_name FROM fact_order_items i
          JOIN dim_products p ON i.product_id = p.product_id)
SELECT product_category_name, avg(score) AS avg_score, count(*) AS orders
FROM pairs JOIN sc ON pairs.order_id = sc.order_id GROUP BY 1"""


def underperforming_categories(spark: SparkSession, tables: str | Gold, n: int = 10) -> DataFrame:
    """The ``n`` categories weakest on revenue rank plus review-score rank."""
    g = marketplace(spark, tables)
    both = _category_revenue(g).select("product_category_name", "revenue").join(
        _review_by_category(g).select("product_category_name", "avg_score"), "product_category_name"
    )
    ranked = both.select(
        "product_category_name",
        money("revenue").alias("revenue"),
        "avg_score",
        F.row_number().over(Window.orderBy(F.col("revenue").asc(), "product_category_name")).cast("bigint").alias(
            "revenue_rank"
        ),
        F.row_number().over(Window.orderBy(F.col("avg_score").asc(), "product_category_name")).cast("bigint").alias(
            "score_rank"
        ),
    ).withColumn("combined_rank", F.col("revenue_rank") + F.col("score_rank"))
    return ranked.orderBy("combined_rank", "product_category_name").limit(n)


UNDERPERFORMING_CATEGORIES_SQL = f"""WITH c AS ({REVENUE_BY_CATEGORY_SQL}), s AS ({REVIEW_BY_CATEGORY_SQL}),
r AS (SELECT c.product_category_name, c.revenue, s.avg_score,
             row_number() OVER (ORDER BY c.revenue, c.product_category_name) AS revenue_rank,
             row_number() OVER (ORDER BY s.avg_score, c.product_category_name) AS score_rank
      FROM c JOIN s ON c.product_category_name = s.product_category_name)
SELECT *, revenue_rank + score_rank AS combined_rank FROM r
ORDER BY combined_rank, product_category_name LIMIT 10"""


def category_freight_burden(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean freight / price per category over items with both values and a non-zero price."""
    g = marketplace(spark, tables)
    items = g.fact_order_items.join(g.dim_products.select("product_id", "product_category_name"), "product_id").where(
        F.col("price").isNotNull() & F.col("freight_value").isNotNull() & (F.col("price") != 0)
    )
    return items.groupBy("product_category_name").agg(
        F.avg(F.col("freight_value").cast("double") / F.col("price").cast("double")).alias("avg_freight_ratio"),
        F.count(F.lit(1)).alias("items"),
    )


CATEGORY_FREIGHT_BURDEN_SQL = f"""{GOLD_SQL_WITH}
SELECT p.product_category_name, avg(CAST(i.freight_value AS DOUBLE) / CAST(i.price AS DOUBLE)) AS avg_freight_ratio,
       count(*) AS items
FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id
WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL AND i.price <> 0 GROUP BY 1"""


def _fit(x: F.Column, y: F.Column) -> list[F.Column]:
    xd, yd = x.cast("double"), y.cast("double")
    return [
        F.count(xd).alias("n"),
        corr_pop(xd, yd).alias("correlation"),
        F.try_divide(F.covar_pop(xd, yd), F.nullif(F.var_pop(xd), F.lit(0.0))).alias("slope"),
    ]


def freight_size_correlation(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Correlation and least-squares slope of item freight on product weight and on product volume."""
    g = marketplace(spark, tables)
    items = g.fact_order_items.where(F.col("freight_value").isNotNull()).join(g.dim_products, "product_id")
    w = items.where(F.col("product_weight_g").isNotNull()).agg(
        F.lit("weight_g").alias("measure"), *_fit(F.col("product_weight_g"), F.col("freight_value"))
    )
    v = items.withColumn("_v", volume()).where(F.col("_v").isNotNull()).agg(
        F.lit("volume_cm3").alias("measure"), *_fit(F.col("_v"), F.col("freight_value"))
    )
    return w.unionByName(v)


FREIGHT_SIZE_CORRELATION_SQL = f"""{GOLD_SQL_WITH},
b AS (SELECT CAST(i.freight_value AS DOUBLE) AS y, CAST(p.product_weight_g AS DOUBLE) AS w,
             CAST(CAST(p.product_length_cm AS BIGINT) * p.product_height_cm * p.product_width_cm AS DOUBLE) AS v
      FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id WHERE i.freight_value IS NOT NULL)
SELECT 'weight_g' AS measure, count(w) AS n,
       covar_pop(w, y) / nullif(stddev_pop(w) * stddev_pop(y), 0) AS correlation,
       covar_pop(w, y) / nullif(var_pop(w), 0) AS slope FROM b WHERE w IS NOT NULL
UNION ALL
SELECT 'volume_cm3', count(v), covar_pop(v, y) / nullif(stddev_pop(v) * stddev_pop(y), 0),
       covar_pop(v, y) / nullif(var_pop(v), 0) FROM b WHERE v IS NOT NULL"""


def oversized_products(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Products above the upper IQR fence of weight or volume, ranked by their mean item freight."""
    g = marketplace(spark, tables)
    prods = g.dim_products.withColumn("volume_cm3", volume())
    quartiles = quantile_columns(prods, {"product_weight_g": ([0.25, 0.75], ["_w1", "_w3"]), "volume_cm3": ([0.25, 0.75], ["_v1", "_v3"])})
    fences = quartiles.select(
        (F.col("_w3") + 1.5 * (F.col("_w3") - F.col("_w1"))).alias("_wf"),
        (F.col("_v3") + 1.5 * (F.col("_v3") - F.col("_v1"))).alias("_vf"),
    )
    over_w = F.coalesce(F.col("product_weight_g") > F.col("_wf"), F.lit(False))
    over_v = F.coalesce(F.col("volume_cm3") > F.col("_vf"), F.lit(False))
    flagged = (
        with_row(prods, fences)
        .where(over_w | over_v)
        .withColumn(
            "oversized_by", F.when(over_w & over_v, "both").when(over_w, "weight").otherwise("volume")
        )
        .select("product_id", "product_category_name", "product_weight_g", "volume_cm3", "oversized_by")
    )
    freight = g.fact_order_items.groupBy("product_id").agg(F.avg(F.col("freight_value").cast("double")).alias("avg_freight"))
    with_freight = flagged.join(freight, "product_id", "left")
    return ranked_running_total(
        with_freight, "avg_freight", "product_id", rank_col="freight_rank", running_col="_r"
    ).drop("_r")


OVERSIZED_PRODUCTS_SQL = f"""{GOLD_SQL_WITH},
p AS (SELECT product_id, product_category_name, product_weight_g,
             CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm AS volume_cm3 FROM dim_products),
q AS (SELECT quantile_cont(product_weight_g, 0.75) + 1.5 * (quantile_cont(product_weight_g, 0.75)
               - quantile_cont(product_weight_g, 0.25)) AS wf,
             quantile_cont(volume_cm3, 0.75) + 1.5 * (quantile_cont(volume_cm3, 0.75)
               - quantile_cont(volume_cm3, 0.25)) AS vf FROM p),
f AS (SELECT p.*, coalesce(product_weight_g > wf, false) AS ow, coalesce(volume_cm3 > vf, false) AS ov FROM p, q),
fr AS (SELECT product_id, avg(CAST(freight_value AS DOUBLE)) AS avg_freight FROM fact_order_items GROUP BY 1)
SELECT f.product_id, product_category_name, product_weight_g, volume_cm3,
       CASE WHEN ow AND ov THEN 'both' WHEN ow THEN 'weight' ELSE 'volume' END AS oversized_by, fr.avg_freight,
       row_number() OVER (ORDER BY fr.avg_freight DESC NULLS LAST, f.product_id) AS freight_rank
FROM f LEFT JOIN fr ON f.product_id = fr.product_id WHERE ow OR ov"""


def category_margin_proxy(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Per category: (goods − freight) / goods and the share of items whose freight exceeds the price."""
    g = marketplace(spark, tables)
    items = revenue_items(g).join(g.dim_products.select("product_id", "product_category_name"), "product_id")
    agg = items.groupBy("product_category_name").agg(
        money(F.coalesce(F.sum("price"), F.lit(0))).alias("goods"),
        money(F.coalesce(F.sum("freight_value"), F.lit(0))).alias("freight"),
        pct(F.count_if(F.col("freight_value") > F.col("price")), F.count(F.lit(1))).alias("pct_freight_above_price"),
    )
    return agg.select(
        "product_category_name", "goods", "freight",
        F.try_divide(F.col("goods") - F.col("freight"), F.nullif("goods", F.lit(0.0))).alias("margin_proxy"),
        "pct_freight_above_price",
    )


CATEGORY_MARGIN_PROXY_SQL = f"""{GOLD_SQL_WITH},
a AS (SELECT p.product_category_name, CAST(coalesce(sum(i.price), 0) AS DOUBLE) AS goods,
             CAST(coalesce(sum(i.freight_value), 0) AS DOUBLE) AS freight,
             100.0 * count(*) FILTER (WHERE i.freight_value > i.price) / count(*) AS pct_freight_above_price
      FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
      JOIN dim_products p ON i.product_id = p.product_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') GROUP BY 1)
SELECT product_category_name, goods, freight, (goods - freight) / nullif(goods, 0) AS margin_proxy,
       pct_freight_above_price FROM a"""


def product_long_tail(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Every product's revenue, rank and cumulative share; unsold products at 0.

    Thousands of products tie at 0; the ranking splits such a tie by product id
    ranges so it never lands in one task.
    """
    g = marketplace(spark, tables)
    sold = revenue_items(g).groupBy("product_id").agg(F.sum("revenue").alias("_rev"))
    prods = g.dim_products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce("_rev", F.lit(0)).alias("revenue")
    )
    prods = materialize(prods)
    total = prods.agg(F.sum("revenue").alias("_total"))
    ranked = ranked_running_total(
        prods, "revenue", "product_id", rank_col="product_rank", running_col="_cum", materialized=True
    )
    return with_row(ranked, total).select(
        "product_id", money("revenue").alias("revenue"), "product_rank", pct("_cum", "_total").alias("cumulative_pct")
    )


PRODUCT_LONG_TAIL_SQL = f"""{GOLD_SQL_WITH},
s AS (SELECT i.product_id, sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS rev
      FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') GROUP BY 1),
p AS (SELECT d.product_id, coalesce(s.rev, 0) AS revenue FROM dim_products d LEFT JOIN s ON d.product_id = s.product_id)
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, product_id) AS product_rank,
       100.0 * CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS cumulative_pct FROM p"""


def product_size_review(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Review score by product weight and volume quartile, raw and net of the category's mean score."""
    g = marketplace(spark, tables)
    prods = g.dim_products.withColumn("volume_cm3", volume())
    pairs = (
        g.fact_order_items.select("order_id", "product_id")
        .join(prods.select("product_id", "product_category_name", "product_weight_g", "volume_cm3"), "product_id")
        .dropDuplicates(["order_id", "product_id"])
        .join(order_scores(g), "order_id")
    )
    # One mean per category: the category list bounds what is broadcast.
    cat_mean = F.broadcast(pairs.groupBy("product_category_name").agg(F.avg("score").alias("_cat")))
    pairs = pairs.join(cat_mean, "product_category_name").withColumn("net", F.col("score") - F.col("_cat"))
    measures = {"weight": "product_weight_g", "volume": "volume_cm3"}
    cuts = {m: [f"_{m}{p}" for p in (25, 50, 75)] for m in measures}
    quartiles = quantile_columns(prods, {col: ([0.25, 0.5, 0.75], cuts[m]) for m, col in measures.items()})
    each = F.explode(F.array(*[
        F.when(F.col(col).isNotNull(), F.struct(F.lit(m).alias("measure"), cut_point_score(col, cuts[m]).alias("quartile"))) for m, col in measures.items()
    ])).alias("m")
    return (
        with_row(pairs, quartiles)
        .select("score", "net", each)
        .where("m IS NOT NULL")
        .groupBy("m.measure", "m.quartile")
        .agg(F.count(F.lit(1)).alias("pairs"), F.avg("score").alias("avg_score"), F.avg("net").alias("avg_net_score"))
    )


PRODUCT_SIZE_REVIEW_SQL = f"""{GOLD_SQL_WITH},{ORDER_SCORES_CTE},
p AS (SELECT product_id, product_category_name, product_weight_g AS w,
             CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm AS v FROM dim_products),
pairs AS (SELECT DISTINCT i.order_id, i.product_id FROM fact_order_items i JOIN p ON i.product_id = p.product_id),
s AS (SELECT pairs.*, p.product_category_name, p.w, p.v, sc.score FROM pairs JOIN p ON pairs.product_id = p.product_id
      JOIN sc ON pairs.order_id = sc.order_id),
n AS (SELECT s.*, score - avg(score) OVER (PARTITION BY product_category_name) AS net FROM s),
q AS (SELECT quantile_cont(w, [0.25, 0.5, 0.75]) AS qw, quantile_cont(v, [0.25, 0.5, 0.75]) AS qv FROM p)
SELECT 'weight' AS measure, CAST(1 + (w > qw[1])::INT + (w > qw[2])::INT + (w > qw[3])::INT AS INTEGER) AS quartile,
       count(*) AS pairs, avg(score) AS avg_score, avg(net) AS avg_net_score FROM n, q WHERE w IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'volume', CAST(1 + (v > qv[1])::INT + (v > qv[2])::INT + (v > qv[3])::INT AS INTEGER),
       count(*), avg(score), avg(net) FROM n, q WHERE v IS NOT NULL GROUP BY 1, 2"""


def category_cyclicality(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Correlation of each category's monthly revenue with the summed revenue of all other categories.

    Each category's series has a value for every calendar month of the range,
    0 where it sold nothing. The sums that the correlation needs are taken over
    the months a category sold in, joined to the month totals (one row per
    calendar month), so the category × month panel is never built. Sums stay
    exact decimals, so a constant series is detected exactly.
    """
    g = marketplace(spark, tables)
    items = (
        revenue_items(g)
        .where(F.col("order_date").isNotNull())
        .join(g.dim_products.select("product_id", "product_category_name"), "product_id")
    )
    # Read four times; one row per category and month.
    cm = materialize(items.groupBy("product_category_name", month_start("order_date").alias("m")).agg(F.sum("revenue").alias("x")))
    month_tot = cm.groupBy("m").agg(F.sum("x").alias("t"))
    months = month_spine(month_tot, "m").agg(F.count(F.lit(1)).alias("_M"))
    glob = with_row(month_tot.agg(F.sum("t").alias("_St"), F.sum(F.col("t") * F.col("t")).alias("_Stt")), months)
    per_cat = with_row(
        cm.join(month_tot, "m")
        .groupBy("product_category_name")
        .agg(
            F.sum("x").alias("_Sx"),
            F.sum(F.col("x") * F.col("x")).alias("_Sxx"),
            F.sum(F.col("x") * F.col("t")).alias("_Sxt"),
        ),
        glob,
    )
    M = F.col("_M").cast("decimal(38,0)")
    sx, sxx, sxt = F.col("_Sx"), F.col("_Sxx"), F.col("_Sxt")
    sr = F.col("_St") - sx
    srr = F.col("_Stt") - 2 * sxt + sxx
    sxr = sxt - sxx
    cov = M * sxr - sx * sr
    vx = M * sxx - sx * sx
    vr = M * srr - sr * sr
    denom = F.sqrt(vx.cast("double")) * F.sqrt(vr.cast("double"))
    corr = F.when((vx == 0) | (vr == 0), F.lit(None).cast("double")).otherwise(cov.cast("double") / denom)
    return per_cat.select("product_category_name", F.col("_M").alias("months"), corr.alias("correlation"))


CATEGORY_CYCLICALITY_SQL = f"""{GOLD_SQL_WITH},
it AS (SELECT p.product_category_name AS c, date_trunc('month', o.order_date) AS m,
              coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS r
       FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
       JOIN dim_products p ON i.product_id = p.product_id
       WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') AND o.order_date IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM it),
cats AS (SELECT DISTINCT c FROM it),
cm AS (SELECT c, m, sum(r) AS x FROM it GROUP BY 1, 2),
tot AS (SELECT m, sum(x) AS t FROM cm GROUP BY 1),
panel AS (SELECT cats.c, cal.m, CAST(coalesce(cm.x, 0) AS DOUBLE) AS x,
                 CAST(coalesce(tot.t, 0) - coalesce(cm.x, 0) AS DOUBLE) AS rest
          FROM cats CROSS JOIN cal LEFT JOIN cm ON cm.c = cats.c AND cm.m = cal.m LEFT JOIN tot ON tot.m = cal.m)
SELECT c AS product_category_name, count(*) AS months,
       CASE WHEN var_pop(x) = 0 OR var_pop(rest) = 0 THEN NULL
            ELSE covar_pop(x, rest) / (stddev_pop(x) * stddev_pop(rest)) END AS correlation
FROM panel GROUP BY 1"""


def price_point_clustering(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Items, products, sellers and orders per cents ending of the price (such as .90 or .99)."""
    g = marketplace(spark, tables)
    items = g.fact_order_items.where(F.col("price").isNotNull()).withColumn(
        "cents", F.pmod((F.col("price") * 100).cast("bigint"), F.lit(100)).cast("int")
    )
    # Several distinct counts in one aggregate would copy every row for each; each id has at most 100 rows here.
    agg = items.groupBy("cents").agg(F.count(F.lit(1)).alias("items"))
    for name, key in (("products", "product_id"), ("sellers", "seller_id"), ("orders", "order_id")):
        distinct = items.select("cents", key).distinct().groupBy("cents").agg(F.count(key).alias(name))
        agg = agg.join(F.broadcast(distinct), "cents")
    return agg.withColumn("items_pct", pct(F.col("items"), F.sum("items").over(Window.partitionBy())))


PRICE_POINT_CLUSTERING_SQL = f"""{GOLD_SQL_WITH}
SELECT CAST(CAST(price * 100 AS BIGINT) % 100 AS INTEGER) AS cents, count(*) AS items,
       count(DISTINCT product_id) AS products, count(DISTINCT seller_id) AS sellers,
       count(DISTINCT order_id) AS orders, 100.0 * count(*) / sum(count(*)) OVER () AS items_pct
FROM fact_order_items WHERE price IS NOT NULL GROUP BY 1"""


def category_installments(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Mean installment count and share of orders with seven or more installments, per category."""
    g = marketplace(spark, tables)
    inst = (
        g.fact_payments.where(F.col("payment_installments").isNotNull())
        .groupBy("order_id")
        .agg(F.max("payment_installments").alias("_inst"))
    )
    pairs = _order_category_pairs(g).join(inst, "order_id")
    return pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_inst").alias("avg_installments"),
        pct(F.count_if(F.col("_inst") >= 7), F.count(F.lit(1))).alias("pct_7plus"),
    )


CATEGORY_INSTALLMENTS_SQL = f"""{GOLD_SQL_WITH},
inst AS (SELECT order_id, max(payment_installments) AS k FROM fact_payments
         WHERE payment_installments IS NOT NULL GROUP BY 1),
pairs AS (SELECT DISTINCT i.order_id, p.product_category_name FROM fact_order_items i
          JOIN dim_products p ON i.product_id = p.product_id)
SELECT product_category_name, count(*) AS orders, avg(k) AS avg_installments,
       100.0 * count(*) FILTER (WHERE k >= 7) / count(*) AS pct_7plus
FROM pairs JOIN inst ON pairs.order_id = inst.order_id GROUP BY 1"""



def category_cross_sell(spark: SparkSession, tables: str | Gold) -> DataFrame:
    """Pairs of categories that the same persons buy, with the lift over independent purchases.

    Each person becomes the set of categories bought, and equal sets are
    counted before their pairs are made, so the work after that grows with the
    number of different sets and not with the persons.
    """
    g = marketplace(spark, tables)
    known = persons(g).where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    items = revenue_items(g).select("product_id", "customer_id").join(g.dim_products.select("product_id", "product_category_name"), "product_id")
    bought = items.join(known, "customer_id").groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("product_category_name")).alias("categories"))
    sets = materialize(bought.where(F.size("categories") > 0).groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    single = sets.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("persons"))
    after = lambda a, i: F.transform(F.slice("categories", i + 2, F.size("categories")), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))
    pairs = sets.select(F.explode(F.flatten(F.transform("categories", after))).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("persons_both"))
    side = lambda name: single.select(F.col("category").alias(f"category_{name}"), F.col("persons").alias(f"persons_{name}"))
    both = pairs.select("pair.*", "persons_both").join(side("a"), "category_a").join(side("b"), "category_b")
    chance = F.col("persons_a").cast("double") * F.col("persons_b")
    return with_row(both, sets.agg(F.sum("n").alias("_all"))).select(
        "category_a", "category_b", "persons_a", "persons_b", "persons_both", (F.col("persons_both") * F.col("_all").cast("double") / chance).alias("lift")
    )


CATEGORY_CROSS_SELL_SQL = f"""{GOLD_SQL_WITH},
b AS (SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
      FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
      JOIN dim_products p ON i.product_id = p.product_id JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_status IN ('delivered', 'shipped', 'invoiced') AND c.customer_unique_id IS NOT NULL),
n AS (SELECT category, count(*) AS persons FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT person) AS persons FROM b),
pairs AS (SELECT x.category AS a, y.category AS b, count(*) AS persons
          FROM b x JOIN b y ON x.person = y.person AND x.category < y.category GROUP BY 1, 2)
SELECT pairs.a AS category_a, pairs.b AS category_b, na.persons AS persons_a, nb.persons AS persons_b,
       pairs.persons AS persons_both, pairs.persons * CAST(t.persons AS DOUBLE) / (CAST(na.persons AS DOUBLE) * nb.persons) AS lift
FROM pairs JOIN n na ON pairs.a = na.category JOIN n nb ON pairs.b = nb.category, t"""
