"""Risk of late delivery, scored when an order is placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.analytics.common import persons
from marketlens.functions import days_between, month_start
from marketlens.operators import with_row
from marketlens.plans.gold import Gold, marketplace

#: Orders of average risk that every trait value starts with, so rare values say little.
PRIOR_ORDERS = 20.0


def _traits(g: Gold) -> DataFrame:
    """Every dated order with what is known at purchase: days promised, weekday, the customer's state and the sellers' states."""
    states = g.dim_sellers.select("seller_id", "seller_state")
    sold = g.fact_order_items.select("order_id", "seller_id").distinct().join(states, "seller_id")
    origin = sold.groupBy("order_id").agg(F.min("seller_state").alias("origin"), F.count(F.lit(1)).alias("sellers"))
    orders = g.fact_orders.where(F.col("order_date").isNotNull()).join(persons(g).select("customer_id", "customer_state"), "customer_id", "left")
    trait = lambda name, value: F.struct(F.lit(name).alias("trait"), F.coalesce(value.cast("string"), F.lit("unknown")).alias("value"))
    known = F.array(
        trait("promised days", days_between("order_date", "order_estimated_delivery_date")),
        trait("weekday", F.weekday("order_date")),
        trait("customer state", F.col("customer_state")),
        trait("seller state", F.col("origin")),
        trait("sellers", F.least("sellers", F.lit(3))),
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return orders.join(origin, "order_id", "left").select("order_id", "order_date", "order_delivered_customer_date", late.alias("late"), known.alias("traits"))


def late_delivery_risk(spark: SparkSession, tables: str | Gold, cutoff: str | None = None) -> DataFrame:
    """Orders placed from ``cutoff`` on, with ``late_risk``, the estimated probability that they arrive late.

    A naive Bayes model: the share of late orders for each value of each trait,
    over orders placed and delivered before ``cutoff`` (a date; by default the
    first day of the month two months before the latest order's). Later events
    change no score. Without such an order with an estimate, the risk is NULL.
    ``late`` is what happened; NULL if the delivery or the estimate is missing.
    """
    g = marketplace(spark, tables)
    if cutoff is None:
        start = F.add_months(month_start(F.max("order_date")), -2)
        orders = with_row(_traits(g), g.fact_orders.agg(start.alias("cutoff")))
    else:
        orders = _traits(g).withColumn("cutoff", F.lit(cutoff).cast("date"))
    past = orders.where("order_date < cutoff and order_delivered_customer_date < cutoff and late is not null")
    counts = past.select(F.inline("traits"), "late").groupBy("trait", "value").agg(F.count_if("late").alias("n_late"), F.count_if(~F.col("late")).alias("n_in_time"))
    base = past.agg(F.count_if("late").alias("late_orders"), F.count(F.lit(1)).alias("past_orders"))
    share = (F.col("late_orders") + 1) / (F.col("past_orders") + 2)
    odds = F.log((F.col("n_late") + PRIOR_ORDERS * share) / (F.col("n_in_time") + PRIOR_ORDERS * (1 - share)))
    weights = with_row(counts, base).select("trait", "value", (odds - F.log(share / (1 - share))).alias("weight"))

    scored = orders.where("order_date >= cutoff").select("order_id", "late", "traits")
    # The traits have a few hundred values in all: days, weekdays, states and small numbers.
    sums = scored.select("order_id", F.inline("traits")).join(F.broadcast(weights), ["trait", "value"]).groupBy("order_id").agg(F.sum("weight").alias("weight"))
    logit = F.log(share / (1 - share)) + F.coalesce("weight", F.lit(0.0))
    risk = F.when(F.col("past_orders") > 0, 1 / (1 + F.exp(-logit)))
    return with_row(scored.drop("traits").join(sums, "order_id", "left"), base).select("order_id", "late", risk.alias("late_risk"))
