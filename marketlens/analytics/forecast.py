"""Monthly revenue forecast and its held-out check.

Revenue is price + freight of every dated order, per purchase month on a
gap-free calendar (the series behind the year-over-year view). The forecast
extends it by a trend with a month-of-year effect or by its recent level,
whichever did better after earlier cut-offs; the backtest refits on all but the
last months and scores the forecast of those against what happened. The month of
the latest order may still be incomplete and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.analytics.common import order_totals, persons
from marketlens.analytics.revenue import monthly_revenue_frame
from marketlens.functions import month_start, month_str
from marketlens.operators import backtest_monthly, forecast_level, forecast_monthly, with_row
from marketlens.plans.gold import Gold, marketplace


def complete_months(g: Gold) -> DataFrame:
    """Monthly revenue up to the month before the latest order's."""
    series = with_row(monthly_revenue_frame(g), g.fact_orders.agg(month_start(F.max("order_date")).alias("_latest")))
    return series.where(F.col("m") < F.col("_latest")).drop("_latest")


def revenue_forecast(spark: SparkSession, tables: str | Gold, horizon: int = 6) -> DataFrame:
    """Every month's revenue with its fitted value, then ``horizon`` forecast months with an interval.

    Columns: month ('yyyy-MM'), kind ('history' or 'forecast'), revenue
    (NULL for forecasts), model ('trend' or 'level'), trend, seasonal, predicted,
    lower, upper.
    """
    series = complete_months(marketplace(spark, tables))
    fc = forecast_monthly(series, "m", "revenue", horizon=horizon)
    return fc.select(
        month_str("m").alias("month"),
        "kind",
        F.col("actual").alias("revenue"),
        "model",
        "trend",
        "seasonal",
        "predicted",
        "lower",
        "upper",
    ).orderBy("month")


def revenue_forecast_backtest(spark: SparkSession, tables: str | Gold, holdout: int = 6) -> DataFrame:
    """Forecast the last ``holdout`` months from the months before them and score each one.

    Columns: month, revenue, predicted, lower, upper, abs_error, pct_error,
    within_interval, model, and recent_mean, the mean of the last three months
    before the held-out ones as a yardstick.
    """
    series = complete_months(marketplace(spark, tables))
    bt = backtest_monthly(series, "m", "revenue", holdout=holdout)
    return bt.select(
        month_str("m").alias("month"),
        F.col("actual").alias("revenue"),
        "predicted",
        "lower",
        "upper",
        "abs_error",
        "pct_error",
        "within_interval",
        "model",
        "recent_mean",
    ).orderBy("month")


def revenue_forecast_by_state(spark: SparkSession, tables: str | Gold, last_month: str | None = None, horizon: int = 3) -> DataFrame:
    """Monthly revenue of each customer state, then ``horizon`` months of forecast with a 95% interval.

    ``last_month`` ('yyyy-MM') ends the history. By default that is the month
    before the latest order's, whose own month may still be incomplete. Each
    state is forecast from its own months alone.

    Columns: customer_state, month, revenue (NULL for forecasts), forecast,
    lower, upper (NULL for the history; the bounds also after a short one).
    """
    g = marketplace(spark, tables)
    dated = g.fact_orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", month_start("order_date").alias("m"))
    valued = dated.join(order_totals(g).select("order_id", "revenue"), "order_id", "left")
    in_state = valued.join(persons(g).select("customer_id", "customer_state"), "customer_id").where(F.col("customer_state").isNotNull())
    monthly = in_state.groupBy("customer_state", "m").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    if last_month is None:
        monthly = with_row(monthly, g.fact_orders.agg(F.add_months(month_start(F.max("order_date")), -1).alias("_end")))
    else:
        monthly = monthly.withColumn("_end", F.lit(f"{last_month}-01").cast("date"))
    found = forecast_level(monthly, "customer_state", F.col("_end"), horizon=horizon)
    return found.select("customer_state", month_str("m").alias("month"), F.col("actual").alias("revenue"), "forecast", "lower", "upper")
