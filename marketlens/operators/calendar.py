"""Month calendars and comparisons against the previous period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_spine(df: DataFrame, month_col: str) -> DataFrame:
    """Every first-of-month date from the smallest to the largest ``month_col`` of ``df``.

    The spine has one row per calendar month in the range, so its size is bounded
    by the calendar, not by the data.
    """
    bounds = df.agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(month_col)
    )


def previous_present(value: str | Column, order_col: str, offset: int = 1) -> Column:
    """The value ``offset`` rows earlier in ``order_col`` order over a small, already aggregated frame.

    Used on per-month, per-day or per-bucket results whose row count is bounded by
    the calendar or the bucket set, so the single window partition stays small.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.lag(v, offset).over(Window.orderBy(order_col))
