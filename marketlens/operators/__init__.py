"""Reusable DataFrame operators: dedup, global ranking, quantiles, outlier flags, calendars, forecasts."""

from marketlens.operators.calendar import month_spine, previous_present
from marketlens.operators.dedup import keep_first
from marketlens.operators.forecast import backtest_monthly, forecast_level, forecast_monthly
from marketlens.operators.joins import join_unique
from marketlens.operators.materialize import materialize
from marketlens.operators.ranking import ranked_running_total
from marketlens.operators.scalars import with_row

__all__ = [
    "backtest_monthly",
    "forecast_level",
    "forecast_monthly",
    "join_unique",
    "keep_first",
    "materialize",
    "month_spine",
    "previous_present",
    "ranked_running_total",
    "with_row",
]
