"""Column expressions shared by the cleaning layer and the analyses."""

from marketlens.functions.columns import (
    clean_city,
    clean_lower,
    clean_state,
    corr_pop,
    day_delay,
    days_between,
    month_start,
    month_str,
    pct,
    r2,
    short_key,
    sum0,
    trim_spaces,
)

__all__ = [
    "clean_city",
    "clean_lower",
    "clean_state",
    "corr_pop",
    "day_delay",
    "days_between",
    "month_start",
    "month_str",
    "pct",
    "r2",
    "short_key",
    "sum0",
    "trim_spaces",
]
