"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Divisions use ``try_divide`` so a zero denominator gives NULL
instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(_col(c))


def clean_city(c: str | Column) -> Column:
    """Trimmed city, 'Unknown' when NULL; a blank city stays ''."""
    return F.coalesce(trim_spaces(c), F.lit("Unknown"))


def clean_state(c: str | Column) -> Column:
    """Trimmed, upper-cased state, 'NA' when NULL."""
    return F.upper(F.coalesce(trim_spaces(c), F.lit("NA")))


def clean_lower(c: str | Column) -> Column:
    """Trimmed, lower-cased code value; NULL stays NULL."""
    return F.lower(trim_spaces(c))


def short_key(c: str | Column) -> Column:
    """A binary key that is equal for equal texts and differs for others; NULL stays NULL.

    An id of 32 hexadecimal digits takes 16 bytes, which halves what joins and
    groupings by it move. Any other text keeps its bytes, with 17 more behind
    them, so that it never equals a packed id.
    """
    text = _col(c)
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(bytearray(17))))


def sum0(c: str | Column) -> Column:
    """Sum that is 0, not NULL, over no non-NULL values."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def r2(c: str | Column) -> Column:
    """Round a double to two decimals, half to even."""
    return F.rint(_col(c) * 100) / 100


def pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(d)), "month")


def month_str(d: str | Column) -> Column:
    """Month of a date or timestamp as 'yyyy-MM'."""
    return F.date_format(F.to_date(_col(d)), "yyyy-MM")


def day_delay(actual: str | Column, expected: str | Column) -> Column:
    """(actual - expected) in seconds / 86400: fractional days, NULL if either is NULL."""
    return F.timestamp_diff("SECOND", _col(expected), _col(actual)) / 86400.0


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of start to the date of end."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def corr_pop(x: str | Column, y: str | Column) -> Column:
    """Population correlation that is NULL, not an error, when either side is constant."""
    x, y = _col(x).cast("double"), _col(y).cast("double")
    denom = F.stddev_pop(x) * F.stddev_pop(y)
    return F.try_divide(F.covar_pop(x, y), F.nullif(denom, F.lit(0.0)))


def fail_where(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """``df``, failing the job if ``bad`` holds for any row, whatever columns or counts are asked of it.

    The check is a filter, which column pruning cannot take away.
    """
    message = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
