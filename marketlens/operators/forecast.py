"""Forecast a monthly series by its trend and season or by its recent level, whichever did better before.

The level is the mean of the last three months. Which of the two is used is
decided on the history alone: both forecast the months after each of several
earlier cut-offs, and the one with the smaller total error wins. The trend model:

* trend: least squares of the value on the month index t (months since the
  first month), slope = covar_pop(t, y) / var_pop(t);
* seasonal: per calendar month, the mean of (y − trend) over the years seen,
  used only when that month has been seen in at least ``min_season_years``
  years, else 0;
* interval: predicted ± z · σ, σ the sample deviation of y − predicted over
  the history.

The interval of the level comes from the errors of the same rule within the
history and widens with the square root of the months ahead. All is fitted with
Spark aggregates over the monthly series, one row per calendar month however
large the tables behind it.

Forecasts and lower bounds are floored at 0, since revenue cannot be negative.
The windows below have no partition key on purpose: they run over the monthly
series, whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.scalars import with_row


#: Months whose mean is the recent level.
LEVEL_MONTHS = 3
#: Earlier cut-offs on which the models are compared, and the months after each that are forecast.
CUT_OFFS = 6
MONTHS_AFTER = 3
TREND, LEVEL = "trend", "level"


def _fit_predict(rows: DataFrame, min_season_years: int, z: float, by: tuple[str, ...] = ()) -> DataFrame:
    """Fit both models on the rows with ``_train`` true and predict every row of ``rows`` (m, actual, _train).

    With ``by``, each of its values is a series of its own. The structs ``trend_model``
    and ``level_model`` hold trend, seasonal, predicted, lower and upper.
    """
    whole, by_moy = Window.partitionBy(*by), Window.partitionBy(*by, "_moy")
    train = lambda c: F.when(F.col("_train"), F.col(c))
    slope = F.coalesce(F.try_divide(F.covar_pop(train("t"), train("actual")).over(whole), F.var_pop(train("t")).over(whole)), F.lit(0.0))
    fitted = (
        rows.withColumn("t", F.months_between("m", F.min("m").over(whole)).cast("int"))
        .withColumn("_trend", F.avg(train("actual")).over(whole) + slope * (F.col("t") - F.avg(train("t")).over(whole)))
        .withColumn("_moy", F.month("m"))
    )
    resid = F.when(F.col("_train"), F.col("actual") - F.col("_trend"))
    fitted = fitted.withColumn(
        "_seasonal",
        F.when(F.count(resid).over(by_moy) >= min_season_years, F.avg(resid).over(by_moy)).otherwise(F.lit(0.0)),
    ).withColumn("_pred", F.col("_trend") + F.col("_seasonal"))
    error = F.when(F.col("_train"), F.col("actual") - F.col("_pred"))
    spread = z * F.coalesce(F.stddev_samp(error).over(whole), F.lit(0.0))

    before = Window.partitionBy(*by).orderBy("m").rowsBetween(-LEVEL_MONTHS, -1)
    fitted = fitted.withColumn("_ahead", F.col("t") - F.max(train("t")).over(whole)).withColumn("_before", F.when(F.col("_train"), F.avg("actual").over(before)))
    recent = F.avg(F.when(F.col("_ahead").between(1 - LEVEL_MONTHS, 0), F.col("actual"))).over(whole)
    off = F.sqrt(F.avg((F.col("actual") - F.col("_before")) ** 2).over(whole))
    level_spread = z * F.coalesce(off, F.lit(0.0)) * F.sqrt(F.greatest(F.col("_ahead"), F.lit(1)))

    def model(trend: Column, seasonal: Column, around: Column) -> Column:
        value, floor = trend + seasonal, F.lit(0.0)
        parts = {"trend": trend, "seasonal": seasonal, "predicted": F.greatest(value, floor), "lower": F.greatest(value - around, floor), "upper": F.greatest(value + around, floor)}
        return F.struct(*[part.alias(name) for name, part in parts.items()])

    return fitted.select(
        *by, "m", "actual", "_train",
        model(F.col("_trend"), F.col("_seasonal"), spread).alias("trend_model"),
        model(F.coalesce("_before", recent), F.lit(0.0), level_spread).alias("level_model"),
    )


def better_model(history: DataFrame, min_season_years: int, z: float) -> DataFrame:
    """One row with ``model``, the name of the one that forecast better after earlier cut-offs of ``history`` (m, actual)."""
    dated = history.withColumn("_end", F.max("m").over(Window.partitionBy()))
    cut = F.explode(F.array(*[F.add_months("_end", -k) for k in range(1, CUT_OFFS + 1)]))
    rows = dated.select("m", "actual", cut.alias("_cut")).where(F.col("m") <= F.add_months("_cut", MONTHS_AFTER)).withColumn("_train", F.col("m") <= F.col("_cut"))
    tried = _fit_predict(rows, min_season_years, z, ("_cut",)).where(~F.col("_train"))
    off = lambda model: F.sum(F.abs(F.col("actual") - F.col(f"{model}.predicted")))
    return tried.agg(F.when(off("trend_model") < off("level_model"), TREND).otherwise(LEVEL).alias("model"))


def _chosen(rows: DataFrame, model: str | None, min_season_years: int, z: float) -> DataFrame:
    """The predictions of ``model``, or of the better one, for every row of ``rows``, with its name."""
    found = _fit_predict(rows, min_season_years, z)
    if model is None:
        found = with_row(found, better_model(rows.where("_train").select("m", "actual"), min_season_years, z))
    else:
        found = found.withColumn("model", F.lit(model))
    use = F.when(F.col("model") == TREND, F.col("trend_model")).otherwise(F.col("level_model"))
    return found.withColumn("_use", use).select("m", "actual", "_train", "model", "_use.*", F.col("level_model.predicted").alias("recent_mean"))


def forecast_monthly(
    series: DataFrame,
    month_col: str = "m",
    value_col: str = "revenue",
    horizon: int = 6,
    min_season_years: int = 2,
    z: float = 1.96,
    model: str | None = None,
) -> DataFrame:
    """History and ``horizon`` future months of a gap-free monthly series, with fit and forecast.

    Columns: m (first of month), kind ('history' or 'forecast'), actual (NULL
    for forecasts), model, trend, seasonal, predicted, lower, upper. ``model`` is
    'trend' or 'level'; by default the better one on earlier cut-offs.
    """
    whole = Window.partitionBy()
    hist = series.select(F.col(month_col).alias("m"), F.col(value_col).cast("double").alias("actual")).where(
        F.col("m").isNotNull()
    )
    steps = F.when(F.col("_last"), F.sequence(F.lit(0), F.lit(max(horizon, 0)))).otherwise(F.array(F.lit(0)))
    rows = hist.withColumn("_last", F.col("m") == F.max("m").over(whole)).withColumn("_k", F.explode(steps)).select(
        F.add_months("m", F.col("_k")).alias("m"),
        F.when(F.col("_k") == 0, F.col("actual")).alias("actual"),
        (F.col("_k") == 0).alias("_train"),
    )
    out = _chosen(rows, model, min_season_years, z)
    return out.select(
        "m",
        F.when(F.col("_train"), F.lit("history")).otherwise(F.lit("forecast")).alias("kind"),
        "actual",
        "model",
        "trend",
        "seasonal",
        "predicted",
        "lower",
        "upper",
    )


def backtest_monthly(
    series: DataFrame,
    month_col: str = "m",
    value_col: str = "revenue",
    holdout: int = 6,
    min_season_years: int = 2,
    z: float = 1.96,
    model: str | None = None,
) -> DataFrame:
    """Fit on all but the last ``holdout`` months, forecast them, and score against the actuals.

    Columns: m, actual, predicted, lower, upper, abs_error, pct_error (NULL
    when the actual is 0), within_interval, model and recent_mean, the forecast
    by the recent level as a yardstick. The held-out months have no part in the
    choice of the model.
    """
    whole = Window.partitionBy()
    rows = series.select(F.col(month_col).alias("m"), F.col(value_col).cast("double").alias("actual")).where(
        F.col("m").isNotNull()
    )
    rows = rows.withColumn("_train", F.col("m") <= F.add_months(F.max("m").over(whole), -holdout))
    scored = _chosen(rows, model, min_season_years, z).where(~F.col("_train"))
    err = F.abs(F.col("actual") - F.col("predicted"))
    return scored.select(
        "m",
        "actual",
        "predicted",
        "lower",
        "upper",
        err.alias("abs_error"),
        F.try_divide(err, F.nullif(F.abs(F.col("actual")), F.lit(0.0))).alias("pct_error"),
        F.col("actual").between(F.col("lower"), F.col("upper")).alias("within_interval"),
        "model",
        "recent_mean",
    )


def forecast_level(
    series: DataFrame,
    by: str,
    last: Column,
    month_col: str = "m",
    value_col: str = "revenue",
    horizon: int = 3,
    window: int = 3,
    z: float = 1.96,
) -> DataFrame:
    """Forecast each series of ``series`` at its recent level, the mean of its last ``window`` months.

    ``series`` has at most one row per ``by`` and month; months without a row
    count as 0 from the series' first month on. ``last`` is the last month of
    the history; later rows are left out. The interval comes from the errors
    that the same rule made within the history, and widens with the square root
    of the months ahead; it is NULL with fewer than ``window`` such errors.
    Columns: ``by``, m, actual (NULL for forecasts), forecast, lower and upper
    (NULL for the history).
    """
    known = series.select(by, F.col(month_col).alias("m"), F.col(value_col).cast("double").alias("actual"), last.alias("_last")).where("m <= _last")
    months = F.sequence(F.min("m"), F.add_months(F.first("_last"), horizon), F.expr("INTERVAL 1 MONTH"))
    grid = known.groupBy(by).agg(F.first("_last").alias("_last"), months.alias("_months")).select(by, "_last", F.explode("_months").alias("m"))
    filled = grid.join(known.drop("_last"), [by, "m"], "left").withColumn("_ahead", F.months_between("m", "_last").cast("int"))
    filled = filled.withColumn("actual", F.when(F.col("_ahead") <= 0, F.coalesce("actual", F.lit(0.0))))
    whole, before = Window.partitionBy(by), Window.partitionBy(by).orderBy("m").rowsBetween(-window, -1)
    level = F.avg(F.when(F.col("_ahead") > -window, F.col("actual"))).over(whole)
    errors = filled.withColumn("_error", F.col("actual") - F.avg("actual").over(before)).withColumn("_level", F.greatest(level, F.lit(0.0)))
    errors = errors.withColumn("_spread", F.when(F.count("_error").over(whole) >= window, z * F.sqrt(F.avg(F.col("_error") ** 2).over(whole) * F.col("_ahead"))))
    future = F.col("_ahead") > 0
    return errors.select(
        by,
        "m",
        "actual",
        F.when(future, F.col("_level")).alias("forecast"),
        F.when(future, F.greatest(F.col("_level") - F.col("_spread"), F.col("_spread") * 0)).alias("lower"),
        F.when(future, F.col("_level") + F.col("_spread")).alias("upper"),
    )
