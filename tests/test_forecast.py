"""The monthly forecast equals a brute-force least-squares fit and recovers an exact trend."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.analytics.forecast import complete_months, revenue_forecast, revenue_forecast_backtest
from marketlens.analytics.revenue import monthly_revenue_yoy
from marketlens.operators import backtest_monthly, forecast_monthly
from marketlens.plans.gold import marketplace


def _brute(months, y, horizon, min_years=2, z=1.96, train=None):
    """Least squares, month-of-year means of residuals and a normal interval, in NumPy."""
    n = len(y)
    train = np.ones(n, bool) if train is None else train
    t = np.arange(n + horizon, dtype=float)
    slope, intercept = np.polyfit(t[:n][train], y[train], 1)
    trend = intercept + slope * t
    moy = np.array([(months[0].month - 1 + k) % 12 for k in range(n + horizon)])
    seasonal = np.zeros(n + horizon)
    resid = (y - trend[:n])[train]
    for m in range(12):
        sel = moy[:n][train] == m
        if sel.sum() >= min_years:
            seasonal[moy == m] = resid[sel].mean()
    pred = trend + seasonal
    sigma = np.std((y - pred[:n])[train], ddof=1)
    return np.maximum(pred, 0), np.maximum(pred - z * sigma, 0), np.maximum(pred + z * sigma, 0)


def test_forecast_matches_brute_force(spark, sf001):
    *hist, _ = monthly_revenue_yoy(spark, sf001).orderBy("month").collect()
    y = np.array([r.revenue for r in hist])
    months = [dt.date(int(r.month[:4]), int(r.month[5:]), 1) for r in hist]
    chosen = revenue_forecast(spark, sf001, horizon=6).collect()
    assert [(r.month, r.revenue) for r in chosen[: len(hist)]] == [(r.month, pytest.approx(r.revenue)) for r in hist]
    series = complete_months(marketplace(spark, sf001))
    got = forecast_monthly(series, horizon=6, model="trend").withColumnsRenamed({"actual": "revenue"}).withColumn("month", F.date_format("m", "yyyy-MM")).orderBy("m").collect()
    assert [r.month for r in got[: len(hist)]] == [r.month for r in hist]
    assert [r.kind for r in got] == ["history"] * len(hist) + ["forecast"] * 6
    assert [r.revenue for r in got[: len(hist)]] == pytest.approx(list(y))
    pred, lo, hi = _brute(months, y, 6)
    assert [r.predicted for r in got] == pytest.approx(list(pred), rel=1e-9, abs=1e-6)
    assert [r.lower for r in got] == pytest.approx(list(lo), rel=1e-9, abs=1e-6)
    assert [r.upper for r in got] == pytest.approx(list(hi), rel=1e-9, abs=1e-6)


def test_backtest_matches_brute_force(spark, sf001):
    *hist, _ = monthly_revenue_yoy(spark, sf001).orderBy("month").collect()
    y = np.array([r.revenue for r in hist])
    months = [dt.date(int(r.month[:4]), int(r.month[5:]), 1) for r in hist]
    n = len(y)
    train = np.arange(n) < n - 4
    pred, lo, hi = _brute(months, y, 0, train=train)
    series = complete_months(marketplace(spark, sf001))
    got = backtest_monthly(series, holdout=4, model="trend").withColumnsRenamed({"actual": "revenue"}).withColumn("month", F.date_format("m", "yyyy-MM")).orderBy("m").collect()
    assert [r.month for r in revenue_forecast_backtest(spark, sf001, holdout=4).collect()] == [r.month for r in got]
    assert [r.recent_mean for r in got] == pytest.approx([y[-7:-4].mean()] * 4)
    assert [r.month for r in got] == [r.month for r in hist[-4:]]
    assert [r.predicted for r in got] == pytest.approx(list(pred[-4:]), rel=1e-9, abs=1e-6)
    for r in got:
        assert r.abs_error == pytest.approx(abs(r.revenue - r.predicted))
        assert r.within_interval == (r.lower <= r.revenue <= r.upper)


def test_exact_trend_and_season_held_out(spark):
    # A made-up series: 100 + 7·t with a fixed month-of-year pattern that sums to zero per year.
    pattern = [30, -10, 5, -25, 0, 15, -5, 10, -20, 25, -15, -10]
    rows = []
    for k in range(48):
        d = dt.date(2020 + k // 12, k % 12 + 1, 1)
        rows.append((d, 100.0 + 7 * k + pattern[k % 12]))
    series = spark.createDataFrame(rows, "m date, revenue double")
    fc = forecast_monthly(series, horizon=12).where("kind = 'forecast'").orderBy("m").collect()
    truth = [100.0 + 7 * (48 + k) + pattern[k % 12] for k in range(12)]
    # The fitted slope absorbs a little of the pattern, so the held-out error is small, not zero.
    err = max(abs(r.predicted - w) for r, w in zip(fc, truth))
    assert err < 0.05 * min(truth)
    bt = backtest_monthly(series, holdout=12).collect()
    assert len(bt) == 12
    assert max(r.pct_error for r in bt) < 0.05


def test_pure_trend_is_exact(spark):
    rows = [(dt.date(2021 + k // 12, k % 12 + 1, 1), 50.0 + 3 * k) for k in range(30)]
    series = spark.createDataFrame(rows, "m date, revenue double")
    fc = forecast_monthly(series, horizon=3, min_season_years=99).orderBy("m").collect()
    assert [r.predicted for r in fc] == pytest.approx([50.0 + 3 * k for k in range(33)])
    assert [r.kind for r in fc][-3:] == ["forecast"] * 3


def test_the_better_model_is_chosen(spark):
    # Made-up series: steady growth, and growth that ended half a year ago.
    month = lambda k: dt.date(2021 + k // 12, k % 12 + 1, 1)
    for values, model, after in (([50.0 + 3 * k for k in range(30)], "trend", 140.0), ([min(10.0 * k, 180.0) for k in range(30)], "level", 180.0)):
        series = spark.createDataFrame([(month(k), v) for k, v in enumerate(values)], "m date, revenue double")
        first = forecast_monthly(series, horizon=1, min_season_years=99).where("kind = 'forecast'").first()
        assert (first.model, first.predicted) == (model, pytest.approx(after)) and first.lower <= after <= first.upper
    assert forecast_monthly(series.limit(1), horizon=2).count() == 3 and forecast_monthly(series.limit(0)).count() == 0
