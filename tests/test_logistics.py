import pytest

from marketlens.analytics import logistics as lo
from tests.oracle import assert_same, duck

CASES = [
    (lo.cancellation_trend, lo.CANCELLATION_TREND_SQL),
    (lo.lead_time_distribution, lo.LEAD_TIME_DISTRIBUTION_SQL),
    (lo.delivery_accuracy_monthly, lo.DELIVERY_ACCURACY_MONTHLY_SQL),
    (lo.delivery_by_state, lo.DELIVERY_BY_STATE_SQL),
    (lo.orders_by_weekday, lo.ORDERS_BY_WEEKDAY_SQL),
    (lo.order_seasonality, lo.ORDER_SEASONALITY_SQL),
    (lo.order_bottlenecks, lo.ORDER_BOTTLENECKS_SQL),
    (lo.delay_elasticity, lo.DELAY_ELASTICITY_SQL),
    (lo.distance_delay, lo.DISTANCE_DELAY_SQL),
    (lo.regional_promise_gap, lo.REGIONAL_PROMISE_GAP_SQL),
    (lo.weekday_delivery, lo.WEEKDAY_DELIVERY_SQL),
    (lo.estimate_padding_trend, lo.ESTIMATE_PADDING_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)
