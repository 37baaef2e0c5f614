import pytest
from pyspark.sql import functions as F

from marketlens.analytics import revenue as rv
from tests.oracle import assert_same, duck

CASES = [
    (rv.monthly_revenue_yoy, rv.MONTHLY_REVENUE_YOY_SQL),
    (rv.revenue_by_state, rv.REVENUE_BY_STATE_SQL),
    (rv.order_values, rv.ORDER_VALUES_SQL),
    (rv.outliers_iqr, rv.OUTLIERS_IQR_SQL),
    (rv.outliers_zscore, rv.OUTLIERS_ZSCORE_SQL),
    (rv.order_value_summary, rv.ORDER_VALUE_SUMMARY_SQL),
    (rv.outlier_summary, rv.OUTLIER_SUMMARY_SQL),
    (rv.orders_with_customers, rv.ORDERS_WITH_CUSTOMERS_SQL),
    (rv.items_enriched, rv.ITEMS_ENRICHED_SQL),
    (rv.delivered_orders, rv.DELIVERED_ORDERS_SQL),
    (rv.customer_types, rv.CUSTOMER_TYPES_SQL),
    (rv.repeat_revenue_monthly, rv.REPEAT_REVENUE_MONTHLY_SQL),
    (rv.repeat_revenue_share, rv.REPEAT_REVENUE_SHARE_SQL),
    (rv.payments_with_order_revenue, rv.PAYMENTS_WITH_ORDER_REVENUE_SQL),
    (rv.revenue_by_payment_type, rv.REVENUE_BY_PAYMENT_TYPE_SQL),
    (rv.revenue_by_installments, rv.REVENUE_BY_INSTALLMENTS_SQL),
    (rv.seller_pareto, rv.SELLER_PARETO_SQL),
    (rv.top_sellers, rv.TOP_SELLERS_SQL),
    (rv.sellers_within_80pct, rv.SELLERS_WITHIN_80PCT_SQL),
    (rv.freight_share_monthly, rv.FREIGHT_SHARE_MONTHLY_SQL),
    (rv.freight_share_average, rv.FREIGHT_SHARE_AVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_approx_quantiles_within_rank_error(spark, sf001):
    totals = sorted(r[0] for r in rv.order_values(spark, sf001).select("total_order_value").collect())
    n = len(totals)
    rows = rv.order_value_quantiles_approx(spark, sf001).collect()
    assert [r.quantile for r in rows] == [0.25, 0.5, 0.75]
    for r in rows:
        assert r.value in totals
        below = sum(1 for t in totals if t < r.value)
        at_or_below = sum(1 for t in totals if t <= r.value)
        assert below <= r.quantile * n + 0.01 * n
        assert at_or_below >= r.quantile * n - 0.01 * n
    q1, q3 = rows[0].value, rows[2].value
    assert rows[0].lower_fence == pytest.approx(q1 - 1.5 * (q3 - q1))
    assert rows[0].upper_fence == pytest.approx(q3 + 1.5 * (q3 - q1))


def test_report_sections(spark, sf0001):
    got = {r.section for r in rv.revenue_analysis_report(spark, sf0001).select("section").distinct().collect()}
    assert "monthly_revenue_yoy" in got and "top_sellers" in got and len(got) == 12
    assert rv.revenue_analysis_report(spark, sf0001).where(F.col("metric").isNull()).count() == 0
