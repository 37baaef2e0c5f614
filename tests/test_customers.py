import pytest

from marketlens.analytics import customers as cu
from tests.oracle import assert_same, duck

CASES = [
    (cu.new_customers_sellers, cu.NEW_CUSTOMERS_SELLERS_SQL),
    (cu.state_headcounts, cu.STATE_HEADCOUNTS_SQL),
    (cu.customer_pareto, cu.CUSTOMER_PARETO_SQL),
    (cu.repeat_purchase_rate, cu.REPEAT_PURCHASE_RATE_SQL),
    (cu.cohort_retention, cu.COHORT_RETENTION_SQL),
    (cu.purchase_frequency, cu.PURCHASE_FREQUENCY_SQL),
    (cu.top_customers, cu.TOP_CUSTOMERS_SQL),
    (cu.rfm_segments, cu.RFM_SEGMENTS_SQL),
    (cu.aov_by_state, cu.AOV_BY_STATE_SQL),
    (cu.aov_monthly, cu.AOV_MONTHLY_SQL),
    (cu.new_vs_returning_revenue, cu.NEW_VS_RETURNING_REVENUE_SQL),
    (cu.customer_concentration, cu.CUSTOMER_CONCENTRATION_SQL),
    (cu.silent_churn, cu.SILENT_CHURN_SQL),
    (cu.frequency_value_quadrants, cu.FREQUENCY_VALUE_QUADRANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)
