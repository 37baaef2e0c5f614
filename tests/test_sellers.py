import pytest

from marketlens.analytics import sellers as se
from tests.oracle import assert_same, duck

CASES = [
    (se.seller_volume_revenue, se.SELLER_VOLUME_REVENUE_SQL),
    (se.review_by_seller, se.REVIEW_BY_SELLER_SQL),
    (se.seller_delivery, se.SELLER_DELIVERY_SQL),
    (se.seller_delivery_monthly, se.SELLER_DELIVERY_MONTHLY_SQL),
    (se.bottom_sellers, se.BOTTOM_SELLERS_SQL),
    (se.shipping_lag, se.SHIPPING_LAG_SQL),
    (se.seller_concentration, se.SELLER_CONCENTRATION_SQL),
    (se.seller_size_review, se.SELLER_SIZE_REVIEW_SQL),
    (se.multi_seller_friction, se.MULTI_SELLER_FRICTION_SQL),
    (se.seller_onboarding, se.SELLER_ONBOARDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)
