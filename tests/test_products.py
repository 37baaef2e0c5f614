import pytest

from marketlens.analytics import products as pr
from tests.oracle import assert_same, duck

CASES = [
    (pr.revenue_by_category, pr.REVENUE_BY_CATEGORY_SQL),
    (pr.category_pareto, pr.CATEGORY_PARETO_SQL),
    (pr.review_by_category, pr.REVIEW_BY_CATEGORY_SQL),
    (pr.underperforming_categories, pr.UNDERPERFORMING_CATEGORIES_SQL),
    (pr.category_freight_burden, pr.CATEGORY_FREIGHT_BURDEN_SQL),
    (pr.freight_size_correlation, pr.FREIGHT_SIZE_CORRELATION_SQL),
    (pr.oversized_products, pr.OVERSIZED_PRODUCTS_SQL),
    (pr.category_margin_proxy, pr.CATEGORY_MARGIN_PROXY_SQL),
    (pr.product_long_tail, pr.PRODUCT_LONG_TAIL_SQL),
    (pr.product_size_review, pr.PRODUCT_SIZE_REVIEW_SQL),
    (pr.category_cyclicality, pr.CATEGORY_CYCLICALITY_SQL),
    (pr.price_point_clustering, pr.PRICE_POINT_CLUSTERING_SQL),
    (pr.category_cross_sell, pr.CATEGORY_CROSS_SELL_SQL),
    (pr.category_installments, pr.CATEGORY_INSTALLMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)
