import pytest

from marketlens.plans import audit, gold, silver
from tests.oracle import assert_same, duck

CASES = [
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_orders, silver.SILVER_ORDERS_SQL),
    (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_sellers, silver.SILVER_SELLERS_SQL),
    (silver.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    (silver.silver_order_payments, silver.SILVER_ORDER_PAYMENTS_SQL),
    (silver.silver_order_reviews, silver.SILVER_ORDER_REVIEWS_SQL),
    (silver.silver_geolocation, silver.SILVER_GEOLOCATION_SQL),
    (audit.gold_relationship_audit, audit.GOLD_RELATIONSHIP_AUDIT_SQL),
    (gold.dim_date, gold.DIM_DATE_SQL),
    (gold.fact_orders, gold.FACT_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)
