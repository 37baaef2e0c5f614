import pytest

from marketlens.analytics import geography as ge
from marketlens.analytics import payments as pa
from marketlens.analytics import reviews as re_
from tests.oracle import assert_same, duck

CASES = [
    (pa.payment_method_mix, pa.PAYMENT_METHOD_MIX_SQL),
    (pa.installment_distribution, pa.INSTALLMENT_DISTRIBUTION_SQL),
    (pa.payment_reconciliation, pa.PAYMENT_RECONCILIATION_SQL),
    (pa.installment_behavior, pa.INSTALLMENT_BEHAVIOR_SQL),
    (pa.payment_type_monthly, pa.PAYMENT_TYPE_MONTHLY_SQL),
    (pa.payment_drift, pa.PAYMENT_DRIFT_SQL),
    (re_.review_trend, re_.REVIEW_TREND_SQL),
    (re_.review_by_state, re_.REVIEW_BY_STATE_SQL),
    (re_.review_by_delay, re_.REVIEW_BY_DELAY_SQL),
    (re_.review_by_payment_type, re_.REVIEW_BY_PAYMENT_TYPE_SQL),
    (re_.review_response_time, re_.REVIEW_RESPONSE_TIME_SQL),
    (re_.freight_ratio_review, re_.FREIGHT_RATIO_REVIEW_SQL),
    (re_.review_timing_split, re_.REVIEW_TIMING_SPLIT_SQL),
    (re_.order_size_review, re_.ORDER_SIZE_REVIEW_SQL),
    (ge.freight_by_distance, ge.FREIGHT_BY_DISTANCE_SQL),
    (ge.freight_by_state, ge.FREIGHT_BY_STATE_SQL),
    (ge.freight_cost_trend, ge.FREIGHT_COST_TREND_SQL),
    (ge.seller_supply_by_state, ge.SELLER_SUPPLY_BY_STATE_SQL),
    (ge.supply_demand_gap, ge.SUPPLY_DEMAND_GAP_SQL),
    (ge.state_concentration, ge.STATE_CONCENTRATION_SQL),
    (ge.state_corridors, ge.STATE_CORRIDORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)


def test_ratio_on_a_border_belongs_to_the_upper_band(spark, scratch_dir):
    """Made-up orders whose freight is exactly 0.1, 0.25 and 0.5 of the price."""
    from datetime import datetime
    from decimal import Decimal

    from marketlens.schemas import RAW_SCHEMAS

    day = datetime(2018, 1, 1)
    money = [("296.30", "29.63"), ("4.20", "1.05"), ("0.70", "0.35"), ("10.00", "0.99")]
    rows = {
        "raw_orders": [{"order_id": str(i), "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": day,
                        "order_delivered_customer_date": day, "order_estimated_delivery_date": day} for i in range(4)],
        "raw_order_items": [{"order_id": str(i), "order_item_id": 1, "price": Decimal(p), "freight_value": Decimal(f)} for i, (p, f) in enumerate(money)],
        "raw_order_reviews": [{"review_id": str(i), "order_id": str(i), "review_score": i + 1, "review_creation_date": day} for i in range(4)],
    }
    for raw, schema in RAW_SCHEMAS.items():
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows.get(raw, [])]
        spark.createDataFrame(full, schema).write.parquet(f"{scratch_dir}/{raw}.parquet")
    got = {r.ratio_band: r.orders for r in re_.freight_ratio_review(spark, scratch_dir).collect()}
    assert got == {"<0.1": 1, "0.1-0.25": 1, "0.25-0.5": 1, ">=0.5": 1}
