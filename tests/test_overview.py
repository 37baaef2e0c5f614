import pytest

from marketlens.analytics import overview as ov
from tests.oracle import assert_same, duck

CASES = [
    (ov.order_wide, ov.ORDER_WIDE_SQL),
    (ov.scorecard_joined_rows, ov.SCORECARD_JOINED_ROWS_SQL),
    (ov.monthly_growth, ov.MONTHLY_GROWTH_SQL),
    (ov.status_mix, ov.STATUS_MIX_SQL),
    (ov.status_summary, ov.STATUS_SUMMARY_SQL),
    (ov.revenue_at_risk, ov.REVENUE_AT_RISK_SQL),
    (ov.review_distribution, ov.REVIEW_DISTRIBUTION_SQL),
    (ov.review_kpis, ov.REVIEW_KPIS_SQL),
    (ov.satisfaction_segments, ov.SATISFACTION_SEGMENTS_SQL),
    (ov.scorecard, ov.SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_report_has_every_section(spark, sf0001):
    sections = {r.section for r in ov.executive_overview_report(spark, sf0001).select("section").distinct().collect()}
    assert sections == {
        "scorecard",
        "scorecard_joined_rows",
        "monthly_growth",
        "status_mix",
        "status_summary",
        "revenue_at_risk",
        "review_distribution",
        "review_kpis",
        "satisfaction_segments",
    }
