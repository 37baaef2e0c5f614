"""Analyses give the same rows over raw tables, saved silver and published gold."""

import datetime as dt
import inspect
import os

import pytest
from pyspark.sql import functions as F

from marketlens.analytics import customers, dashboard, delivery_risk, forecast, geography, logistics, overview, payments, products, revenue, reviews, sellers
from marketlens.analytics.common import with_order_facts
from marketlens.functions import short_key
from marketlens.operators import forecast_level
from marketlens.plans.gold import gold_from_saved_silver, gold_from_silver, marketplace
from marketlens.plans.warehouse import gold_publish, gold_schema, published_gold, silver_refresh, warehouse_path


def _rows(df):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())


@pytest.fixture(scope="module")
def saved(spark, sf001):
    silver_refresh(spark, sf001)
    return gold_from_saved_silver(spark, f"{warehouse_path(spark, sf001)}/silver")


@pytest.mark.parametrize("job", [overview.scorecard, revenue.revenue_by_state, customers.rfm_segments, logistics.distance_delay, overview.executive_overview_report])
def test_saved_silver_gives_the_rows_of_raw(spark, sf001, saved, job):
    assert _rows(job(spark, saved)) == _rows(job(spark, sf001))


def test_every_analysis_runs_over_published_views(spark, sf0001):
    gold_publish(spark, sf0001)
    gold = published_gold(spark, gold_schema(sf0001))
    modules = (customers, delivery_risk, forecast, geography, logistics, overview, payments, products, revenue, reviews, sellers)
    jobs = {f for m in modules for f in vars(m).values() if inspect.isfunction(f) and f.__module__ == m.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "tables"]}
    assert len(jobs) > 90
    for job in sorted(jobs, key=lambda f: f.__name__):
        assert job(spark, gold).columns, job.__name__
    assert _rows(geography.freight_by_distance(spark, gold)) == _rows(geography.freight_by_distance(spark, sf0001))


def test_dashboard_reads_the_saved_tables(spark, odd, scratch_dir):
    base = os.path.join(scratch_dir, "raw")
    for raw in dashboard.RAW_TABLES:
        spark.read.parquet(os.path.join(odd, f"{raw}.parquet")).write.parquet(os.path.join(base, f"{raw}.parquet"))
    found = dashboard.dashboard_from_saved_gold(spark, base)
    first = _rows(found)
    assert first == _rows(dashboard.dashboard(spark, marketplace(spark, odd)))
    assert found.groupBy("analysis", "row_key", "metric").count().where("count > 1").isEmpty()
    # Rows that arrive later count from the next refresh on.
    late = spark.read.parquet(os.path.join(odd, "raw_orders.parquet")).withColumn("order_id", F.concat(F.lit("new"), "order_id"))
    late.write.mode("append").parquet(os.path.join(base, "raw_orders.parquet"))
    assert _rows(dashboard.dashboard_from_saved_gold(spark, base)) == first
    dashboard.refresh_dashboard_tables(spark, base)
    assert _rows(dashboard.dashboard_from_saved_gold(spark, base)) != first


ORDER_ANALYSES = (
    overview.scorecard, overview.monthly_growth, revenue.monthly_revenue_yoy, revenue.revenue_by_state, products.revenue_by_category,
    customers.new_customers_sellers, customers.repeat_purchase_rate, customers.customer_concentration, sellers.seller_concentration,
)


@pytest.fixture(scope="module")
def odd_orders(spark):
    """Made-up tables: orders without customer, person, date, status or items, and items that come twice or have no order."""
    day = dt.datetime(2018, 3, 5)
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    orders = [("a", "c1", "delivered", day, day, day), ("b", "c2", "shipped", day, None, day), ("c", "c3", "delivered", None, day, None),
              ("d", None, "delivered", day, day, day), ("e", "gone", None, day, None, None), ("f", "c1", "canceled", day, None, day),
              ("g", "c4", "invoiced", day + dt.timedelta(40), None, None)]
    items = [("a", 1, "p1", "s1", 5.0, 1.0), ("a", 1, "p1", "s1", 5.0, 1.0), ("b", 1, "p2", "s2", None, 2.0), ("c", 1, None, "s1", 7.0, None),
             ("d", 1, "p1", None, 9.0, 1.0), ("e", 1, "p1", "s3", 4.0, 1.0), ("lost", 1, "p1", "s4", 100.0, 1.0)]
    dates = "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    money = table(items, "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")
    return gold_from_silver({
        "orders": table(orders, f"order_id string, customer_id string, order_status string, {dates}"),
        "order_items": money.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("price", "freight_value")}).withColumn("shipping_limit_date", F.lit(None).cast("timestamp_ntz")),
        "customers": table([("c1", "x", 1, "town", "SP"), ("c2", "x", 1, "town", "RJ"), ("c3", None, 1, "town", "SP"), ("c4", "y", 1, "", "NA")],
                           "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string"),
        "products": table([("p1", "toys", 1, 1, 1, 1), ("p2", "Unknown", 1, 1, 1, 1)],
                          "product_id string, product_category_name string, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int"),
        "order_payments": table([("a", 1, "card", 1, 12)], "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value int"),
        "order_reviews": table([("r", "a", 5, day, day)], "review_id string, order_id string, review_score int, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"),
    })


@pytest.mark.parametrize("job", ORDER_ANALYSES)
def test_order_facts_computed_once_give_the_same_rows(spark, odd_orders, job):
    assert _rows(job(spark, with_order_facts(odd_orders))) == _rows(job(spark, odd_orders))


def test_odd_orders_count_where_they_should(spark, odd_orders):
    card = overview.scorecard(spark, odd_orders).first()
    assert (card.revenue, card.revenue_orders, card.orders, card.persons) == (12 + 2 + 7 + 10, 4, 7, 2)
    assert {tuple(r) for r in revenue.revenue_by_state(spark, odd_orders).collect()} == {("SP", 19.0, 3, 1), ("RJ", 2.0, 1, 1), ("NA", 0.0, 1, 1)}
    assert {tuple(r) for r in customers.repeat_purchase_rate(spark, odd_orders).collect()} == {("2018-03", 1, 1, 100.0), ("2018-04", 1, 0, 0.0), ("all", 2, 1, 50.0)}
    nobody = odd_orders.replaced({"fact_orders": odd_orders.fact_orders.where("false")})
    assert [tuple(r) for r in customers.repeat_purchase_rate(spark, nobody).collect()] == [("all", 0, 0, None)]


def test_wide_orders_meet_their_customer_before_they_multiply(spark, odd_orders):
    wide = overview.order_wide(spark, odd_orders)
    found = sorted((r.order_id, r.order_item_id is not None, r.customer_state or "") for r in wide.collect())
    assert found == [("a", True, "SP"), ("a", True, "SP"), ("b", True, "RJ"), ("c", True, "SP"), ("d", True, ""), ("e", True, ""), ("f", False, "SP"), ("g", False, "NA")]
    joins = [line for line in wide._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 4 and ["customer_id" in line for line in joins] == [False, False, False, True]


def test_analyses_read_order_facts_instead_of_the_views(spark, sf0001):
    gold = with_order_facts(marketplace(spark, sf0001))
    for job in (overview.monthly_growth, revenue.monthly_revenue_yoy, revenue.revenue_by_state, customers.repeat_purchase_rate):
        assert not job(spark, gold).inputFiles(), job.__name__


def test_forecast_level_of_small_series(spark):
    month = lambda n: dt.date(2020 + n // 12, n % 12 + 1, 1)
    rows = [("even", month(n), 50.0) for n in range(10)] + [("short", month(8), 30.0), ("late", month(12), 9.0)]
    rows += [("gap", month(0), 60.0), ("gap", month(9), 30.0)]
    series = spark.createDataFrame(rows, "s string, m date, revenue double")
    found = {(r.s, r.m): r for r in forecast_level(series, "s", F.lit(month(9))).collect()}
    assert {s for s, _ in found} == {"even", "short", "gap"}
    for n in (10, 11, 12):
        even, short, gap = (found[s, month(n)] for s in ("even", "short", "gap"))
        assert (even.actual, even.forecast, even.lower, even.upper) == (None, 50, 50, 50)
        assert (short.forecast, short.lower, short.upper) == (15, None, None)
        assert gap.forecast == 10 and 0 <= gap.lower <= 10 <= gap.upper
    assert found["gap", month(4)].actual == 0 and found["gap", month(4)].forecast is None


def test_state_forecast_history_sums_to_all_revenue(spark, sf001):
    found = forecast.revenue_forecast_by_state(spark, sf001, last_month="2018-05", horizon=2)
    assert found.where("forecast is not null").agg(F.max("month")).first()[0] == "2018-07"
    assert found.where("(revenue is null) = (forecast is null)").isEmpty()
    assert found.where("forecast < 0 or lower > forecast or upper < forecast").isEmpty()


def test_late_risk_uses_only_what_was_known(spark, sf001):
    gold = marketplace(spark, sf001)
    cutoff = "2018-05-01"
    risk = delivery_risk.late_delivery_risk(spark, gold, cutoff)
    after = F.col("order_date") >= cutoff
    moved = gold.fact_orders.withColumn("order_delivered_customer_date", F.when(~after, F.col("order_delivered_customer_date"))).withColumn("order_status", F.when(~after, F.col("order_status")))
    blind = delivery_risk.late_delivery_risk(spark, gold.replaced({"fact_orders": moved}), cutoff)
    assert _rows(risk.select("order_id", "late_risk")) == _rows(blind.select("order_id", "late_risk"))
    mean = {r.late: r[1] for r in risk.groupBy("late").agg(F.avg("late_risk")).collect()}
    assert mean[True] > mean[False] > 0
    assert delivery_risk.late_delivery_risk(spark, gold, "2000-01-01").where("late_risk is not null").isEmpty()


def test_short_keys_are_equal_for_equal_ids_only(spark):
    digits = "0123456789abcdef" * 2
    ids = [digits, digits.upper(), digits[1:], digits + "\n", digits + "00", "", "0", "\0" * 15, "é", "xy" * 16]
    rows = spark.createDataFrame([(i,) for i in [*ids, *ids, None]], "id string").select("id", short_key("id").alias("key")).collect()
    assert {r.id: r.key is None for r in rows} == {None: True, **dict.fromkeys(ids, False)}
    assert len({bytes(r.key) for r in rows if r.id is not None}) == len(ids)
    assert {len(r.key) for r in rows if r.id == digits} == {16}


def test_dashboard_moves_ids_as_short_keys(spark, sf0001):
    short = dashboard.with_short_ids(marketplace(spark, sf0001))
    for view in dashboard.VIEWS:
        kinds = dict(getattr(short, view).dtypes)
        assert {kinds[c] for c in dashboard.INNER_IDS if c in kinds} == {"binary"}
    assert dict(short.fact_order_items.dtypes)["seller_id"] == "string"
