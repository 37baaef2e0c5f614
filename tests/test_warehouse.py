import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import gold
from marketlens.plans import silver as sv
from marketlens.plans import warehouse as wh
from marketlens.plans.silver import silver_category_translation
from marketlens.plans.versions import current_version, superseded_versions, version_counts, write_version
from marketlens.schemas import LAYER_NAMES, RAW_SCHEMAS
from marketlens.sources.raw import SchemaMismatch, read_raw
from tests.oracle import assert_same, duck

CASES = [
    (wh.bronze_load, wh.BRONZE_LOAD_SQL),
    (wh.silver_refresh, wh.SILVER_REFRESH_SQL),
    (wh.gold_publish, wh.GOLD_PUBLISH_SQL),
    (wh.warehouse_refresh, wh.WAREHOUSE_REFRESH_SQL),
    (wh.primary_key_check, wh.PRIMARY_KEY_CHECK_SQL),
    (wh.table_profile, wh.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES[:1] + CASES[-1:], ids=["bronze_load", "table_profile"])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("job", [c[0] for c in CASES[1:-1]], ids=[c[0].__name__ for c in CASES[1:-1]])
def test_silver_key_violation_fails_the_job(spark, odd, job):
    # The odd tables give one category name two English names, a silver key violation.
    with pytest.raises(Exception, match="product_category_name"):
        job(spark, odd).collect()


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_bronze_rows_land_unchanged(spark, odd, scratch_dir):
    bronze = os.path.join(scratch_dir, "bronze")
    wh.land_bronze(spark, odd, bronze).collect()
    for raw, name in LAYER_NAMES.items():
        landed = wh.read_layer(spark, bronze)[name]
        assert landed.schema.simpleString() == RAW_SCHEMAS[raw].simpleString()
        assert _same_rows(landed, read_raw(spark, odd, raw)), raw


def test_schema_mismatch_fails_before_any_write(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, "raw")
    for raw in RAW_SCHEMAS:
        df = read_raw(spark, sf0001, raw)
        if raw == "raw_sellers":
            df = df.withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("string"))
        df.write.parquet(os.path.join(base, f"{raw}.parquet"))
    bronze = os.path.join(scratch_dir, "bronze")
    with pytest.raises(SchemaMismatch):
        wh.land_bronze(spark, base, bronze)
    assert not os.path.exists(bronze)


def test_silver_tables_written_as_cleaned(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "silver")
    bronze = {LAYER_NAMES[raw]: read_raw(spark, sf0001, raw) for raw in RAW_SCHEMAS}
    wh.refresh_silver(spark, bronze, out).collect()
    con = duck(sf0001)
    for raw, name in LAYER_NAMES.items():
        silver_name = "silver_" + raw.removeprefix("raw_")
        assert_same(wh.read_layer(spark, out)[name], con, sv.silver_sql(silver_name))


def test_key_violation_writes_no_silver(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "silver")
    bronze = {LAYER_NAMES[raw]: read_raw(spark, sf0001, raw) for raw in RAW_SCHEMAS}
    # Made-up translation rows: one category with two different English names.
    bronze["product_category_translation"] = spark.createDataFrame(
        [("moveis", "furniture"), ("moveis", "home furniture"), ("brinquedos", "toys")],
        "product_category_name string, product_category_name_english string",
    )
    with pytest.raises(Exception, match="product_category_name"):
        wh.refresh_silver(spark, bronze, out)
    assert not os.path.exists(out)


def test_assert_keys_reports_each_violation(spark):
    stats = spark.createDataFrame(
        [("orders", "silver", "order_id", 10, 0, 0), ("sellers", "silver", "seller_id", 5, 1, 2)],
        "table_name string, layer string, key_column string, row_count long, null_keys long, duplicate_keys long",
    )
    with pytest.raises(wh.KeyViolation, match="sellers.seller_id: 1 NULL, 2 repeated"):
        wh.assert_keys(stats)


def test_rerun_gives_identical_silver(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "silver")
    bronze = {LAYER_NAMES[raw]: read_raw(spark, sf0001, raw) for raw in RAW_SCHEMAS}
    first = sorted(wh.refresh_silver(spark, bronze, out).collect())
    before = wh.read_layer(spark, out)
    assert sorted(wh.refresh_silver(spark, bronze, out).collect()) == first
    for n, df in before.items():
        assert _same_rows(wh.read_layer(spark, out)[n], df), n


def test_gold_views_are_named_views_over_silver(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "silver")
    bronze = {LAYER_NAMES[raw]: read_raw(spark, sf0001, raw) for raw in RAW_SCHEMAS}
    wh.refresh_silver(spark, bronze, out).collect()
    wh.publish_gold(spark, out, "gold_test", os.path.join(scratch_dir, "gold.db")).collect()
    views = {t.name: t.tableType for t in spark.catalog.listTables("gold_test")}
    assert views == {v: "VIEW" for v in gold.GOLD_VIEWS}
    con = duck(sf0001)
    assert_same(spark.table("gold_test.fact_orders"), con, gold.FACT_ORDERS_SQL)
    assert_same(spark.table("gold_test.dim_date"), con, gold.DIM_DATE_SQL)


@pytest.mark.parametrize("job", [silver_category_translation, wh.primary_key_check], ids=lambda j: j.__name__)
def test_key_violation_fails_whatever_is_asked(spark, odd, job):
    df = job(spark, odd)
    with pytest.raises(Exception, match="product_category_name|primary key violation"):
        df.count()
    with pytest.raises(Exception, match="product_category_name|primary key violation"):
        df.select(df.columns[-1]).collect()


def test_folder_of_a_remote_path_does_not_depend_on_the_working_directory(spark, monkeypatch, scratch_dir):
    before = wh.warehouse_path(spark, "s3a://bucket/raw")
    monkeypatch.chdir(scratch_dir)
    assert wh.warehouse_path(spark, "s3a://bucket/raw/") == before


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_results_outlive_later_refreshes(spark, sf0001):
    jobs = [wh.bronze_load, wh.silver_refresh, wh.gold_publish, wh.warehouse_refresh]
    first = [job(spark, sf0001) for job in jobs]
    tables = wh.read_layer(spark, f"{wh.warehouse_path(spark, sf0001)}/silver")
    again = [_rows(job(spark, sf0001)) for job in jobs]
    assert [_rows(df) for df in first] == again
    assert _rows(wh.row_counts(tables)) == again[1]


def test_stopped_run_leaves_the_earlier_tables(spark, scratch_dir):
    layer = os.path.join(scratch_dir, "layer")
    first = write_version(spark, layer, {"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(spark, layer, {"a": spark.range(9), "b": broken})
    assert current_version(spark, layer) == first
    assert {n: df.count() for n, df in wh.read_layer(spark, layer, ("a", "b")).items()} == {"a": 3, "b": 4}
    assert superseded_versions(spark, layer) == []
    last = write_version(spark, layer, {"a": spark.range(5)})
    assert current_version(spark, layer) == last and len(superseded_versions(spark, layer)) == 2
    assert _rows(version_counts(spark, first)) == [("a", 3), ("b", 4)]


def test_two_inputs_are_published_side_by_side(spark, sf0001, scratch_dir):
    other = os.path.join(scratch_dir, "raw")
    for raw in RAW_SCHEMAS:
        df = read_raw(spark, sf0001, raw)
        (df.limit(50) if raw == "raw_orders" else df).write.parquet(os.path.join(other, f"{raw}.parquet"))
    counts = {base: dict(_rows(wh.gold_publish(spark, base))) for base in (sf0001, other)}
    for base, views in counts.items():
        found = wh.published_gold(spark, wh.gold_schema(base))
        assert {v: df.count() for v, df in found.views().items()} == views
    assert counts[other]["fact_orders"] < counts[sf0001]["fact_orders"]


def test_views_of_two_versions_are_refused(spark, sf0001):
    wh.gold_publish(spark, sf0001)
    root, schema = wh.warehouse_path(spark, sf0001), wh.gold_schema(sf0001)
    wh.silver_refresh(spark, sf0001)
    wh.publish_gold(spark, f"{root}/silver", schema, views=("dim_date",))
    with pytest.raises(wh.NotPublished, match="several versions"):
        wh.published_gold(spark, schema)
    with pytest.raises(wh.NotPublished, match="lacks"):
        wh.published_gold(spark, "never_published")
