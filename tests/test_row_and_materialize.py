"""One-row attach and materialization keep rows and values, and change only the plan."""

import os

from pyspark.sql import functions as F

from marketlens.operators import materialize, with_row
from marketlens.plans.silver import silver_orders
from marketlens.sources.raw import raw_path
from marketlens.streaming.silver_upserts import orders_upsert


def test_with_row_attaches_one_row_to_every_row(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0)], "id int, x double")
    stats = df.agg(F.sum("x").alias("total"), F.count("x").alias("n"))
    out = with_row(df, stats).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, 2.0, 7.0, 2), (2, None, 7.0, 2), (3, 5.0, 7.0, 2)]
    plan = with_row(df, stats)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_with_row_on_empty_frame(spark):
    empty = spark.createDataFrame([], "id int, x double")
    stats = empty.agg(F.sum("x").alias("total"))
    assert with_row(empty, stats).count() == 0
    assert with_row(spark.createDataFrame([(1,)], "id int"), stats).collect()[0].total is None


def test_materialize_keeps_rows_and_cuts_lineage(spark, odd):
    orders = silver_orders(spark, odd)
    kept = materialize(orders)
    assert kept.count() == orders.count()
    assert kept.exceptAll(orders).count() == 0
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" not in plan


def test_compact_writes_the_current_table(spark, odd, scratch_dir):
    up = orders_upsert(os.path.join(scratch_dir, "table"))
    up.merge_batch(spark.read.parquet(raw_path(odd, "raw_orders")), 0)
    snap = up.compact(spark, os.path.join(scratch_dir, "snapshot"))
    want = silver_orders(spark, odd)
    assert snap.count() == want.count()
    assert snap.exceptAll(want).count() == 0
