"""Incremental upserts end equal to the full refresh, whatever the batches, restarts or replays."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from marketlens.plans.silver import clean_orders, silver_order_reviews, silver_orders
from marketlens.sources.raw import raw_path
from marketlens.streaming.silver_upserts import ORDERS_INCREMENTAL_UPSERT_DELETES_SQL, order_feed_upsert, orders_upsert, reviews_upsert
from tests.oracle import assert_same, duck


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _chunks(path, parts, seed, resend):
    """The raw rows in a random order, cut into ``parts`` files, plus one file re-sending early rows."""
    table = pq.read_table(path)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(order)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    out = [shuffled.slice(lo, hi - lo) for lo, hi in zip(bounds[:-1], bounds[1:])]
    out.append(shuffled.slice(0, resend))
    return out


def _drop(chunks, src, names):
    for i in names:
        pq.write_table(chunks[i], os.path.join(src, f"chunk_{i:03d}.parquet"))


@pytest.fixture()
def odd_orders(spark, odd):
    return silver_orders(spark, odd)


def test_orders_batches_and_restart(spark, odd, odd_orders, scratch_dir):
    chunks = _chunks(raw_path(odd, "raw_orders"), parts=4, seed=7, resend=300)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    up = orders_upsert(os.path.join(scratch_dir, "table"))

    _drop(chunks, src, [0, 1])
    up.run(spark, src, max_files_per_trigger=1)
    partial = up.table(spark)
    assert partial.count() > 0

    # A restart picks up only the files that arrived since.
    _drop(chunks, src, [2, 3, 4])
    up.run(spark, src, max_files_per_trigger=1)
    _same(up.table(spark), odd_orders)
    assert up.log(spark).select("batch_id").distinct().count() >= 4


def test_orders_other_batching_same_table(spark, odd, odd_orders, scratch_dir):
    chunks = _chunks(raw_path(odd, "raw_orders"), parts=6, seed=11, resend=500)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    _drop(chunks, src, range(len(chunks)))
    up = orders_upsert(os.path.join(scratch_dir, "table"))
    up.run(spark, src, max_files_per_trigger=3)
    _same(up.table(spark), odd_orders)


def test_replayed_batches_leave_table_unchanged(spark, odd, odd_orders, scratch_dir):
    path = raw_path(odd, "raw_orders")
    up = orders_upsert(os.path.join(scratch_dir, "table"))
    raw = spark.read.parquet(path)
    up.merge_batch(raw, 0)
    logged = up.log(spark).count()
    # The same batch id again: already committed, skipped.
    up.merge_batch(raw, 0)
    # The same rows re-sent as a later batch: none beats the stored winner.
    up.merge_batch(raw, 1)
    assert up.log(spark).count() == logged
    _same(up.table(spark), odd_orders)


def test_later_better_row_replaces_stored(spark, odd, scratch_dir):
    raw = spark.read.parquet(raw_path(odd, "raw_orders")).where("order_purchase_timestamp IS NOT NULL")
    shifted = raw.withColumn("order_purchase_timestamp", F.col("order_purchase_timestamp") + F.expr("INTERVAL 1 DAY"))
    up = orders_upsert(os.path.join(scratch_dir, "table"))
    # Batch 0 holds every row one day late; batch 1 the true rows, which come first and replace them.
    up.merge_batch(shifted, 0)
    up.merge_batch(raw, 1)
    assert up.log(spark).where("batch_id = 1").count() == up.table(spark).count()
    _same(up.table(spark), clean_orders(raw))


def test_reviews_batches(spark, odd, scratch_dir):
    chunks = _chunks(raw_path(odd, "raw_order_reviews"), parts=3, seed=3, resend=400)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    _drop(chunks, src, range(len(chunks)))
    up = reviews_upsert(os.path.join(scratch_dir, "table"))
    up.run(spark, src, max_files_per_trigger=2)
    _same(up.table(spark), silver_order_reviews(spark, odd))


@pytest.mark.parametrize("seed", [1, 2])
def test_order_feed_with_retractions_in_any_order(spark, odd, scratch_dir, seed):
    chunks = _chunks(raw_path(odd, "raw_order_feed"), parts=5, seed=seed, resend=400)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    up = order_feed_upsert(os.path.join(scratch_dir, "table"))
    _drop(chunks, src, [0, 1])
    up.run(spark, src, max_files_per_trigger=1)
    _drop(chunks, src, [2, 3, 4, 5])
    up.run(spark, src, max_files_per_trigger=2)
    assert_same(up.table(spark), duck(odd), ORDERS_INCREMENTAL_UPSERT_DELETES_SQL)


def test_next_row_takes_the_place_of_a_cancelled_one(spark, scratch_dir):
    # Made-up rows: row 1 of order a is taken back before it arrives, and all rows of order b are.
    up = order_feed_upsert(os.path.join(scratch_dir, "table"))
    row = lambda row_id, gone, order, status: (row_id, gone, order, "c", status, None, None, None, None, None)
    up.merge_batch(spark.createDataFrame([row(5, 1, "a", None), row(2, None, "a", "second")], up.schema), 0)
    up.merge_batch(spark.createDataFrame([row(1, None, "a", "first"), row(3, None, "b", "gone"), row(6, 3, "b", None), row(7, 3, "a", None)], up.schema), 1)
    assert [tuple(r) for r in up.table(spark).select("order_id", "order_status").collect()] == [("a", "second")]
