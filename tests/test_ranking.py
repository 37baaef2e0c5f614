"""Ranks and running totals equal those of one global window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import ranked_running_total


def _rows(spark, heavy):
    """Values with ties (made up), NULLs, NULL tie-breaks and ids that share a prefix."""
    n = F.col("id")
    value = F.when(n < heavy, F.lit(7)).when(n % 50 == 0, None).otherwise(n % 90).cast("decimal(18,2)")
    return spark.range(5_000).select(value.alias("v"), F.when(n % 997 != 0, F.format_string("ORD-%05d", (n * 7919) % 5_003)).alias("k"))


@pytest.mark.parametrize("heavy", [3, 2_000])
@pytest.mark.parametrize("descending", [True, False])
def test_equals_global_window(spark, heavy, descending):
    rows = _rows(spark, heavy)
    value = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    whole = Window.orderBy(value, F.col("k").asc_nulls_last(), F.xxhash64("v", "k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows.withColumn("rank", F.row_number().over(whole).cast("bigint")).withColumn("running", F.sum(F.coalesce("v", F.lit(0))).over(whole))
    got = ranked_running_total(rows, "v", "k", descending=descending)
    as_text = lambda df: sorted((r.rank, str(r.v), str(r.k), float(r.running)) for r in df.collect())
    assert as_text(got) == as_text(want)


def test_nulls_and_heavy_values_are_spread(spark):
    rows = spark.range(8_000).select(F.lit(None).cast("double").alias("v"), F.col("id").cast("string").alias("k"))
    ranked = ranked_running_total(rows, "v", "k")
    assert ranked.agg(F.countDistinct("rank"), F.max("rank")).first()[:] == (8_000, 8_000)
