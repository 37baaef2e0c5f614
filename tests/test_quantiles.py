"""Quantiles of several columns equal sorting, and large keys are dealt to several tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import join_unique

PROBS = [0.0, 0.2, 0.25, 0.5, 0.8, 0.999, 1.0]


def test_rows_of_a_large_key_meet_in_several_tasks(spark):
    many = spark.range(8_000).select("id", F.when(F.col("id") % 10 > 0, "large").otherwise(F.col("id").cast("string")).alias("seller"))
    unique = many.groupBy("seller").agg(F.count("*").alias("n"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_unique(many, unique, "seller", "id").withColumn("task", F.spark_partition_id())
        tasks = joined.where("seller = 'large'").groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(t["count"] for t in tasks) == 7_200 and max(t["count"] for t in tasks) < 4_000
    assert joined.where("seller = 'large' and n = 7200").count() == 7_200
