"""Joins that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_unique(many: DataFrame, unique: DataFrame, key: str, spread: str, how: str = "inner", salts: int = 8) -> DataFrame:
    """Join ``many`` with ``unique``, which has each ``key`` once.

    Rows of ``many`` with one key are dealt to ``salts`` tasks by the hash of
    their ``spread`` column, and ``unique`` is repeated for each of them, so a
    key with a third of all rows is no single task. Adaptive execution can
    split the parts further.
    """
    left = many.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)))
    right = unique.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return left.join(right, [key, "_salt"], how).drop("_salt")
