"""Keep one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL ``key`` and keep, per key, the first row ordered by ``order``.

    Each ordering column sorts ascending with NULLs last. Passing every other
    column of the table makes the choice deterministic. ``row_number() = 1``
    lets Spark insert a ``WindowGroupLimit`` on both sides of the shuffle, so
    a key repeated on many rows sends at most one row per map task across the
    network.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
