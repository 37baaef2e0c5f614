"""Attach a one-row result (totals, fences, fitted coefficients) to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` added to each row.

    ``one_row`` is a global aggregate: it has exactly one row. Spark evaluates
    it once as a scalar subquery, before the stages that read ``df``, and
    inlines its values, so no join or exchange is planned for it.
    """
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_row")).scalar()
    return df.withColumn("_row", packed).select(*[F.col(f"`{c}`") for c in df.columns], "_row.*")
