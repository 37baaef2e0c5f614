"""Global rank and running total without a single-task window.

A window with no ``partitionBy`` sorts and scans every row in one task. For
per-seller, per-product or per-person tables that grow with the data this is
the bottleneck, so the ranking runs in two passes instead:

1. The rows are range-partitioned by the whole sort order, value and tie-break
   together, so neither equal values nor NULLs gather in one range.
2. Each range is ranked and summed by a window of its own; the counts and sums
   of the ranges before it (one row per range) are added through a broadcast
   join.

The result equals a global ``row_number`` and running ``sum``. The number of
ranges follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.materialize import materialize


def ranked_running_total(
    df: DataFrame,
    value: str,
    tiebreak: str | None = None,
    *,
    descending: bool = True,
    weight: str | None = None,
    rank_col: str = "rank",
    running_col: str = "running",
    materialized: bool = False,
) -> DataFrame:
    """Add ``rank_col`` (1, 2, ...) and ``running_col`` (sum of ``weight`` over ranks 1..rank).

    Rows are ordered by ``value`` (descending by default), then by ``tiebreak``
    ascending, each with NULLs last, and rows that are still equal by a hash of
    all their columns. ``weight`` defaults to ``value``; decimals stay exact.
    The input is read twice (bounds of the ranges, then rows), so it is
    materialized first unless the caller says it already is.
    """
    if not materialized:
        df = materialize(df)
    weight = F.coalesce(F.col(weight or value), F.lit(0))
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()]
    if tiebreak is not None:
        order.append(F.col(tiebreak).asc_nulls_last())
    order.append(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).asc())
    # Written once, so that both reads below see the same ranges.
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w")).select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_sum_before"),
    )
    local = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumn("_place", F.row_number().over(local)).withColumn("_sum", F.sum(weight).over(local))
    return placed.join(F.broadcast(offsets), "_range").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_rows_before") + F.col("_place")).cast("bigint").alias(rank_col),
        (F.col("_sum_before") + F.col("_sum")).alias(running_col),
    )
