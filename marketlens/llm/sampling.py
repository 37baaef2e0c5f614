"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLACES = 1 << 40


def about(rows: DataFrame, class_col: str, id_col: str, most: int, classes: int = 1_000, in_all: int | None = None) -> DataFrame:
    """About ``most`` rows of each class, or all if it has fewer: those with the smallest id hashes.

    Only the sizes of the classes are counted first. Each row then says by
    itself whether it is chosen, so nothing is sorted or shuffled. Of more
    than ``classes`` classes, the largest stay, and with ``in_all`` each gives
    an equal part of that many rows at most. Rows with a NULL id or class are
    left out.
    """
    known = rows.where(F.col(id_col).isNotNull() & F.col(class_col).isNotNull())
    sizes = known.groupBy(class_col).count().orderBy(F.desc("count"), class_col).limit(classes).collect()
    if not sizes:
        return known
    if in_all is not None:
        most = min(most, -(-in_all // len(sizes)))
    reach: Column = F.create_map(*[F.lit(v) for r in sizes for v in (r[class_col], min(_PLACES, -(-most * _PLACES // r["count"])))])
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(_PLACES)) < F.coalesce(F.try_element_at(reach, F.col(class_col)), F.lit(0)))
