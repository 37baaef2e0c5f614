"""Groups that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_unique

def cells(rows: DataFrame, key: str, row_id: str, limit: int) -> DataFrame:
    """Deal the rows of each ``key`` to cells in which every two of them meet.

    A key with up to ``limit`` rows is one cell. The rows of a larger key are
    cut into parts of about ``limit`` rows by the hash of ``row_id``, and each
    pair of parts is a cell of its own, so no task ever holds a whole hot key.
    Keys with one row have no pair and go. Added columns: ``cell`` (the key and
    the two parts, as one number array) and ``part`` (the row's own part).
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dealt = join_unique(rows, sizes, key, row_id).withColumn("_parts", F.ceil(F.col("_n") / limit))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(row_id), F.col("_parts")))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    cell: Column = F.array(F.col(key), F.least("part", "_other"), F.greatest("part", "_other"))
    return dealt.withColumn("cell", cell).drop("_n", "_parts", "_other")


def map_cells(dealt: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str, at_least: int = 20_000) -> DataFrame:
    """Run ``work`` over frames that hold whole cells, several small ones at a time.

    ``work`` gets the columns of ``dealt`` with ``cell`` replaced by a number
    that rises from cell to cell, and the cell's two parts as ``_c1`` and
    ``_c2``. A frame ends at the first cell border after
    ``at_least`` rows, so memory does not grow with the partition.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < at_least:
                continue
            frame = _numbered(pd.concat(held, ignore_index=True))
            ready = frame["cell"] < frame["cell"].iloc[-1]
            if ready.any():
                yield work(frame[ready].reset_index(drop=True))
            rest = frame[~ready]
            held, rows = [rest.drop(columns="cell")], len(rest)
        if rows:
            yield work(_numbered(pd.concat(held, ignore_index=True)))

    flat = dealt.select("*", *(F.col("cell")[i].alias(f"_c{i}") for i in range(3))).drop("cell")
    order = ["_c0", "_c1", "_c2"]
    return flat.repartition(*order).sortWithinPartitions(*order).mapInPandas(run, schema)


def _numbered(frame: pd.DataFrame) -> pd.DataFrame:
    borders = np.zeros(len(frame), dtype=bool)
    for c in ("_c0", "_c1", "_c2"):
        values = frame[c].to_numpy()
        borders[1:] |= values[1:] != values[:-1]
    return frame.assign(cell=np.cumsum(borders))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links ``a[i]``–``b[i]``: the smallest node that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
