"""Hard negatives: for an anchor and a row of its label, the rows of other labels that score nearly as high."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import finite, on_grid
from marketlens.operators.materialize import materialize

#: Anchors that are sent to the executors at a time; more anchors take more passes over the rows.
ANCHORS = 16_384
#: Anchors whose subset sums are held at a time in a task.
TABLE_ANCHORS = 128
#: Rows that one task compares with all anchors of a pass.
TASK_ROWS = 100_000
#: Rows that are scored at a time.
PIECE_ROWS = 4_096
#: A negative must have at least this percentage of the positive's score.
LEAST_PERCENT = 80

_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def subset_sums(anchors: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """For every eight dimensions, every byte and every anchor: the sum of the anchor's components at the byte's bits."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype(dtype)
    table = np.zeros((padded.shape[1] // 8, 256, len(anchors)), dtype=dtype)
    for group in range(len(table)):
        for bit in range(8):
            table[group, 1 << bit : 2 << bit] = table[group, : 1 << bit] + padded[:, group * 8 + bit]
    return table


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The bits of integer rows by place, the sign's last, each plane packed into one byte for every eight dimensions."""
    places = int(max(rows.max(initial=0), -rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> place & 1).astype(np.uint8), axis=1, bitorder="little") for place in range(places)])


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of rows (``bit_planes``) and anchors (``subset_sums``), by looking up, shifting and adding."""
    total = np.zeros((planes.shape[1], table.shape[2]), dtype=table.dtype)
    for place in reversed(range(len(planes))):
        part = table[0].take(planes[place, :, 0], axis=0)
        for group in range(1, len(table)):
            part += table[group].take(planes[place, :, group], axis=0)
        # The sign's place counts negative; each further one doubles what came before.
        total = -part if place == len(planes) - 1 else (total << 1) + part
    return total


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best entries of each group: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, group))
    place = np.arange(len(order))
    starts = np.r_[True, np.diff(group[order]) != 0]
    return order[place - np.maximum.accumulate(np.where(starts, place, 0)) < count]


@dataclass
class Anchors:
    """Some anchors, and the scores and ids of the positives of each once they are known."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    has: np.ndarray | None = None
    positive_ids: np.ndarray | None = None
    positive_scores: np.ndarray | None = None

    def compared(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows against anchors of the same label, or of other ones: numbers of anchors, numbers of rows, scores."""
        wide = float(np.abs(self.x).max(initial=0)) * float(np.abs(x).max(initial=0)) * x.shape[1] * 4
        if wide >= 2**63:
            raise OverflowError("components are too large for exact scores")
        dtype = np.int32 if wide < 2**31 else np.int64
        for label in np.unique(labels) if same else [None]:
            mine = np.flatnonzero(labels == label) if same else np.arange(len(labels))
            theirs = np.flatnonzero(self.labels == label) if same else np.arange(len(self.labels))
            planes = [(mine[i : i + PIECE_ROWS], bit_planes(x[mine[i : i + PIECE_ROWS]])) for i in range(0, len(mine), PIECE_ROWS)]
            for start in range(0, len(theirs), TABLE_ANCHORS):
                some = theirs[start : start + TABLE_ANCHORS]
                table = subset_sums(self.x[some], dtype)
                for rows, packed in planes:
                    yield some, rows, scores(table, packed)

    def positives(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, count: int) -> pd.DataFrame:
        """The best ``count`` of these rows for each anchor among those of its label."""
        best = []
        for some, rows, score in self.compared(ids, labels, x, same=True):
            other = ids[rows][:, None] != self.ids[some]
            score = np.where(other, score.astype(np.int64), np.iinfo(np.int64).min)
            least = np.partition(score, len(rows) - count, axis=0)[len(rows) - count] if len(rows) > count else score.min(axis=0)
            row, at = np.nonzero((score >= least) & other)
            anchor, row, score = some[at], rows[row], score[row, at]
            keep = _first(anchor, score, ids[row], count)
            best.append(pd.DataFrame({"anchor": anchor[keep], "id": ids[row[keep]], "score": score[keep]}))
        return pd.concat(best) if best else pd.DataFrame({"anchor": [], "id": [], "score": []})

    def negatives(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, count: int, percent: int) -> pd.DataFrame:
        """The best ``count`` of these rows for each anchor and positive among those of other labels within its range of scores."""
        best = []
        top, has = self.positive_scores, self.has
        least = -(-percent * top // 100)
        highest = np.where(has, top, np.iinfo(np.int64).min).max(axis=1)
        lowest = np.where(has, least, np.iinfo(np.int64).max).min(axis=1)
        for some, rows, score in self.compared(ids, labels, x, same=False):
            row, at = np.nonzero((score >= lowest[some]) & (score <= highest[some]) & (labels[rows][:, None] != self.labels[some]))
            anchor, row, score = some[at], rows[row], score[row, at].astype(np.int64)
            for slot in range(top.shape[1]):
                fits = np.flatnonzero(has[anchor, slot] & (least[anchor, slot] <= score) & (score <= top[anchor, slot]))
                keep = fits[_first(anchor[fits], score[fits], ids[row[fits]], count)]
                best.append(pd.DataFrame({"anchor": anchor[keep], "slot": slot, "id": ids[row[keep]], "score": score[keep]}))
        return pd.concat(best) if best else pd.DataFrame({"anchor": [], "slot": [], "id": [], "score": []})


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 5, least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score no higher.

    ``anchors`` says which rows of ``vectors`` are anchors. A score is the inner
    product of two vectors whose components c are taken as floor(256 * c), an
    exact integer; of equal scores the smaller id comes first. An anchor's
    positives are the ``positives`` highest scores of its own label. A negative
    has another label and from ``least_percent`` of the positive's score up to
    all of it; the ``negatives`` highest are returned, with their ``rank`` from 1.
    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Every anchor is scored against every row: anchors go out in blocks of bounded
    size, and each task works through its own rows, so no group of rows needs to
    meet in one place. Rows with a NULL id or label, or a vector that is NULL,
    empty or holds a NULL or non-finite component take no part. Vectors of
    different lengths are not compared. Rows that carry an anchor's id are neither
    its positives nor its negatives, and such an anchor is taken once; other
    repeated rows count each. An anchor without a positive or negative has no row.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector"))
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).orderBy("dims").collect()
    parts = []
    for size in sizes:
        tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size["rows"] // TASK_ROWS))
        dealt = materialize(rows.where(F.size("vector") == size["dims"]).repartition(tasks, "id", "vector"))
        blocks = -(-size["anchors"] // ANCHORS)
        chosen = dealt.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
        for block in range(blocks):
            some = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas().sort_values("id")
            if len(some):
                parts.append(_mine(dealt, Anchors(some["id"].to_numpy(), some["label"].to_numpy(), on_grid(some["vector"], size["dims"])), size["dims"], positives, negatives, least_percent))
    if not parts:
        return rows.sparkSession.createDataFrame([], _RESULT)
    return reduce(DataFrame.unionByName, parts)


def _mine(dealt: DataFrame, anchors: Anchors, dims: int, positives: int, negatives: int, percent: int) -> DataFrame:
    """The results for some anchors, in two passes over the rows: positives first, then what their scores let through."""
    context = dealt.sparkSession.sparkContext
    best = [F.desc("score"), F.asc("id")]
    alone = context.broadcast(anchors)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield alone.value.positives(batch["id"].to_numpy(), batch["label"].to_numpy(), on_grid(batch["vector"], dims), positives)

    place = F.row_number().over(Window.partitionBy("anchor").orderBy(*best)) - 1
    found = dealt.mapInPandas(near, "anchor int, id long, score long").withColumn("slot", place).where(F.col("slot") < positives).toPandas()
    anchors.positive_ids, anchors.positive_scores = np.zeros((2, len(anchors.ids), positives), dtype=np.int64)
    anchors.has = np.zeros((len(anchors.ids), positives), dtype=bool)
    at = found["anchor"].to_numpy(), found["slot"].to_numpy()
    anchors.positive_ids[at], anchors.positive_scores[at], anchors.has[at] = found["id"], found["score"], True
    full = context.broadcast(anchors)

    def hard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            all_ = full.value
            part = all_.negatives(batch["id"].to_numpy(), batch["label"].to_numpy(), on_grid(batch["vector"], dims), negatives, percent)
            anchor, slot = part["anchor"].to_numpy(dtype=np.int64), part["slot"].to_numpy(dtype=np.int64)
            yield part.assign(anchor_id=all_.ids[anchor], positive_id=all_.positive_ids[anchor, slot], positive_score=all_.positive_scores[anchor, slot])

    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(*best))
    mined = dealt.mapInPandas(hard, "anchor int, slot int, id long, score long, anchor_id long, positive_id long, positive_score long")
    mined = mined.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
