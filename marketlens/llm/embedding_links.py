"""Near-duplicate vectors by spherical-cap filters from random product codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.skew import cells, local_roots, map_cells
from marketlens.llm.vectors import finite, matrix
from marketlens.operators.joins import join_unique
from marketlens.operators.materialize import materialize

#: Smallest cosine of a link.
MIN_COSINE = 0.95
#: Share of the pairs at exactly the smallest cosine that are to be found; closer pairs are missed less often.
RECALL = 0.999
#: Fewest filters that a vector is listed under: its own strongest ones, whatever their strength.
FILTERS = 8
#: Rows of a filter that are compared as one piece; a larger filter is cut into pairs of parts.
CELL_ROWS = 4_000
#: Blocks of a vector, each coded with its own random directions.
BLOCKS = 4

_ROWS = 1_024


class ProductCode:
    """Random filter directions, each a choice of one code word for each of four blocks of a vector.

    ``words ** 4`` directions come from only ``4 * words`` random code words,
    so the filters whose cap holds a vector are listed without looking at the
    others. A seeded rotation first spreads every vector over the blocks.
    """

    def __init__(self, dims: int, words: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words, self.width = words, math.ceil(dims / BLOCKS)
        self.rotation = np.linalg.qr(rng.normal(size=(self.width * BLOCKS, self.width * BLOCKS)))[0][:dims]
        codes = rng.normal(size=(BLOCKS, words, self.width))
        self.codes = codes / np.linalg.norm(codes, axis=2, keepdims=True)

    def ranked(self, unit: np.ndarray, filters: int) -> np.ndarray:
        """The numbers of the ``filters`` directions nearest to each unit vector, nearest first.

        Its cap thus reaches as far down as the vector needs to have that many.
        Any of them joins two pairs of code words that are among the vector's
        best pairs for either half, so the lists of the halves are enough.
        """
        blocks = (unit @ self.rotation).reshape(-1, BLOCKS, self.width)
        score = np.einsum("nkd,kwd->nkw", blocks, self.codes)
        word = np.argsort(-score, axis=2)
        score = np.take_along_axis(score, word, 2)
        left, left_score = self._best(word[:, 0], score[:, 0], word[:, 1], score[:, 1], self.words, filters)
        right, right_score = self._best(word[:, 2], score[:, 2], word[:, 3], score[:, 3], self.words, filters)
        return self._best(left, left_score, right, right_score, self.words**2, filters)[0]

    def decode(self, unit: np.ndarray, filters: int) -> np.ndarray:
        """The same numbers, ascending."""
        return np.sort(self.ranked(unit, filters), axis=1)

    @staticmethod
    def _best(a: np.ndarray, a_score: np.ndarray, b: np.ndarray, b_score: np.ndarray, base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best sums of two lists, best first: with both sorted, place i meets only the first count / i of the other."""
        reach = np.minimum(count // np.arange(1, min(count, a.shape[1]) + 1), b.shape[1])
        i = np.repeat(np.arange(len(reach)), reach)
        j = np.arange(len(i)) - np.repeat(np.cumsum(reach) - reach, reach)
        total = a_score[:, i] + b_score[:, j]
        at = np.argsort(-total, axis=1)[:, :count]
        return a[np.arange(len(a))[:, None], i[at]] * base + b[np.arange(len(b))[:, None], j[at]], np.take_along_axis(total, at, 1)


def shared_rank(code: ProductCode, a: np.ndarray, b: np.ndarray, filters: int) -> np.ndarray:
    """How many filters each vector of a pair must be listed under to share one; ``filters`` + 1 if more than that."""
    need = []
    step = max(1, (1 << 20) // filters)
    for i in range(0, len(a), step):
        number = np.concatenate([code.ranked(a[i : i + step], filters), code.ranked(b[i : i + step], filters)], axis=1)
        order = np.argsort(number, axis=1)
        number, rank = np.take_along_axis(number, order, 1), order % (number.shape[1] // 2) + 1
        need.append(np.where(number[:, 1:] == number[:, :-1], np.maximum(rank[:, 1:], rank[:, :-1]), filters + 1).min(axis=1))
    return np.concatenate(need)


def pairs_at(cosine: float, dims: int, count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors at exactly this cosine; in one dimension, of equal ones."""
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=(2, count, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    if dims == 1:
        return a, a
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, cosine * a + math.sqrt(max(0.0, 1 - cosine**2)) * b


def filters_for(code: ProductCode, dims: int, min_cosine: float, recall: float = RECALL) -> int:
    """Filters a vector needs so that this share of the pairs at exactly ``min_cosine`` meet, tried on random pairs.

    A larger table has more and narrower filters, so its vectors need more of them.
    """
    a, b = pairs_at(min_cosine, dims, 10_000)
    every, filters = code.words**BLOCKS, 2 * FILTERS
    while filters < every:
        need = np.sort(shared_rank(code, a, b, filters))[math.ceil(recall * len(a)) - 1]
        if need <= filters:
            return max(FILTERS, int(need))
        filters *= 2
    return every


def code_words(vectors: int) -> int:
    """Code words for each block, so that a filter lists some hundred vectors at any table size.

    Comparing that many at once costs less than listing every vector under more and narrower filters.
    """
    return max(4, math.ceil((vectors / 5) ** 0.25))


def _unit(vectors: pd.Series, dims: int) -> np.ndarray:
    """The vectors in double precision at length one."""
    rows = matrix(vectors, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str) -> F.Column:
    """Whether a vector can link at all: not NULL or empty, every component a finite number, and not all zero."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def first_meeting(filters: np.ndarray, here: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs share no smaller filter than the one in which they are looked at.

    ``filters`` holds each row's filters, ascending. Close vectors share many of
    them, so most pairs are settled after one or two.
    """
    first, left = np.zeros(len(a), dtype=bool), np.arange(len(a))
    for place in range(filters.shape[1]):
        own = filters[a[left], place]
        reached = own == here[a[left]]
        first[left[reached]] = True
        left, own = left[~reached], own[~reached]
        left = left[~(filters[b[left]] == own[:, None]).any(axis=1)]
        if not len(left):
            break
    return first


def _compare(frame: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links found in whole cells: for each vector how many, copies counted, and the smallest node it reaches here.

    Two vectors that share several filters are counted under the first only.
    """
    lengths = frame["vector"].str.len()
    return pd.concat([_compare_equal(part.reset_index(drop=True), dims, min_cosine) for dims, part in frame.groupby(lengths)])


def _compare_equal(frame: pd.DataFrame, dims: int, min_cosine: float) -> pd.DataFrame:
    unit, nodes, copies = _unit(frame["vector"], dims), frame["node"].to_numpy(), frame["copies"].to_numpy()
    filters, here, part = np.stack(frame["filters"].to_numpy()), frame["_c0"].to_numpy(), frame["part"].to_numpy()
    rough, slack = unit.astype(np.float32), 1e-5
    borders = np.flatnonzero(np.diff(frame["cell"].to_numpy())) + 1
    links: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, dtype=np.int64),) * 2]
    for start, end in zip(np.r_[0, borders], np.r_[borders, len(frame)]):
        left, right = frame["_c1"].iat[start], frame["_c2"].iat[start]
        rows = np.arange(start, end)
        one, other = (rows, rows) if left == right else (rows[part[rows] == left], rows[part[rows] == right])
        for i in range(0, len(one), _ROWS):
            a, b = np.nonzero(rough[one[i : i + _ROWS]] @ rough[other].T >= min_cosine - slack)
            a, b = one[a + i], other[b]
            if left == right:
                a, b = a[a < b], b[a < b]
            first = first_meeting(filters, here, a, b)
            a, b = a[first], b[first]
            near = np.einsum("nd,nd->n", unit[a], unit[b]) >= min_cosine
            links.append((a[near], b[near]))
    a, b = (np.concatenate(side) for side in zip(*links))
    distinct, at = np.unique(nodes, return_inverse=True)
    n_links = np.bincount(at[a], copies[b], len(distinct)) + np.bincount(at[b], copies[a], len(distinct))
    root = local_roots(len(distinct), at[a], at[b])
    linked = np.flatnonzero(n_links)
    return pd.DataFrame({"node": distinct[linked], "n_links": n_links[linked].astype(np.int64), "root": distinct[root[linked]]})


def _decoded(distinct: DataFrame, sizes: dict[int, int], min_cosine: float, recall: float) -> DataFrame:
    """``distinct`` with the filters of each vector. Each length has a code of its own, and no filter serves two lengths."""
    plan, used = {}, 0
    for dims, vectors in sorted(sizes.items()):
        words = code_words(vectors)
        plan[dims] = words, filters_for(ProductCode(dims, words), dims, min_cosine, recall), used
        used += words**BLOCKS

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = {}
        for batch in batches:
            for dims, rows in batch.groupby(batch["vector"].str.len()):
                words, filters, start = plan[dims]
                code = codes.setdefault(dims, ProductCode(dims, words))
                for i in range(0, len(rows), 1_000):
                    piece = rows.iloc[i : i + 1_000]
                    yield piece.assign(filters=list(code.decode(_unit(piece["vector"], dims), filters) + start))

    fields = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    return distinct.mapInPandas(decode, f"{fields}, filters array<long>")


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link if their cosine, in double precision, is at least
    ``min_cosine``. ``component_id`` is the smallest id reachable over links and
    ``kept`` marks its vector. Equal vectors are searched once and counted each.
    Vectors are compared where they share a filter; every pair found is verified,
    and none is counted twice. At any table size, about ``recall`` of the pairs
    at exactly ``min_cosine`` share a filter, and more of the closer ones.

    A vector that is NULL, empty, zero or holds a NULL or non-finite component
    links with nothing; vectors of different lengths do not link either. Rows that
    repeat an id are vectors of their own. A vector with a NULL id has no link, a
    NULL component and is not kept. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = F.col("id").isNotNull() & usable("vector")
    alone = lambda some: some.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    sizes = {r["dims"]: r["count"] for r in rows.where(good).groupBy(F.size("vector").alias("dims")).count().collect()}
    if not sizes:
        return alone(rows)
    distinct = rows.where(good).groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    coded = materialize(_decoded(distinct.withColumn("node", F.monotonically_increasing_id()), sizes, min_cosine, recall))
    listed = coded.select("node", F.explode("filters").alias("filter"))
    met = cells(listed, "filter", "node", CELL_ROWS).select("node", "cell", "part")
    found = materialize(
        map_cells(met.join(coded.drop("least"), "node"), lambda frame: _compare(frame, min_cosine), "node long, n_links long, root long", at_least=10_000)
    )
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    parts = connected_components(found.select("node", "root"), "node", "root")
    linked = coded.select("node", "copies", "least", _print("vector")).join(counts, "node", "left").join(parts, "node", "left")
    linked = linked.where("n_links is not null or copies > 1").select(
        "node", "print", "least", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")
    )
    lowest = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = join_unique(linked, lowest, "root", "node").select("print", "n_links", "component_id")
    out = join_unique(rows.where(good).select("id", _print("vector")), linked, "print", "id", "left")
    component = F.coalesce("component_id", "id")
    out = out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    return out.union(alone(rows.where(~good)))


def _print(vector: str) -> F.Column:
    """128 bits that stand for a whole vector in a join."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")).alias("print")


def embedding_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.95: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    return embedding_groups(spark.read.parquet(f"{base_path}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
