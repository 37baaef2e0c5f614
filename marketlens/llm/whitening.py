"""Whitening of vectors along their strongest principal components, by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.vectors import GRID, finite, on_grid
from marketlens.operators.materialize import materialize

#: Principal components that are kept.
COMPONENTS = 4
#: A component has converged when what is left of it, against the largest singular value, is below this.
TOLERANCE = 1e-13
#: Rows of the fit list that are stored as one block.
BLOCK_ROWS = 8_192
#: Bytes of blocks that one task reads in each pass.
TASK_BYTES = 32 << 20

_OUT = "id long, component int, deviation decimal(38,0), whitened double"


@dataclass
class Bidiagonal:
    """Orthonormal directions ``right`` and the bidiagonal matrix that the centred rows become in them."""

    right: np.ndarray
    alpha: list[float]
    beta: list[float]

    def svd(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Singular values, falling; for each its direction, and the share of its left vector on the last step."""
        left, values, across = np.linalg.svd(np.diag(self.alpha) + np.diag(self.beta[: len(self.alpha) - 1], 1))
        return values, across @ self.right[: len(values)], np.abs(left[-1])


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], dims: int, spread: float, count: int, seed: int = 5) -> Bidiagonal:
    """Golub-Kahan-Lanczos steps for the rows X behind ``multiply``, until the ``count`` largest singular values are settled.

    ``multiply(c)`` gives Xᵀ(Xc): the rows are read once for both products.
    Every left vector is Xc for a short ``c``, so left vectors are orthogonalised
    against all earlier ones without being stored, like the right ones. ``spread``
    is the sum of all squares in X. The steps end when the wanted values have
    converged and what they leave of ``spread`` is too small to hide another one
    as large, which also finds values that come several times; at the latest
    after ``dims`` steps, when the result is exact.
    """
    rng, tiny = np.random.default_rng(seed), TOLERANCE * np.sqrt(spread)
    right, short, back = (np.zeros((0, dims)) for _ in range(3))
    found = Bidiagonal(right, [], [])

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - (right @ v) @ right
        return v

    v = rng.normal(size=dims)
    while True:
        right = found.right = np.vstack([right, v / np.linalg.norm(v)])
        c = right[-1] - (found.beta[-1] * short[-1] if found.beta else 0)
        z = multiply(c)
        for _ in range(2):
            overlap = short @ z
            c, z = c - overlap @ short, z - overlap @ back
        alpha = np.sqrt(max(c @ z, 0.0))
        alpha, c, z = (alpha, c / alpha, z / alpha) if alpha > tiny else (0.0, 0 * c, 0 * z)
        short, back = np.vstack([short, c]), np.vstack([back, z])
        found.alpha.append(alpha)
        if len(right) == dims:
            return found
        v = orthogonal(z - alpha * right[-1])
        beta = np.linalg.norm(v)
        if beta <= tiny:
            beta, v = 0.0, orthogonal(rng.normal(size=dims))
        found.beta.append(beta)
        if len(right) >= count:
            values, _, last = found.svd()
            hidden = spread - (values**2).sum()
            if (beta * last[:count] <= TOLERANCE * values[0]).all() and hidden < values[count - 1] ** 2:
                return found


@dataclass
class Whitening:
    """What was learned from the fit list of one vector length."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred rows on each component at variance one; NaN on a component without variance."""
        with np.errstate(divide="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (x - self.sums / self.count) @ self.axes.T * scale

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """For each row the exact sum of (count * x - sums)², as Python integers where 64 bits are too few."""
        apart = self.count * x - self.sums
        if len(x) and float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2**63:
            apart = apart.astype(object)
        return (apart * apart).sum(axis=1)


def _blocks(rows: DataFrame, dims: int) -> DataFrame:
    """The distinct rows on the grid, many in one binary value, each block in the smallest integers that hold it."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                x = np.stack(batch["x"].iloc[start : start + BLOCK_ROWS].to_numpy())
                kind = np.result_type(np.min_scalar_type(x.min()), np.min_scalar_type(x.max()), np.int8)
                yield pd.DataFrame({"kind": [kind.str], "block": [x.astype(kind).tobytes()]})

    grid = F.transform("vector", lambda c: F.floor(c.cast("double") * GRID))
    blocks = materialize(rows.where(F.size("vector") == dims).select(grid.alias("x")).distinct().mapInPandas(pack, "kind string, block binary"))
    size = blocks.agg(F.sum(F.length("block"))).first()[0]
    return blocks.coalesce(-(-size // TASK_BYTES))


def _total(blocks: DataFrame, dims: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over all blocks of rows; the driver receives one array for each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for kind, block in zip(batch["kind"], batch["block"]):
                part = work(np.frombuffer(block, dtype=kind).reshape(-1, dims))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"kind": [total.dtype.str], "total": [total.tobytes()]})

    parts = blocks.mapInPandas(run, "kind string, total binary").collect()
    return sum(np.frombuffer(p["total"], dtype=p["kind"]) for p in parts)


def _fit(rows: DataFrame, dims: int, components: int) -> Whitening:
    blocks, kept = _blocks(rows, dims), min(components, dims)
    first = _total(blocks, dims, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)))
    count, sums = int(first[-1]), first[:-1]
    mean = sums / count
    spread = float(_total(blocks, dims, lambda x: np.square(x - mean).sum(keepdims=True).ravel())[0])

    def multiply(c: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            rows = x - mean
            return (rows @ c) @ rows

        return _total(blocks, dims, both)

    values, axes, _ = bidiagonalise(multiply, dims, spread, kept).svd() if spread else (np.zeros(dims), np.eye(dims), None)
    values, axes = values[:kept], axes[:kept]
    variances = np.where(values > dims * TOLERANCE * values[0], values**2 / count, 0.0)
    axes = axes * np.sign(axes[np.arange(kept), np.abs(axes).argmax(axis=1)])[:, None]
    model = Whitening(count, sums, axes, variances, variances * count / spread if spread else np.zeros(kept))

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.nan_to_num(model.apply(x))
        return np.append(w.T @ w, w.sum(axis=0))

    if spread:
        found = _total(blocks, dims, moments) / count
        square, middle = found[: kept * kept].reshape(kept, kept), found[kept * kept :]
        has = variances > 0
        model.identity_error = float(np.abs(square - np.outer(middle, middle) - np.eye(kept))[np.ix_(has, has)].max())
    return model


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, with the vector's whitened value on it.

    Components c of a vector are first put on a grid, as floor(256 * c), so that
    sums are exact and equal vectors stay equal. The principal components are
    those of the distinct vectors on the grid, numbered from 1 by falling
    variance. Columns: ``id``, ``component``, ``n`` (distinct vectors),
    ``deviation`` (the sum over dimensions of (n * x - column sum)², exact),
    ``whitened`` (mean 0 and variance 1 over the distinct vectors), ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened values is from the identity at most).

    Vectors that are NULL, empty or hold a NULL or non-finite component have no
    row. Vectors of different lengths are fitted apart. Repeated rows and rows
    with a NULL id are returned like any other. A vector shorter than
    ``components`` has one row for each dimension. A component without variance,
    as when all vectors are equal, has a NULL ``whitened`` and explains nothing.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(finite("vector"))
    lengths = sorted(r["dims"] for r in rows.select(F.size("vector").alias("dims")).distinct().collect())
    parts = [_whitened(rows, dims, _fit(rows, dims, components)) for dims in lengths]
    if not parts:
        return rows.sparkSession.createDataFrame([], f"{_OUT}, n long, explained double, identity_error double")
    return reduce(DataFrame.unionByName, parts)


def _whitened(rows: DataFrame, dims: int, model: Whitening) -> DataFrame:
    kept = len(model.axes)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = on_grid(batch["vector"], dims)
            far = np.array([Decimal(int(d)) for d in model.deviation(x)], dtype=object)
            value = pd.Series(model.apply(x).ravel())
            yield pd.DataFrame({
                "id": batch["id"].repeat(kept).to_numpy(), "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                "deviation": far.repeat(kept), "whitened": value.astype(object).where(value.notna(), None),
            })

    out = rows.where(F.size("vector") == dims).mapInPandas(apply, _OUT)
    share = F.element_at(F.array(*[F.lit(float(e)) for e in model.explained]), F.col("component"))
    return out.select("*", F.lit(model.count).cast("long").alias("n"), share.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def embedding_whitening(spark: SparkSession, base_path: str) -> DataFrame:
    """All embeddings on their four strongest components, see ``whitened_vectors``.

    A ``deviation`` that a long cannot hold, as in tables of more than some ten
    million vectors, is NULL; ``whitened_vectors`` gives it as a decimal.
    """
    found = whitened_vectors(spark.read.parquet(f"{base_path}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
