"""Whitening and hard negatives equal plain NumPy computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums
from marketlens.llm.whitening import bidiagonalise, whitened_vectors

ODD = [None, [], [None] * 12, [float("nan")] + [0.5] * 11, [float("inf")] + [0.5] * 11]


def _rows(rng, count, dims=12):
    return (rng.normal(size=(count, dims)) * np.linspace(2, 0.3, dims)).astype(np.float32)


def test_bidiagonalisation_finds_repeated_and_missing_values():
    rng = np.random.default_rng(1)
    for wanted in ([5, 5, 5, 2, 1, 1], [3, 0, 0, 0, 0, 0], [9, 8, 7, 6, 5, 4]):
        x = np.linalg.qr(rng.normal(size=(40, 6)))[0] @ np.diag(wanted) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
        values, axes, _ = bidiagonalise(lambda c: x.T @ (x @ c), 6, (x**2).sum(), 3).svd()
        assert np.allclose(values[:3], wanted[:3], atol=1e-9)
        assert np.allclose(axes[:3] @ axes[:3].T, np.eye(3), atol=1e-12)
        assert np.allclose(np.linalg.norm(x @ axes[:3].T, axis=0), wanted[:3], atol=1e-9)


def test_whitening_equals_an_eigendecomposition(spark):
    x = _rows(np.random.default_rng(2), 300)
    table = [(i, v.tolist(), "kept", 0) for i, v in enumerate(x)] + [(1_000, x[0].tolist(), "copy", 0), (None, x[1].tolist(), "no id", 0)]
    table += [(2_000 + i, v, "odd", 0) for i, v in enumerate(ODD)]
    found = whitened_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, id string, component int")).toPandas()
    assert len(found) == 302 * 4
    grid = np.floor(x.astype(float) * 256)
    fit = np.unique(grid, axis=0)
    middle = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(middle.T @ middle / len(fit))
    got = found[found["id"] < 300].sort_values(["id", "component"])
    want = (grid - fit.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert np.allclose(np.abs(got["whitened"].astype(float).to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert np.allclose(got["explained"].to_numpy().reshape(-1, 4), values[:-5:-1] / values.sum())
    far = ((len(fit) * grid.astype(int) - fit.sum(axis=0).astype(int)) ** 2).sum(axis=1)
    assert [int(d) for d in got["deviation"][got["component"] == 1]] == far.tolist()
    assert set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-10


def test_whitening_of_equal_short_and_missing_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0]), (4, [3.0])], "vec_id long, embedding array<double>")
    found = {(r.id, r.component): r for r in whitened_vectors(same).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1)}
    assert found[1, 1].whitened is None and found[1, 1].explained == 0 and found[1, 1].n == 1
    assert found[3, 1].whitened == -found[4, 1].whitened and abs(found[3, 1].whitened) == pytest.approx(1)
    assert whitened_vectors(same.limit(0)).count() == 0


def test_deviation_beyond_64_bits_is_exact(spark):
    rows = spark.createDataFrame([(1, [2.0**40, 0.0]), (2, [-(2.0**40), 1.0])], "vec_id long, embedding array<double>")
    found = {r.id: int(r.deviation) for r in whitened_vectors(rows, components=1).collect()}
    assert found == {i: (2 * 2**48) ** 2 + 256**2 for i in (1, 2)}


@pytest.mark.parametrize("dims", [1, 8, 13])
def test_scores_by_lookup_are_exact(dims):
    rng = np.random.default_rng(dims)
    anchors, rows = rng.integers(-300, 300, size=(9, dims)), rng.integers(-5_000, 5_000, size=(50, dims))
    for some in (rows, np.zeros_like(rows), np.full_like(rows, -256)):
        assert (scores(subset_sums(anchors), bit_planes(some)) == some @ anchors.T).all()


def _mined(ids, labels, vectors, anchors):
    x = np.floor(np.asarray(vectors, dtype=float) * 256).astype(int)
    out = []
    for a in anchors:
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(ids[a], ids[p], r, ids[i], score[p], score[i]) for r, i in enumerate(near, 1)]
    return sorted(tuple(int(v) for v in row) for row in out)


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    centre = _rows(rng, 6)
    x = centre[rng.integers(0, 6, size=400)] + rng.normal(scale=0.1, size=(400, 12)).astype(np.float32)
    x[50:90] = x[50]
    labels = rng.integers(-1, 3, size=400)
    labels[7] = 99
    table = [(i - 20, v.tolist(), int(y), 0) for i, (v, y) in enumerate(zip(x, labels))]
    odd = [(1_000 + i, v, 1, 0) for i, v in enumerate(ODD)] + [(None, x[0].tolist(), 1, 0), (2_000, x[0].tolist(), None, 0), (2_100, [1.0], 1, 0)]
    rows = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int, score int")
    found = sorted(tuple(r) for r in hard_negatives(rows, anchors=F.col("vec_id") % 9 == 0).collect())
    ids = np.arange(400) - 20
    want = _mined(ids, labels, x, np.flatnonzero(ids % 9 == 0))
    assert found == want and len(want) > 300
    assert hard_negatives(rows.limit(0), anchors=F.lit(True)).count() == 0


def test_repeated_anchor_is_mined_once(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.9, 0.0], 1), (3, [0.9, 0.0], 1)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), anchors=F.col("vec_id") == 1)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [(1, 2, 1, 3), (1, 2, 2, 3)]
