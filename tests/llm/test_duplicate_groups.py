"""Near-duplicate groups equal those of a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.embedding_links import ProductCode, code_words, embedding_groups, filters_for, first_meeting, pairs_at, shared_rank
from marketlens.llm.simhash import BkForest, drop_near_duplicates, fingerprint_links, simhash, simhash_groups


def _smallest_reachable(n, pairs):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (-5, 139)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: -5 for i in range(100, 140)}


def test_bk_trees_find_all_within_reach():
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63 - 1, size=40)
    fp = np.unique(np.concatenate([base, *(base ^ (1 << rng.integers(0, 62, size=40)) for _ in range(4))]))
    group = np.sort(rng.integers(0, 3, size=len(fp)))
    query, node = BkForest(group, fp).search(group, fp, 2)
    bits = np.bitwise_count(fp.view(np.uint64)[:, None] ^ fp.view(np.uint64)[None])
    want = np.nonzero((bits <= 2) & (group[:, None] == group[None]))
    assert set(zip(query.tolist(), node.tolist())) == set(zip(*(w.tolist() for w in want)))


def test_large_shards_are_cut_without_losing_links(spark):
    fps = sorted({1 << i | 1 << j for i in range(30) for j in range(i, 30)})
    links = fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"), max_bits=2, tree_size=50)
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert roots == {f: 1 for f in fps if f != 1}


def test_simhash_groups_of_odd_texts(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", " ".join(words), " ".join(words).upper().lower(), " ".join(words[:399] + ["other"]), "ÄB c", "äb c"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "one", 0), (3, "one", 0)], "doc_id long, text string, fp int")
    rows = simhash_groups(docs).collect()
    assert len(rows) == 12
    group = {r.id: r.component_id for r in rows if r.id is not None}
    prints = np.array([simhash(t) for t in texts]).view(np.uint64)
    pairs = [(a, b) for a in range(10) for b in range(a) if np.bitwise_count(prints[a] ^ prints[b]) <= 2]
    assert [group[i] for i in range(10)] == _smallest_reachable(10, pairs)
    assert next(r for r in rows if r.id == 0).fingerprint == "0" * 16
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values()) | {None}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(30, 32))
    rows = np.concatenate([centre + rng.normal(scale=s, size=centre.shape) for s in (0, 0.1, 0.15, 0.2, 0.25)] + [centre[:1] * 3 + rng.normal(scale=0.05, size=(60, 32))])
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0]]
    table += [(1_000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0].tolist())]
    clashing = spark.createDataFrame(table, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "'x' as vector", "2 as node", "3 as copies")
    found = embedding_groups(clashing).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = _smallest_reachable(len(rows), list(zip(*np.nonzero(near))))
    by_id = {r.id: r for r in found if r.id is not None}
    assert [by_id[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert [by_id[i].component_id for i in range(len(rows))] == root
    assert all(by_id[1_000 + i].n_links == 0 and by_id[1_000 + i].kept for i in range(len(odd)))
    assert len(found) == len(table)


def test_vectors_of_every_length_and_repeated_ids_link(spark):
    a, b, c = [1.0, 0.0, 0.1], [1.0, 0.1, 0.0], [0.0, 1.0]
    table = [(5, a), (3, b), (5, a), (9, a), (4, c), (7, c), (5, c), (8, [1.0, 0.0])]
    found = sorted(tuple(r) for r in embedding_groups(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect())
    assert found == sorted([(5, 3, 3, False), (3, 3, 3, True), (5, 3, 3, False), (9, 3, 3, False), (4, 2, 4, True), (7, 2, 4, False), (5, 2, 4, False), (8, 0, 8, True)])


def test_pairs_are_counted_where_they_first_meet():
    filters = np.array([[1, 4, 6], [2, 4, 6], [3, 5, 6]])
    assert first_meeting(filters, np.full(3, 4), np.array([0]), np.array([1])).tolist() == [True]
    assert first_meeting(filters, np.full(3, 6), np.array([0, 0]), np.array([1, 2])).tolist() == [False, True]


def test_pairs_at_the_limit_meet_at_any_table_size():
    a, b = pairs_at(0.95, 64, 5_000, seed=1)
    assert np.allclose((a * b).sum(axis=1), 0.95)
    for vectors in (10_000, 1_000_000, 100_000_000):
        code = ProductCode(64, code_words(vectors))
        filters = filters_for(code, 64, 0.95)
        assert (shared_rank(code, a, b, filters) <= filters).mean() >= 0.997


def test_nearest_filters_are_those_of_a_full_search():
    code, unit = ProductCode(10, 5), pairs_at(0.5, 10, 20)[0]
    blocks = (unit @ code.rotation).reshape(20, 4, -1)
    a, b, c, d = np.einsum("nkd,kwd->knw", blocks, code.codes)
    every = (a[:, :, None, None, None] + b[:, None, :, None, None] + c[:, None, None, :, None] + d[:, None, None, None, :]).reshape(20, -1)
    for filters in (1, 30, 625):
        assert (code.ranked(unit, filters) == np.argsort(-every, axis=1)[:, :filters]).all()


def test_no_vectors(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).where(F.col("kept")).count() == 0
