"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.components import connected_components
from marketlens.llm.skew import cells, join_unique, local_roots, map_cells
from marketlens.operators.materialize import materialize

#: Words of a shingle, and differing bits at which two fingerprints still link.
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints of a tree. A larger shard gets several trees, and its fingerprints are sent to all of them.
TREE_SIZE = 20_000

_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Every shingle, repeats included, votes with the XXH64 (seed 42)
    of its words joined by spaces; a bit is set if over half of the hashes have
    it. A text shorter than a shingle is one shingle; NULL or no word gives 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64, n)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _BLOCK):
        votes += np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and the SimHash ``fp`` of every document."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype=np.int64)

    return docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fp"))


class BkForest:
    """BK-trees over 64-bit fingerprints, one for each group, built and searched level by level.

    A child hangs on its parent under their Hamming distance. A search that
    measures distance d at a node follows only the edges d - r to d + r.
    """

    def __init__(self, group: np.ndarray, fp: np.ndarray):
        """``group``: ascending numbers; ``fp``: fingerprints, distinct within a group."""
        n = len(fp)
        self.fp = fp = fp.view(np.uint64)  # bit counts of negative numbers would be those of their absolute values
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.zeros(0, dtype=np.int64)
        self.groups, self.roots = group[first], first
        key = np.full(n, -1, dtype=np.int64)
        at = first[np.searchsorted(self.groups, group)] if n else first
        rest = np.setdiff1d(np.arange(n), first)
        while len(rest):
            edge = at[rest] * 65 + np.bitwise_count(fp[rest] ^ fp[at[rest]])
            keys, head, which = np.unique(edge, return_index=True, return_inverse=True)
            child = rest[head]
            key[child] = keys
            at[rest] = child[which]
            stays = np.ones(len(rest), dtype=bool)
            stays[head] = False
            rest = rest[stays]
        self.nodes = np.argsort(key, kind="stable")
        self.keys = key[self.nodes]

    def search(self, group: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, node) of all nodes within ``radius`` bits of each query's fingerprint in its group's tree."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        fp = fp.view(np.uint64)
        place = np.searchsorted(self.groups, group)
        known = np.flatnonzero((place < len(self.groups)) & (self.groups[np.minimum(place, len(self.groups) - 1)] == group)) if len(self.groups) else np.zeros(0, dtype=np.int64)
        open_ = [(q, self.roots[place[q]]) for q in np.array_split(known, len(known) // _BLOCK + 1)]
        while open_:
            query, node = open_.pop()
            if len(query) > 8 * _BLOCK:
                half = len(query) // 2
                open_ += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            d = np.bitwise_count(fp[query] ^ self.fp[node]).astype(np.int64)
            hit = d <= radius
            found.append((query[hit], node[hit]))
            start = np.searchsorted(self.keys, node * 65 + np.maximum(d - radius, 0))
            count = np.searchsorted(self.keys, node * 65 + np.minimum(d + radius, 64), side="right") - start
            total = int(count.sum())
            if total:
                step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                open_.append((np.repeat(query, count), self.nodes[np.repeat(start, count) + step]))
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def _shards(bits: int) -> list[tuple[int, int]]:
    """``bits + 1`` blocks (offset, width) of the 64: fingerprints that differ in ``bits`` bits agree in one of them."""
    edges = [64 * i // (bits + 1) for i in range(bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``–``b`` that join all distinct fingerprints ``fp`` within ``max_bits`` bits of each other.

    A fingerprint belongs to one shard for each block of its bits, so that any
    two within reach share a shard. Every shard gets BK-trees of bounded size,
    and all its fingerprints are sent to each of these trees. A shard returns,
    for each fingerprint, the smallest one it is connected to there: as many
    rows as fingerprints, whatever the number of links.
    """
    keys = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft("fp", 64 - offset - width), 64 - width))
        for i, (offset, width) in enumerate(_shards(max_bits))
    ]
    members = fps.select("fp", F.explode(F.array(*keys)).alias("shard"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        fp, cell, part = frame["fp"].to_numpy(), frame["cell"].to_numpy(), frame["part"].to_numpy()
        mixed = (frame["_c1"] != frame["_c2"]).to_numpy()
        nodes = np.flatnonzero(~mixed | (part == frame["_c2"].to_numpy()))
        queries = np.flatnonzero(~mixed | (part == frame["_c1"].to_numpy()))
        q, n = BkForest(cell[nodes], fp[nodes]).search(cell[queries], fp[queries], max_bits)
        distinct, at = np.unique(fp, return_inverse=True)
        root = local_roots(len(distinct), at[queries[q]], at[nodes[n]])
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": distinct[linked], "b": distinct[root[linked]]})

    return map_cells(cells(members, "shard", "fp", tree_size), search, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Texts that are
    NULL, empty or without a word share fingerprint zero and link like any
    other. Repeated rows come back as often as given. A NULL id never names a
    component, unless its component has no other id. An empty table gives none.
    """
    prints = materialize(with_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    parts = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    rooted = distinct.join(parts, distinct.fp == parts.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = join_unique(rooted.select("fp", "root"), names, "root", "fp").select("fp", "component_id")
    return join_unique(prints, named, "fp", "id").select("id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, base_path: str) -> DataFrame:
    """SimHash groups of all documents: ``doc_id``, ``fingerprint`` and ``component_id``."""
    return simhash_groups(spark.read.parquet(f"{base_path}/documents.parquet")).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that a smaller id in their SimHash group stands for.

    All columns stay as they are. Rows with the same id are one document and
    stay or go together; a document without an id stays.
    """
    groups = simhash_groups(docs, id_col, text_col)
    gone = groups.where("id != component_id").select(F.col("id").alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
