"""Mixing sources to target weights: how often each document is taken."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.operators import join_unique, ranked_running_total
from marketlens.operators.materialize import materialize

#: Times that a document may be taken at most.
MAX_REPEATS = 3
#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Sets of sources that one task can solve together. Sets that share no source, even through others, are solved apart.
MAX_PATTERNS = 100_000
#: Rows of a plan that are broadcast; a larger plan is joined by salted keys.
BROADCAST_ROWS = 100_000
#: Leading hash bits that cut the documents of a pattern into ranges, to find where its share ends.
RANGE_BITS = 14


def capped_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MAX_REPEATS) -> DataFrame:
    """Words that each source should give, together as many as all sources have.

    ``sizes`` has each ``source`` once, with its ``size``. Sources in code point
    order, NULL last, get shares by ``weights``, repeating. A target stops at
    ``most`` times its source's size, and what is above goes to the others by
    weight, until none is above. Added column: ``target``. Every step is one sum
    over the sources, of which two numbers reach the driver.
    """
    ranked = ranked_running_total(sizes, "source", descending=False, weight="size", rank_col="_rank", running_col="_sum").drop("_sum")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    weighed = materialize(ranked.withColumn("_weight", weight).drop("_rank"))
    full, share = F.lit(False), 0.0
    total = weighed.agg(F.sum("size")).first()[0] or 0
    while True:
        taken, free = weighed.agg(F.sum(F.when(full, most * F.col("size")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        if not free or (total - taken) / free == share:
            target = F.when(full, most * F.col("size")).otherwise(share * F.col("_weight"))
            return weighed.withColumn("target", target.cast("double")).drop("_weight")
        share = (total - taken) / free
        full = share * F.col("_weight") > most * F.col("size")


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], repeats: int = MAX_REPEATS) -> list[list[int]]:
    """Words that each pattern of documents gives in its first, second, … use, as a min-cost flow.

    Words flow from the patterns to the sources that each belongs to
    (``members``), up to the ``quotas``. A pattern's first use is free and each
    further one dearer than all before, so the cost of repetition is convex.
    Paths between patterns and sources cost nothing. The cheapest path that is
    left thus always starts at the lowest use that has words left, and filling
    the uses in turn, each with as much flow as it can add, gives the least
    cost.
    """
    flow = [dict.fromkeys(m, 0) for m in members]
    givers: list[set[int]] = [set() for _ in quotas]
    room, used = list(quotas), []
    for _ in range(repeats):
        left = list(capacity)
        for start in range(len(capacity)):
            while left[start]:
                came: dict[tuple[str, int], tuple[str, int] | None] = {("pattern", start): None}
                queue, end = deque(came), None
                while queue and end is None:
                    kind, i = node = queue.popleft()
                    if kind == "source" and room[i]:
                        end = node
                    for other in flow[i] if kind == "pattern" else givers[i]:
                        step = ("source" if kind == "pattern" else "pattern", other)
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                back = [(path[k][1], path[k + 1][1]) for k in range(1, len(path) - 1, 2)]
                amount = min([left[start], room[end[1]], *(flow[p][s] for p, s in back)])
                for k in range(0, len(path) - 1, 2):
                    source, pattern = path[k][1], path[k + 1][1]
                    flow[pattern][source] += amount
                    givers[source].add(pattern)
                for pattern, source in back:
                    flow[pattern][source] -= amount
                    if not flow[pattern][source]:
                        givers[source].discard(pattern)
                left[start] -= amount
                room[end[1]] -= amount
        used.append([c - rest for c, rest in zip(capacity, left)])
    return [list(uses) for uses in zip(*used)]


class _Pattern(NamedTuple):
    pattern: Sequence[str | None]
    words: int
    quotas: Sequence[dict[str, int]]


def _uses(patterns: DataFrame, targets: DataFrame, repeats: int) -> DataFrame:
    """How many times each pattern is taken ``whole``, and the words of its next use, ``part``, as ``route`` finds them.

    Patterns that share a source, directly or through others, are solved
    together in one task, and all others apart, however many sources there are.
    """
    first = F.xxhash64(F.get("pattern", F.lit(0)))
    ends = patterns.select(first.alias("a"), F.explode("pattern").alias("source")).select("a", F.xxhash64("source").alias("b"))
    groups = connected_components(ends, "a", "b")
    keyed = patterns.withColumn("node", first).join(groups, "node", "left").withColumn("_group", F.coalesce("root", "node"))
    wanted = targets.select(F.array("source").alias("_one"), F.round("target").cast("long").alias("quota"))
    quotas = patterns.select("pattern", F.explode(F.transform("pattern", lambda s: F.array(s))).alias("_one")).join(wanted, "_one")
    quotas = quotas.groupBy("pattern").agg(F.collect_list(F.struct(F.xxhash64("_one").alias("source"), "quota")).alias("quotas"))
    dealt = keyed.join(quotas, "pattern").select("_group", "pattern", "words", "quotas").repartition("_group").sortWithinPartitions("_group", "pattern")

    def solve(rows: list[_Pattern]) -> Iterator[tuple[int, int]]:
        if len(rows) > MAX_PATTERNS:
            raise ValueError(f"more than {MAX_PATTERNS} sets of sources hang together")
        quota = {q["source"]: q["quota"] for row in rows for q in row.quotas}
        place = {source: i for i, source in enumerate(sorted(quota))}
        members = [[place[q["source"]] for q in row.quotas] for row in rows]
        words = [row.words for row in rows]
        for capacity, uses in zip(words, route(words, members, [quota[s] for s in sorted(quota)], repeats)):
            yield sum(w == capacity for w in uses), next((w for w in uses if 0 < w < capacity), 0)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            some = [_Pattern(*row[1:]) for row in group]
            out += [(list(row.pattern), *use) for row, use in zip(some, solve(some))]
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["pattern", "whole", "part"])
                out = []
        yield pd.DataFrame(out, columns=["pattern", "whole", "part"])

    return dealt.mapInPandas(run, "pattern array<string>, whole int, part long")


def plan_mix(docs: DataFrame, targets: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per set of sources that says which of its documents are taken, so that every source comes near its target.

    ``docs`` has ``size`` (words), ``pattern`` (the sorted sources that the
    document belongs to) and ``hash`` (see ``seeded_hash``), ``targets`` a
    ``target`` for each ``source``. Documents are added up by pattern; ``route``
    then says how many words each pattern gives in its first and further uses. A
    document is taken ``whole`` times, once more if its hash is at most
    ``cutoff``, and once more if it is among ``fills``: single documents, the
    largest first, that fit into what the cut-off leaves.
    """
    patterns = materialize(docs.groupBy("pattern").agg(F.sum("size").alias("words")))
    share = materialize(_uses(patterns, targets, repeats))
    in_range = F.shiftright("hash", 63 - RANGE_BITS)
    ranges = docs.groupBy("pattern", in_range.alias("range")).agg(F.sum("size").alias("words")).withColumn("total", F.sum("words").over(_up_to_here("range")))
    border = join_small(ranges, share, "pattern", "range").where("part > 0 and total - words <= part and total > part")
    border = materialize(border.select("pattern", "part", "range", (F.col("total") - F.col("words")).alias("before")))
    there = join_small(docs, border, "pattern", "hash").where(in_range == F.col("range"))
    fits = there.withColumn("total", F.col("before") + F.sum("size").over(_up_to_here("hash"))).where("total <= part")
    last = fits.groupBy("pattern").agg(F.max("hash").alias("last"))
    start = F.shiftleft("range", 63 - RANGE_BITS)
    cut = materialize(border.join(last, "pattern", "left").select("pattern", "part", F.coalesce("last", start - 1).alias("cutoff")))
    return materialize(share.select("pattern", "whole").join(cut.drop("part"), "pattern", "left").join(_fills(docs, cut), "pattern", "left"))


def join_small(many: DataFrame, few: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """Join with ``few``, a written table with each ``key`` once: it is broadcast up to a size, and joined by salted keys beyond."""
    if few.count() <= BROADCAST_ROWS:
        return many.join(F.broadcast(few), key, how)
    return join_unique(many, few, key, spread, how)


def _up_to_here(order: str) -> WindowSpec:
    return Window.partitionBy("pattern").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _fills(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """For each pattern, ``fills``: hashes of documents above the cut-off that fit into what it leaves.

    Two candidates for each range of sizes, a tenth wide, are enough to come
    close; a pattern has some hundred of them at most.
    """
    known = join_small(docs.where("size > 0"), cut, "pattern", "hash")
    gap = F.first("part") - F.sum(F.when(F.col("hash") <= F.col("cutoff"), F.col("size")).otherwise(0))
    gaps = known.groupBy("pattern").agg(gap.alias("gap"))
    step = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(1.1)))
    some = F.struct(F.col("size"), F.col("hash"))
    ends = known.where("hash > cutoff").groupBy("pattern", step.alias("step")).agg(F.array_distinct(F.array(F.min(some), F.max(some))).alias("some"))
    tried = ends.groupBy("pattern").agg(F.reverse(F.array_sort(F.flatten(F.collect_list("some")))).alias("some"))
    none = F.array().cast("array<bigint>")
    add = lambda state, doc: F.when(doc["size"] <= state["gap"], F.struct((state["gap"] - doc["size"]).alias("gap"), F.array_append(state["fills"], doc["hash"]).alias("fills"))).otherwise(state)
    filled = F.aggregate("some", F.struct(F.col("gap"), none.alias("fills")), add, lambda state: state["fills"])
    return tried.join(gaps, "pattern").select("pattern", filled.alias("fills"))


def seeded_hash(id_col: str, seed: int = 1) -> Column:
    """The number that fixes a document's turn: the same in every run with one seed."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 1)


def with_times(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (as for ``plan_mix``) with ``times``, how often each document is taken; 0 if it has no word."""
    planned = join_small(docs, plan, "pattern", "hash", "left")
    extra = F.coalesce(F.col("hash") <= F.col("cutoff"), F.lit(False)) | F.coalesce(F.array_contains("fills", F.col("hash")), F.lit(False))
    times = F.when(F.col("size") > 0, F.coalesce("whole", F.lit(0)) + extra.cast("int")).otherwise(0)
    return planned.withColumn("times", times).drop("whole", "cutoff", "fills")


def word_count(text_col: str) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text_col, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def _by_source(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document as ``row``, with its ``id``, ``size``, ``hash`` and the one source it belongs to as ``pattern``."""
    return docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), word_count(text_col).alias("size"), seeded_hash(id_col).alias("hash"), F.array(source_col).alias("pattern")
    )


def _source_plan(docs: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """The mix by ``capped_targets`` of documents with one source each, and the size and target of each source."""
    sizes = materialize(docs.select("size", "hash", "pattern"))
    if sizes.isEmpty():
        return None
    targets = capped_targets(sizes.groupBy(F.get("pattern", F.lit(0)).alias("source")).agg(F.sum("size").alias("size")))
    table = materialize(targets.select("source", F.array("source").alias("pattern"), F.col("size").alias("source_size"), "target"))
    return plan_mix(sizes, table), table.drop("source")


def mix_by_source(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix of documents that each belong to one source, towards ``capped_targets``.

    One row per document: ``id``, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``times``, how often it is taken. A NULL
    source is a source of its own. A NULL or empty text has no word and is not
    taken. Rows with the same id are taken alike. An empty table gives none.
    """
    rows = _by_source(docs, id_col, text_col, source_col)
    found = _source_plan(rows)
    if found is None:
        return rows.select("id", "size", F.col("size").alias("source_size"), F.col("size").cast("double").alias("target"), F.lit(0).alias("times"))
    plan, sources = found
    return join_small(with_times(rows.drop("row"), plan), sources, "pattern", "hash").select("id", "size", "source_size", "target", "times")


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with every row as often as ``mix_by_source`` takes it, all columns unchanged."""
    rows = _by_source(docs, id_col, text_col, source_col)
    found = _source_plan(rows)
    if found is None:
        return docs
    taken = with_times(rows, found[0]).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def document_mix(spark: SparkSession, base_path: str) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``."""
    mix = mix_by_source(spark.read.parquet(f"{base_path}/documents.parquet"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
