"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_unique
from marketlens.operators.materialize import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    Node ids are longs. Roots themselves and nodes without a link have no row;
    links with a NULL end or from a node to itself count for nothing. Each
    round links every node to the smallest of its neighbours, first seen from
    the smaller ends, then from the larger ones, until only stars are left.
    A round writes its links to the checkpoint folder, so lost executors cost
    one round at most, and nothing but two numbers reaches the driver.
    """
    stars = materialize(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), (F.col(a) != F.col(b)).alias("_two"))
        .where("_two").select("hi", "lo").distinct()
    )
    before = None
    while True:
        stars = materialize(_from_larger(_from_smaller(stars)))
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = now


def _from_smaller(stars: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours to its smallest neighbour (or keeps them)."""
    ends = stars.select(F.col("lo").alias("node"), F.col("hi").alias("other")).union(stars.select("hi", "lo"))
    least = ends.groupBy("node").agg(F.min("other").alias("low")).select(F.col("node").alias("lo"), F.least("node", "low").alias("low"))
    return join_unique(stars, least, "lo", "hi").select("hi", F.col("low").alias("lo")).distinct()


def _from_larger(stars: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = stars.join(least, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return least.select("hi", F.col("low").alias("lo")).union(moved).distinct()
