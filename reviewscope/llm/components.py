"""Connected components of a link table, as a few rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.session import materialize


def _mark(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its smallest one, then its smaller neighbours are. Each step keeps the components and at
    most the number of links, and the rounds grow with the logarithm of the longest chain.
    """
    edge = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edge = materialize(edge)
    before = _mark(edge)
    while before[0]:
        both = edge.unionAll(edge.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").unionAll(
            low.select("u", F.col("m").alias("v"))
        )
        edge = materialize(small.distinct())
        after = _mark(edge)
        if after == before:
            break
        before = after
    return edge.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edge.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
