"""Connected components of links between long keys, as repeated DataFrame joins.

Each step hangs the neighbours of a node on the smallest node among them (Kiveris et
al., "Connected Components in MapReduce and Beyond"): first those larger than the
node, then the rest. Links stay as many as before or fewer and end as stars around
each component's smallest node. Every step is stored, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang(ways: DataFrame, larger_only: bool) -> DataFrame:
    """Links from the neighbours ``b`` of each node ``a`` to the smallest of them and ``a`` itself."""
    least = ways.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = ways.join(least, "a")
    if larger_only:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    both = F.explode(F.array("a", "b"))  # the node itself hangs there too
    return hung.select(both.alias("a"), F.col("least").alias("b")).where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node."""
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while before != (before := _state(links)):
        both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_hang(both_ways, larger_only=True).distinct(), "links")
        links = stored(_hang(large, larger_only=False).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
