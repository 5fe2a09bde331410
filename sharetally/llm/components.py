"""Connected components of a table of links, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetally.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component
    being the smallest node that can be reached.

    Each round hooks every node's neighbours to the smallest of them, first
    those larger than the node, then those smaller; long chains halve, so the
    rounds grow with the logarithm of a component's width.  It ends once the
    links are stars around the smallest nodes.  Each round is stored, so a lost
    executor never takes back more than one."""
    def hook(edges: DataFrame, up: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if up else edges
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        joined = both.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")) if up else joined.where(F.col("b") != F.col("low"))
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        return (out if up else out.unionByName(least.select("a", F.col("low").alias("b")))).where("a <> b").distinct()

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = staged(hook(hook(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
