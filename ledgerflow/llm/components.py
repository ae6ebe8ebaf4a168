"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    In each round every node first hands its larger neighbours to the smallest one it
    knows, then its smaller ones. Long chains halve each time, so the number of rounds
    grows with the logarithm of the longest path. Self-links and repeated edges are
    ignored; no edges give no nodes.
    """
    smallest = lambda links: links.groupBy("a").agg(F.min("b").alias("least"))
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        lower = larger.join(smallest(larger), "a")
        edges = checkpointed(lower.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lower.select("a", "least")).distinct())
