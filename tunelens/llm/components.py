"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.tables import saved


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each left node with its smallest right node; written, so that the next join can split a node with many edges."""
    return saved(edges.groupBy("a").agg(F.min("b").alias("least")), "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one in its neighbourhood."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(_smallest_neighbour(both), "a").filter("b > a")
    return linked.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    linked = edges.join(_smallest_neighbour(edges), "a")
    others = linked.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionAll(linked.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that ``edges`` (a, b) links to a smaller one.

    ``component`` is the smallest node reachable. Loops and repeated edges are
    allowed. Every round is written to the shared folder; the number of rounds
    grows with the logarithm of the longest path.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, before = saved(_small_star(_large_star(edges)), "edges"), state
