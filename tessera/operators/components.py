"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with the smallest
    node that it reaches.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until only stars are left; the number of
    rounds grows with the logarithm of the longest chain. Neighbourhoods are
    only ever reduced to their minimum, so a node with very many links does not
    gather in one task. Every round is checkpointed to the shared folder.

    Returns ``node``, ``root``. Links from a node to itself and repeated links
    count for nothing; an empty table gives an empty table.
    """
    work_root(links.sparkSession)
    edges = _distinct(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        edges = edges.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = _hang_smaller(_hang_larger(edges))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _distinct(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.union(smallest))
