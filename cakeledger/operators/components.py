"""Connected components of an edge table, by alternating star contractions.

Every step is two aggregations and joins over the edges, whatever the size of a
component; a node with very many edges is reduced map-side and its join partition can
be split at run time. No edge passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.session import remove_step, write_step


def _point_to_minimum(edges: DataFrame) -> DataFrame:
    """Both star steps: first larger neighbours, then smaller ones, move to the minimum."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.filter("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct())
    root = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(root, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(root.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Nodes without edges are absent. Self-loops and repeated or reversed edges are allowed.
    """
    nodes = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    seen = None
    current, path = write_step(nodes.distinct(), "components")
    while True:
        # Two equal sums in a row: nothing moved, and every edge leads to its component's minimum.
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        (current, path), past = write_step(_point_to_minimum(current), "components"), path
        remove_step(edges.sparkSession, past)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
