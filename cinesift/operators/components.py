"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import work_root


def components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node that each node of ``links (a, b)`` reaches.

    Nodes point to a parent, at first themselves. In each pass a node and its parent move below the
    smallest grandparent among the node's neighbours, and the node moves up to its own grandparent, so
    the passes grow with the logarithm of a component's width. Every step is a join or a minimum with
    partial aggregation; no component is ever gathered in one place.
    """
    work_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    parents = both.select(F.col("a").alias("node")).distinct().withColumn("parent", F.col("node"))
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = parents.join(above, "parent")
        near = (both.join(known.select(F.col("node").alias("b"), "grand"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("grand").alias("near")))
        moves = known.join(near, "node")
        lower = (moves.select("node", F.least("near", "grand").alias("lower"))
                 .union(moves.select("parent", "near")).groupBy("node").agg(F.min("lower").alias("lower")))
        after = parents.join(lower, "node").select(
            "node", F.least("parent", "lower").alias("parent"), F.col("parent").alias("was")).checkpoint()
        parents = after.select("node", "parent")
        if after.where("parent != was").isEmpty():
            return parents.withColumnRenamed("parent", "component")
