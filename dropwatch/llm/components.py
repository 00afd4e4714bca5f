"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``(a, b)``; nodes that are connected have one root.

    Each round gives a node the smallest root among its neighbours and then the root of that root, so
    the number of rounds follows the logarithm of the longest path rather than its length.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select("node", "root", F.least("root", "near").alias("low"))
        up = lower.select(F.col("node").alias("at"), F.col("low").alias("above"))
        new = lower.join(up, F.col("low") == F.col("at")).select("node", F.col("root").alias("old"), F.least("low", "above").alias("root"))
        new = stage(new, "roots")
        roots = new.select("node", "root")
        if new.where("old != root").isEmpty():
            return roots
