"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b), where root is the least node it can reach.

    Union-find as joins: each pass hangs a node's neighbours below the least node
    near it, first the larger neighbours and then the smaller ones, until every
    node hangs directly below its root.  The number of passes grows with the
    logarithm of a chain's length, and a node with very many links is only
    aggregated and joined, never gathered.
    """
    trees = saved(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        state = trees.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return trees
        before = state
        both = trees.union(trees.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        up = both.join(least, "node").filter(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node")
        trees = saved(least.select("node", F.col("least").alias("root")).union(
            down.filter("root != least").select(F.col("root"), F.col("least"))).distinct())
