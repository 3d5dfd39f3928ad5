"""Connected components of a link table, by alternating star contractions.

Every pass points each node's neighbours at the smallest node among them. Passes repeat
until nothing changes, which takes about the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripscope.llm.staging import Staging


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction. large: repoint greater neighbours; else smaller ones and the node itself."""
    if large:
        both = links.union(links.select("parent", "node"))
        low = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("low"))
        moved = both.where("parent > node").join(low, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    else:
        low = links.groupBy("node").agg(F.min("parent").alias("low"))
        moved = links.join(low, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).union(low)
    return moved.where("node > parent").distinct()


def connected_components(staging: Staging, links: DataFrame) -> DataFrame:
    """Links (a, b) of longs to (node, root): the smallest node that each linked node reaches, roots included.

    Nodes that no link joins to another node, and links with a NULL end, are left out.
    """
    state = staging.write(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct(),
        "links")
    seen = None
    while True:
        digest = state.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if digest == seen:
            roots = state.select(F.col("parent").alias("node")).distinct()
            return state.union(roots.select("node", "node")).toDF("node", "root")
        seen = digest
        after = staging.write(_star(_star(state, True), False), "links")
        staging.drop(state)
        state = after
