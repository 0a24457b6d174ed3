"""Connected components by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored


def _to_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours (a, b) to the least of them and the node itself."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")))
    linked = links.join(least, "a")
    if keep_larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of edges (a, b), both long.

    component is the least node that can be reached. Neither a node with many
    neighbours nor a long chain is gathered in one task: a round replaces links
    by links to smaller nodes, and the rounds grow as the logarithm of the size.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both_ways = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = stored(_to_least(both_ways, keep_larger=True))
        links = stored(_to_least(larger, keep_larger=False))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
