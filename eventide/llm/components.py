"""Connected components of a link table, found on the cluster by joining and aggregating links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replaces each node's links by links from its neighbours to the smallest of the neighbourhood.

    With ``larger_only`` every neighbour above the node is moved and each link is seen
    from both ends; otherwise a node moves the smaller ends of its links, and itself.
    The smallest is a partial aggregate joined back, so a node with very many links is
    spread over tasks by the join.
    """
    seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = seen.join(lowest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids, one row (node, component) for every node with a link.

    ``component`` is the smallest node reachable. Nodes without links, nulls and links
    of a node with itself give no row. The rounds end when a round changes no link;
    each is cut from its history by a checkpoint in the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("ok"))
    links = links.where("ok").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        links = _toward_smallest(_toward_smallest(links, larger_only=True), larger_only=False).checkpoint()
