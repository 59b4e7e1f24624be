"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.common import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point every node's neighbours at the smallest node around it.

    The large step moves neighbours above the node, the small step those below it and
    the node itself. Minima are taken by aggregation and stored before they are joined back:
    both sides of the join are then shuffled anew, so adaptive execution can split a node
    with very many links.
    """
    if large:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:  # every row already has b < a
        lowest = materialize(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = (links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; a component is named by its smallest node.

    ``links`` has columns ``a`` and ``b``, in any direction, repeated or not. The number
    of steps grows with the logarithm of the longest chain of links.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen = state
        links = materialize(_star(_star(links, large=True), large=False), "links")
