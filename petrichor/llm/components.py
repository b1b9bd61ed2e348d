"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.session import stored


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (bigint columns ``a``, ``b``) the smallest node it is connected to.

    Each round points all neighbours at the smallest one, first the larger neighbours and then the smaller ones,
    until every component is a star around its smallest node. Rounds are written to the shared folder,
    so a lost executor costs one round at most. Neighbour lists are never gathered: a round takes minima and joins,
    which split a node with very many links. Returns ``node`` and ``root``; nodes without links are not in it.
    """
    def pointed(edges: DataFrame) -> DataFrame:
        low = edges.groupBy("node").agg(F.min("other").alias("least"))
        return edges.join(low, "node").select("node", "other", F.least("node", "least").alias("root"))

    stars, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node <> other").distinct(), None
    while True:
        stars = stored(stars, "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("other").alias("root")).union(stars.select("other", "other")).distinct()
        before = state
        both = stars.union(stars.select("other", "node"))
        large = pointed(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        small = pointed(large.where("node <> other").distinct())
        stars = small.select(F.col("other").alias("node"), "root").union(small.select("node", "root")).where("node <> root").distinct().toDF("node", "other")
