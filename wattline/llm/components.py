"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.staging import Staging


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the least node among them.

    ``larger`` takes the neighbours above the node, else the node and those below it.
    The least neighbour is a map-side combined minimum, so a node with a third of all
    links is no hot group, only the large side of a join that Spark may split."""
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = links.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    below = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame, staging: Staging, name: str, most: int | None = None) -> DataFrame:
    """(node, component) of every node that has a link; component is its least node.

    ``links`` has two long columns. Rounds of hanging larger and then smaller
    neighbours on the least one end when every tree is a star, after a number of
    rounds that grows with the logarithm of the longest chain. After ``most`` rounds the
    work stops early: nodes with one component are then connected, but not all
    connected nodes have one component yet."""
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before, k = staging.keep(links, f"{name}-0"), None, 0
    while True:
        if k == most:
            return links.union(links.select("b", "b")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before, k = seen, k + 1
        stars = _toward_least(_toward_least(links, True).where("a <> b").distinct(), False)
        links = staging.keep(stars.where("a <> b").distinct(), f"{name}-{k}")
        staging.drop(f"{name}-{k - 1}")
