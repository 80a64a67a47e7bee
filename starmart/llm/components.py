"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links``: a, b (long, not null). Returns node, component; nodes without links don't occur.
    Each round points every node at the smallest neighbour, first among larger nodes, then among
    smaller ones; links shrink to stars in a number of rounds that grows with the logarithm
    of the longest path. Least neighbours are found by partial aggregation, so a hub is no burden.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.union(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        lower = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(lower, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lower.select("a", F.col("least").alias("b")))
        stars = stored(small.where("a > b").distinct(), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
