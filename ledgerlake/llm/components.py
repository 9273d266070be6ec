"""Connected components of a graph kept in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two columns of the same ordered type; direction, repeats and self-links don't matter.
    Each turn joins every node's neighbours to its smallest neighbour, first the larger ones, then
    the smaller ones, until only links to the smallest node are left.  The
    number of turns grows with the logarithm of the longest path.  A node with many links is only ever aggregated or joined, never gathered.
    """
    a, b = links.columns
    now = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    state = now.select(mark).first()[0]
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        now = written(small.union(least.select("a", F.col("to").alias("b"))).distinct(), "links")
        before, state = state, now.select(mark).first()[0]
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select(F.col("b"), F.col("b")).distinct())
