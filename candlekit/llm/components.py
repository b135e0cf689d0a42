"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.config import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b), where root is its component's smallest
    node.

    Alternates two steps until nothing changes: tie a node's larger neighbours to its
    smallest one, then its smaller neighbours. Both keep components whole and end in stars
    after about log(n) turns. Each turn reads only minima and joins, so a node with very many
    neighbours does not gather in one task.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = links.distinct().checkpoint(), None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        state = found
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        met = links.join(least, "a")
        links = met.select("a", F.col("least").alias("b")).union(
            met.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct().checkpoint()
