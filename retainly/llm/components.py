"""Connected components of a graph given as a table of links.

Every round points each node and its neighbours to the smallest node they
know, first over all links, then over links to smaller nodes. The links turn
into stars whose centre is the component's smallest node, in a number of rounds
that grows with the logarithm of the graph. Each round is written to the shared
folder; links never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainly.llm.common import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``: the smallest node among it and its ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the component's smallest node) of every linked node.

    ``links`` has columns ``a`` and ``b`` of one type; direction, repeats and links of a
    node with itself don't matter. An empty table gives an empty one.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_to_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        nearest = _to_smallest(large)
        small = large.join(nearest, "a").where("b > m").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b"))
        stars = stored(small.unionByName(nearest.select("a", F.col("m").alias("b")))
                       .where("a <> b").distinct(), "links")
