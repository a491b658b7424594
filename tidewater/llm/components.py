"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that can be reached from it.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and links of a node
    with itself don't matter.  Returns ``node`` and ``root``, one row for each node that
    has a link to another.

    Links are contracted to stars: every node's larger neighbours, then its smaller ones,
    are attached to the least neighbour, until nothing changes.  This takes a number of
    steps that grows with the logarithm of the number of nodes.  Each step uses minima
    and joins only, so a node with very many links is combined before the shuffle, and its
    side of a join can be split.
    """
    stars = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(stars.select("b", "b").distinct())
        state = mark
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select("b", "least")
        stars = saved(small.union(least).toDF("a", "b").distinct())
