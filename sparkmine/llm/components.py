"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the smallest node
    of the component.

    Each round links the larger neighbours of every node to its smallest neighbour, then
    the smaller ones. Rounds end when every component is a star around its root; their
    number grows with the logarithm of the longest path. Each round is saved.
    """
    stars = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        stars = saved(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least.select("a", "m")).distinct(), "edges")
    return stars.toDF("node", "root").union(stars.select("b", "b").distinct())
