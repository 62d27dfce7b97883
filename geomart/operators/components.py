"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node with a link.

    ``links`` has bigint columns ``a`` and ``b`` in any order.  Each round
    hangs every node's larger neighbours on its least one, then its smaller
    ones, until all nodes hang directly on one root.  A node's neighbours meet
    only in a grouped minimum and a join, never in one task, and the number of
    rounds grows with the logarithm of the longest path.
    """
    checkpoint_dir(links.sparkSession)
    hung = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = hung.union(hung.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct().checkpoint())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        hung = small.union(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        parents = hung.select(F.col("b").alias("a")).distinct()
        unsettled = (hung.groupBy("a").count().where("count > 1").select("a")
                     .union(hung.join(parents, "a", "left_semi").select("a")))
        if unsettled.isEmpty():
            return hung.select(F.col("a").alias("node"), F.col("b").alias("component"))
