"""Connected components of a link table by alternating star contractions.

Each round links every node to the smallest node it knows, first among larger neighbours and then among smaller
ones.  The graph turns into stars around each component's smallest node in a number of
rounds that grows with the logarithm of its size.  No component is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.sources.stage import stage


def _parents(links: DataFrame) -> DataFrame:
    """Smallest and largest parent (low, high) of every node; a node without one is its own."""
    each = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("up")), F.struct(F.col("b").alias("node"), F.col("b").alias("up")))
    return links.select(F.inline(each)).groupBy("node").agg(F.min("up").alias("low"), F.max("up").alias("high"))


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: node and component, its smallest node.

    links has two long columns a and b in either order; repeated links and links to oneself do no harm.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    # In a graph of stars, no node has two parents.
    while not _parents(links).where("low < high").isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        far = stage(far, "links")
        near = far.groupBy("a").agg(F.min("b").alias("m"))
        moved = far.join(near, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        links = stage(moved, "links")
    return _parents(links).select("node", F.col("low").alias("component"))
