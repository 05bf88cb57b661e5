"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (columns a, b), component being the
    smallest node reachable.

    Each round hangs all larger neighbours of a node on its smallest neighbour, then all
    smaller ones, until every component is a star around its smallest node. Only edges are
    kept, at most as many as there were links, and minima are combined before the shuffle.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    done = False
    while not done:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        edges = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a").where("b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = stored(edges, "edges")
        # Stars: no node hangs on two others, and none that hangs on another holds any itself.
        ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
                .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))))
        done = (ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
                .where("hangs + holds > 1").isEmpty())
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
