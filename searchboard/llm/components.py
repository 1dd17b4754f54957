"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchboard.session import checkpoint_root


def kept(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def component_ids(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b), for each node that has links.

    Every round hangs nodes under smaller neighbours, first the larger ones,
    then the smaller ones; the number of rounds grows with the logarithm of
    the longest path. Links to the node itself and repeated links do no harm.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.col("node")).alias("least"))
        large = both.where("up > node").join(least, "node").select(F.col("up").alias("node"), F.col("least").alias("up")).distinct()
        top = large.groupBy("node").agg(F.min("up").alias("least"))
        hung = large.join(top, "node")
        small = hung.where("up <> least").select(F.col("up").alias("node"), F.col("least").alias("up")).unionByName(top.select("node", F.col("least").alias("up")))
        edges = kept(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("up").alias("component"))
        state = now
