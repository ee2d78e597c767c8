"""Connected components of a link table, found by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self-links
    do not matter. Returns ``node``, ``component`` for each node that is not
    itself the smallest of its component; an unlinked node has no row.

    Each pass hangs all neighbours of a node on the smallest of them, first
    the larger neighbours, then the smaller ones. A component shrinks to a
    star in a number of passes that grows with the logarithm of its size. No
    step gathers a node's neighbours: minima are combined before the shuffle.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
             .distinct())
    edges = written(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"),
                                              F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), "node").alias("low"))
        hung = (both.where("component > node").join(lowest, "node")
                .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct())
        lowest = hung.groupBy("node").agg(F.min("component").alias("low"))
        edges = (hung.join(lowest, "node")
                 .select(F.when(F.col("component") == F.col("low"), F.col("node"))
                         .otherwise(F.col("component")).alias("node"),
                         F.col("low").alias("component"))
                 .distinct())
        edges = written(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
