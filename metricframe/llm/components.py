"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.llm.common import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b); the label is the smallest node reachable.

    Each round moves every node to its smallest neighbour and keeps the edges that still join
    different nodes. A component's smallest node never moves, so all others end there; the number of
    nodes falls at least as fast as in a tournament. Neighbours are only ever reduced to their
    minimum, so a hub with many edges is no burden.
    """
    labels = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "component-moves")
        if labels is None:
            labels = moves
        else:
            m = moves.select(F.col("node").alias("label"), F.col("label").alias("to"))
            labels = stored(labels.join(m, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "component-labels")
        a, b = (moves.select(F.col("node").alias(c), F.col("label").alias(f"{c}_to")) for c in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").filter("a_to <> b_to")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "component-edges")
        if edges.isEmpty():
            return labels
