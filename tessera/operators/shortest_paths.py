"""Betweenness: the share of shortest paths that pass through each node (Brandes, 2001).

All sources advance at the same time, one link per round, so the number of rounds is the
length of the longest shortest path, not the number of nodes.  The state has one row per pair of
nodes with a path: meant for graphs like airport networks, with few nodes and many trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def betweenness(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, betweenness) of every non-null end of ``edges``; repeats and self-loops add nothing.

    For each ordered pair of other nodes with a path, a node gets the share of the pair's
    shortest paths that pass through it; ends of a path get nothing.
    """
    links = stored(edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("at"), F.col(dst).alias("to")).distinct(), "links")
    nodes = stored(edges.select(F.explode(F.array(src, dst)).alias("id")).where("id IS NOT NULL").distinct(), "nodes")

    # Forward: the nodes first reached in each round, with the number of shortest paths to them.
    layers = [nodes.select(F.col("id").alias("source"), F.col("id").alias("at"), F.lit(1.0).alias("paths"))]
    seen = layers[0].select("source", "at")
    while True:
        reached = layers[-1].join(links, "at").groupBy("source", F.col("to").alias("at")).agg(F.sum("paths").alias("paths"))
        layer = stored(reached.join(seen, ["source", "at"], "left_anti"), "layer")
        if layer.isEmpty():
            break
        layers.append(layer)
        seen = seen.union(layer.select("source", "at"))

    # Backward: a node passes on its own end of the path and what lies beyond it, by shares.
    shares, beyond = [], layers[-1].withColumn("share", F.lit(0.0))
    for layer in layers[-2:0:-1]:
        each = beyond.select("source", F.col("at").alias("to"), ((1 + F.col("share")) / F.col("paths")).alias("each"))
        passed = (layer.join(links, "at").join(each, ["source", "to"])
                  .groupBy("source", "at").agg(F.sum(F.col("paths") * F.col("each")).alias("share")))
        beyond = stored(layer.join(passed, ["source", "at"], "left").withColumn("share", F.coalesce("share", F.lit(0.0))), "shares")
        shares.append(beyond.select(F.col("at").alias("id"), "share"))
    total = nodes.withColumn("share", F.lit(0.0))
    for part in shares:
        total = total.unionByName(part)
    return total.groupBy("id").agg(F.sum("share").alias("betweenness"))
