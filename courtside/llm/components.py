"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import WorkTables


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node that it reaches.

    Returns (node, component). Alternates two rounds until nothing changes:
    each node hands its smallest neighbour to its larger neighbours, then to
    its smaller ones. Every round is an aggregate and a join on the node, so a
    node with very many links is split over tasks, and the number of rounds
    grows with the logarithm of the graph's size.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    edges, before = work.save(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")
        )
        following = work.save(smaller.select("e.u", "e.v").filter("u != v").distinct())
        work.drop(edges)
        edges = following
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    nodes = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
