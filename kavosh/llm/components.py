"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavosh.session import stage


def _toward_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``least``, the smallest of u and its neighbours.

    A merge join, as every step would else leave a broadcast table in the driver's memory.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least.hint("merge"), "u").select("u", "v", F.least("u", "m").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach (node, component).

    ``links`` has two columns of node ids.  Nodes hand their neighbours to the
    smallest one in turns: first the larger neighbours, then the smaller ones.
    Every component becomes a star around its smallest node in a number of
    steps that grows with the logarithm of the graph.
    """
    a, b = links.columns
    edges = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct(),
                  "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        larger = _toward_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = _toward_least(larger)
        edges = stage(smaller.select(F.col("v").alias("u"), F.col("least").alias("v"))
                      .union(smaller.select("u", "least")).filter("u <> v").distinct(), "links")
