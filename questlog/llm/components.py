"""Connected components of a large graph, by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.sources.workspace import materialise


def _hung(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """The edges' far ends, each hung from the smallest node that its near end knows."""
    return edges.join(minima, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``edges`` but the roots.

    ``edges`` has two columns of numbers.  Each round hangs the larger
    neighbours of a node, then the smaller ones, from the smallest neighbour.
    The rounds grow with the logarithm of the graph, and a node with very many
    edges only ever contributes a minimum.
    """
    u, v = edges.columns
    edges = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u != v").distinct()
    edges = materialise(spark, edges, "component-edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        minima = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("least"))
        larger = _hung(both.where("v > u"), minima).distinct()
        minima = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = _hung(larger, minima).union(minima).distinct()
        edges = materialise(spark, smaller, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
