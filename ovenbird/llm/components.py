"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm.storage import saved


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node connected with it, for all nodes of the edges (a, b).

    Every round links each node's larger neighbours, then its smaller ones, to its smallest neighbour
    (large-star and small-star), so the graph turns into stars within a logarithmic number of rounds.
    """
    edges = saved(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        new = saved(spark, small.where("a != b").distinct(), "component-edges")
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            break
        edges = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("class")).distinct())
