"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from crashlens.llm.words import written


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root: every node of the links (columns a and b) with the smallest node that it can reach.

    Each round first links all neighbours of a node to the smallest of them, then
    does so for its smaller neighbours only, until all nodes of a component hang on
    one root. The number of rounds grows with the logarithm of the longest chain.
    Every round is written to the session's checkpoint folder.
    """

    def stars(edges: DataFrame) -> DataFrame:
        own = Window.partitionBy("a")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.withColumn("least", F.least("a", F.min("b").over(own))).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.withColumn("least", F.min("b").over(own)).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        return small.where("a != b").distinct()

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, summary(edges)
    while now != before:
        edges = written(stars(edges))
        before, now = now, summary(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
