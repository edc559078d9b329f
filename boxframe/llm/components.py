"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import StoredSteps


def connected_components(links: DataFrame) -> DataFrame:
    """Components of ``links`` (a, b: longs, in any direction): one row for each
    linked node, as node and component, the smallest node that it can reach.

    Each round hangs a node's larger neighbours, then its smaller ones, on its
    smallest neighbour, which keeps the components and flattens them to stars in
    a number of rounds that grows with the logarithm of their size."""
    steps = StoredSteps("links")
    edges = steps.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    print_of = [F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))]
    before = None
    while (now := tuple(edges.agg(*print_of).first())) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = (both.join(least, F.col("a") == F.col("u")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        hung = large.join(small, F.col("a") == F.col("u"))
        edges = steps.store(hung.select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                       .select("e.a", "e.b").where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
