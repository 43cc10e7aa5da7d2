"""Connected components of links between rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from barflow.llm.texts import restartable


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for every linked node; a component is named after its smallest node.

    Each pass points nodes at the smallest node they know of, first upwards
    and then downwards (large star, small star), and halves long chains.  Only
    minima are aggregated, so a node with very many links is combined before
    it is shuffled; adaptive execution splits its join.
    """
    edges = restartable(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), "least"), F.struct("u", "least"))).alias("e"))
        edges = restartable(small.select(F.col("e.u").alias("u"), F.col("e.least").alias("v")).where("u > v").distinct())
