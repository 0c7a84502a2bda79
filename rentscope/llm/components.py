"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.batches import stored


def components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b), the smallest node it is connected to: node, component.

    Each round ties the larger neighbours of every node to its smallest neighbour, then does
    the same with the smaller ones. The graph shrinks to stars in about log(nodes) rounds.
    """

    def tie(graph: DataFrame, larger: bool) -> DataFrame:
        sides = [graph.select(F.col("b").alias("u"), F.col("a").alias("v"))]  # b > a
        if larger:
            sides.append(graph.select(F.col("a").alias("u"), F.col("b").alias("v")))
        near = sides[0].unionByName(sides[1]) if larger else sides[0]
        least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        tied = near.join(least, "u")
        moved = tied.where("v > u").select("m", "v") if larger else tied.where("v > m").select("m", "v").union(least.select("m", "u"))
        return moved.toDF("a", "b").where("a < b").distinct()

    graph = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "graph")
    before = None
    while True:
        state = graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return graph.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                graph.select("a", "a").distinct()
            )
        before = state
        graph = stored(tie(tie(graph, larger=True), larger=False), "graph")
