"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for edges with columns ``a`` and ``b``.

    Every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing changes; the number of rounds grows
    with the logarithm of the largest component. Nodes without an edge are not
    in the result.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while before != (now := _summary(edges)):
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = stored(_hand_over(_hand_over(both, larger=True), larger=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
    moved = edges.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        moved = moved.select("b", "to").union(moved.select("a", "to")).toDF("a", "b")
    return moved.where("a != b").distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
