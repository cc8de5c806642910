"""Connected components of large graphs, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.context import checkpoint

MAX_ROUNDS = 60


def _hook_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node, and the node, to the smallest among them.

    With ``both_ways`` only larger neighbours are linked anew, else only the
    smaller ones; alternating the two keeps components and shrinks paths.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    hooked = edges.join(least, "high")
    if both_ways:
        linked = hooked.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        linked = hooked.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low")))
    return linked.filter("high > low").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reached) of every node with a neighbour.

    Edges with a null end and loops are ignored. Every round is written to the
    shared folder, so a lost executor costs at most one round, and nothing but
    two sums per round reaches the driver.
    """
    edges = checkpoint(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                       .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).filter("high > low").distinct(), "edges")
    print_of = [F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))]
    before = edges.agg(*print_of).first()
    for _ in range(MAX_ROUNDS):
        edges = checkpoint(_hook_to_smallest(_hook_to_smallest(edges, True), False), "edges")
        now = edges.agg(*print_of).first()
        if now == before:
            roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)
        before = now
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
