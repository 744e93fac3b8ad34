"""Connected components of a graph held in a DataFrame.

Each round sends every node to the neighbour (or itself) that comes first in
a fresh random order, and keeps the edges between the nodes so reached.
Edges shrink by a constant factor on average whatever the graph's shape, so
long chains and hubs alike end after a number of rounds that grows with the
logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of `edges` (columns a, b); component is its smallest node.

    Edges may repeat and count in both directions. Edges with a null end and
    edges from a node to itself link nothing and are ignored, so a node
    without another edge has no row.
    """
    ends = edges.where("a <> b")
    left = saved(ends.select("a", "b").union(ends.select("b", "a")).distinct(), "edges")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        order = lambda node: F.struct(F.xxhash64(node, F.lit(len(steps))).alias("rank"), F.col(node).alias("to"))
        first = left.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a"))).alias("first"))
        step = saved(first.select(F.col("a").alias("node"), F.col("first.to").alias("to")), "component-step")
        steps.append(step)
        to_a, to_b = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        left = left.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
        left = saved(left.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("a").alias("component"))
    ends_at = steps.pop()
    while steps:
        later = ends_at.toDF("to", "end")
        ends_at = steps.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    ends_at = saved(ends_at, "component-ends")
    smallest = ends_at.groupBy("to").agg(F.min("node").alias("component"))
    return ends_at.join(smallest, "to").select("node", "component")
