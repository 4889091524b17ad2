"""Connected components of a graph of 64-bit ids, without gathering any component.

Every round links each node to its smallest neighbour, follows those links to
their ends by doubling, and replaces the nodes by these ends. Edges within a
component vanish, and at least half of the nodes that still have edges do. All
steps are joins and grouped minimums; each round's tables are stored in the
shared checkpoint folder, so plans stay short and a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Nulls never link. Repeated edges, either direction and loops do no harm.
    """
    edges = stored(_tidy(edges), "edges")
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("end")).limit(0)
    first = True
    while not edges.isEmpty():
        ends = _ends(edges)
        if first:
            labels, first = ends, False
        else:
            moved = ends.select(F.col("node").alias("end"), F.col("end").alias("further"))
            labels = labels.join(moved, "end", "left").select("node", F.coalesce("further", "end").alias("end"))
            labels = stored(labels, "labels")
        a = ends.select(F.col("node").alias("a"), F.col("end").alias("new_a"))
        b = ends.select(F.col("node").alias("b"), F.col("end").alias("new_b"))
        merged = edges.join(a, "a").join(b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = stored(_tidy(merged), "edges")
    return labels.withColumnRenamed("end", "component")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _ends(edges: DataFrame) -> DataFrame:
    """``(node, end)``: where each node comes out by always going to its smallest neighbour, while that is smaller."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    steps = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("end"))
    steps = stored(steps, "steps")
    while True:
        # Nodes that are their own end lead nowhere further.
        onward = steps.where("node != end").select(F.col("node").alias("end"), F.col("end").alias("further"))
        doubled = steps.join(onward, "end", "left").select(
            "node", F.coalesce("further", "end").alias("end"), F.col("further").isNotNull().alias("moved")
        )
        doubled = stored(doubled, "steps")
        steps = doubled.drop("moved")
        if doubled.where("moved").isEmpty():
            return steps
