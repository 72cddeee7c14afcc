"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.text import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node of the edges `a, b`; a component is named by its least node.

    In each round every node takes the least name among itself and its
    neighbours, then the name its name has taken. Names jump ahead that way, so
    the rounds grow with the logarithm of a component's diameter. Each round is
    written to the shared folder; only the number of changes comes back.
    """
    both = materialized(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    names = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    while True:
        names = materialized(names, "component-names")
        near = both.join(names.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        closer = names.join(near.withColumnRenamed("a", "node"), "node").select("node", "component", F.least("component", "near").alias("near"))
        ahead = names.select(F.col("node").alias("near"), F.col("component").alias("ahead"))
        moved = materialized(
            closer.join(ahead, "near").select("node", F.least("near", "ahead").alias("component"), (F.least("near", "ahead") < F.col("component")).alias("_moved")), "component-moves"
        )
        if not moved.where("_moved").limit(1).count():
            return names
        names = moved.drop("_moved")
