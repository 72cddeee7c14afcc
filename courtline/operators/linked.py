"""Groups of linked nodes, each kind of node apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.materialize import written


def linked_groups(links: DataFrame, by: str, a: str, b: str) -> DataFrame:
    """`by, node, group_id` for every node of the links `a - b` within each `by`; a group is named by its least node.

    In each round a node takes the least name among its own, its neighbours' and
    that of the node it is named after, so the rounds grow with the logarithm of
    a group's diameter. Links are read in both directions.
    """
    one_way = links.select(by, F.col(a).alias("node"), F.col(b).alias("near"))
    both = written(one_way.union(one_way.select(by, "near", "node")).distinct(), "links")
    names = both.groupBy(by, "node").agg(F.least("node", F.min("near")).alias("group_id"))
    while True:
        names = written(names, "groups")
        near = both.join(names.withColumnRenamed("node", "near"), [by, "near"]).groupBy(by, "node").agg(F.min("group_id").alias("_near"))
        ahead = names.select(by, F.col("node").alias("group_id"), F.col("group_id").alias("_ahead"))
        moved = written(names.join(near, [by, "node"]).join(ahead, [by, "group_id"]).select(
            by, "node", F.least("_near", "_ahead").alias("_new"), "group_id"), "moves")
        if not moved.where("_new < group_id").limit(1).count():
            return names
        names = moved.select(by, "node", F.col("_new").alias("group_id"))
