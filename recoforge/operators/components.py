"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoforge.operators.ranking import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every node with a link; the component is its smallest node.

    Every node points to a smaller or equal node of its component. In each
    round nodes, and what they point to, take over the smallest grandparent of
    their neighbours, so long chains shrink by more than half. No group of
    links is ever gathered in one place: minima are pre-aggregated.
    """
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    edges = materialize(edges.union(edges.select("v", "u")).where("u != v").distinct())
    state = materialize(edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
                        .select("node", F.least("node", "low").alias("parent")))
    while True:
        up = state.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        tree = state.join(up, "parent")
        near = (edges.join(tree.select(F.col("node").alias("v"), F.col("grand").alias("low")), "v")
                .groupBy(F.col("u").alias("node")).agg(F.min("low").alias("low")))
        tree = materialize(tree.join(near, "node"))
        offers = (tree.select("node", F.least("low", "grand").alias("low"))
                  .union(tree.select("parent", "low")).groupBy("node").agg(F.min("low").alias("low")))
        new = materialize(state.join(offers, "node")
                          .select("node", F.least("parent", "low").alias("parent"), (F.col("low") < F.col("parent")).alias("moved")))
        state = new.select("node", "parent")
        if new.where("moved").isEmpty():
            return state.select("node", F.col("parent").alias("component"))
