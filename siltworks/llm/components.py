"""Connected components for graphs that consist mostly of stars, such as duplicate clusters."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.session import checkpoint, measured_checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the smallest reachable node.

    Alternates small-star and large-star steps (Kiveris et al., 2014) until every component is a
    star centred on its smallest node. Such a star needs no steps at any size, and a chain needs a
    logarithmic number. Skew from high-degree nodes is handled by partial aggregation and by
    adaptive query execution, which splits skewed partitions in the join between two checkpoints.
    """
    edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for step in cycle((_small_star, _large_star)):
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes, metrics = measured_checkpoint(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("least"), F.max("other").alias("most")
            ),
            unsettled="count_if(least < node AND least < most)",
        )
        labels = nodes.selectExpr("node", "least(node, least) AS component")
        if not metrics["unsettled"]:
            return labels
        edges = checkpoint(step(edges, labels).distinct())


def _small_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(labels.toDF("high", "least"), "high")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(labels.toDF("low", "least"), "low").selectExpr(
        "high", "least AS low"
    )
