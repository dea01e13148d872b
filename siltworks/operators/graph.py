"""Iterative algorithms over undirected graphs, given as edges (`a`, `b`).

Every iteration ends in a reliable checkpoint, so plans stay short and a lost executor costs one
iteration. Joins run between checkpoints, which lets adaptive query execution (AQE) split the
skewed partitions caused by high-degree nodes.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from siltworks.operators.keyed import first_per_key
from siltworks.session import checkpoint, measured_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node that has a neighbour.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): in each iteration, every node merges into whichever of itself and its
    neighbours has the lowest hash. The graph shrinks by a constant factor on average, so even a
    long chain takes a logarithmic number of iterations.
    """
    edges, edge_count = _checkpoint_edges(edges)
    mappings = []
    while edge_count:
        seed = len(mappings)
        mapping = checkpoint(
            first_per_key(
                _symmetrize_edges(edges).selectExpr(
                    "a AS node", "explode(array(a, b)) AS component"
                ),
                ["node"],
                [f"xxhash64(component, {seed})", "component"],
                ["component"],
            )
        )
        mappings.append(mapping)
        edges, edge_count = _checkpoint_edges(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .selectExpr("new_a AS a", "new_b AS b")
        )
    if not mappings:
        return edges.toDF("node", "component")
    return reduce(_relabel, reversed(mappings))


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    normalized, metrics = measured_checkpoint(normalized, edges="count(*)")
    return normalized, metrics["edges"]


def _relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
    return earlier.join(
        later.toDF("component", "final"), "component", "left"
    ).selectExpr("node", "coalesce(final, component) AS component")


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `node`, `steps` and `source` for every node that can reach a source node.

    Runs a multi-source breadth-first search, breaking ties by the lowest source. A node's
    neighbours can only be in the previous, same or next layer, so only the last two layers are
    checked for visited nodes.
    """
    edges = checkpoint(_symmetrize_edges(edges).distinct().toDF("node", "neighbour"))
    layers = [
        checkpoint(
            sources.selectExpr("node", "node AS source", "0 AS steps").distinct()
        )
    ]
    for steps in count(1):
        neighbours = (
            layers[-1]
            .join(edges, "node")
            .selectExpr("neighbour AS node", "source", f"{steps} AS steps")
        )
        candidates = reduce(DataFrame.unionByName, layers[-2:], neighbours)
        nearest = first_per_key(
            candidates, ["node"], ["steps", "source"], ["source", "steps"]
        )
        layer, metrics = measured_checkpoint(
            nearest.where(f"steps = {steps}"), nodes="count(*)"
        )
        if not metrics["nodes"]:
            break
        layers.append(layer)
    return reduce(DataFrame.unionByName, layers)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
