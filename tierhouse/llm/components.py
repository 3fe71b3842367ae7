"""Distributed and in-memory connected components over an edge list."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tierhouse.llm.runtime import Materializer
from tierhouse.operators.joins import lookup


def connected_components(
    edges: DataFrame, materialize: Materializer, name: str
) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``. All columns are longs.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, then
    continues on the contracted graph. Iterations alternate between ranking by node id, which
    contracts a star centred on its minimum node in one step, and by a reseeded hash, which shrinks
    any graph by a constant factor. The iteration count is therefore logarithmic, even for a chain.
    """
    components = None
    for iteration in count():
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"),
            least(_priority("a", iteration), _priority("b", iteration)).alias("first"),
        )
        mapping = endpoints.groupBy("node").agg(
            F.min("first")["node"].alias("component")
        )
        mapping = materialize(mapping, f"{name}-merged-{iteration}")
        if components is None:
            components = mapping
        else:
            components = materialize(
                _relabel_nodes(components, "component", mapping),
                f"{name}-members-{iteration}",
            )

        edge_metrics = Observation()
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping, edges
        )
        cross_edges = relabeled.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        observed_edges = cross_edges.distinct().observe(
            edge_metrics, F.count("*").alias("links")
        )
        edges = materialize(observed_edges, f"{name}-links-{iteration}")
        if not edge_metrics.get["links"]:
            return components


def propagate_component_min(
    nodes: DataFrame, components: DataFrame, materialize: Materializer
) -> DataFrame:
    """Set each node's ``first`` column to the minimum value in its component."""
    members = materialize(
        nodes.select("node", "first").join(components, "node"), "members"
    )
    component_mins = materialize(
        members.groupBy("component").agg(F.min("first").alias("least")), "firsts"
    )
    node_mins = lookup(members, component_mins, ["component"]).select("node", "least")
    return nodes.join(node_mins, "node", "left").withColumn(
        "first", coalesce("least", "first")
    )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the minimum node id in their component, in memory."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_cross_edge = left != right
        left = left[is_cross_edge]
        right = right[is_cross_edge]
    return roots


def _priority(node_col: str, iteration: int) -> Column:
    rank = xxhash64(lit(iteration), node_col) if iteration % 2 else col(node_col)
    return struct(rank.alias("rank"), col(node_col).alias("node"))


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    mapping: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Replace each node id in ``node_col`` with its component id from ``mapping``, if any."""
    targets = mapping.select(
        col("node").alias(node_col), col("component").alias("target")
    )
    joined = lookup(df, targets, [node_col], sample_from=sample_from)
    return joined.withColumn(node_col, coalesce("target", node_col)).drop("target")
