"""Flatten parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from tierhouse.operators.joins import lookup, union_all
from tierhouse.sources.frames import materialize


def flatten_hierarchy(nodes_df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return each node's ``key``, its root ancestor (``top``) and its ``depth`` from that root.

    A node is a root if its parent is null or missing from ``nodes_df``. ``top`` and ``depth`` are
    null for nodes that are part of a cycle or lead into one.

    Uses pointer jumping: each iteration replaces a node's pointer with its ancestor's, doubling
    the distance, so a chain of length n takes about log2(n) iterations. Only unresolved nodes are
    rewritten.
    """
    node_keys_df = nodes_df.select(
        col(key).alias("ancestor"), lit(True).alias("_known")
    )
    edges_df = nodes_df.select(
        col(key).alias("node"), col(parent_col).alias("ancestor")
    )
    pointers_df = lookup(edges_df, node_keys_df, ["ancestor"]).selectExpr(
        "node",
        "if(_known, ancestor, node) AS ancestor",
        "if(_known, 1, 0) AS depth",
        "_known IS NULL AS at_top",
    )
    resolved_dfs = []
    while True:
        observation = Observation()
        metrics = expr("count_if(at_top) AS arrived"), expr(
            "count_if(NOT at_top) AS climbing"
        )
        pointers_df = materialize(
            pointers_df.observe(observation, *metrics), "hierarchy"
        )
        resolved_dfs.append(pointers_df.where("at_top"))
        unresolved_df = pointers_df.where("NOT at_top")
        # Depths are contiguous, so if an iteration resolves no nodes, only cycles remain.
        if not (observation.get["arrived"] and observation.get["climbing"]):
            break
        pointers_df = _jump_pointers(
            unresolved_df, union_all([*resolved_dfs, unresolved_df])
        )

    rooted_df = union_all(resolved_dfs).selectExpr("node", "ancestor AS top", "depth")
    return union_all([rooted_df, unresolved_df.select("node")]).withColumnRenamed(
        "node", key
    )


def _jump_pointers(unresolved_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    next_hop_df = pointers_df.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, at_top) AS onward"
    )
    return lookup(unresolved_df, next_hop_df, ["ancestor"]).selectExpr(
        "node", "onward.ancestor", "depth + onward.depth AS depth", "onward.at_top"
    )
