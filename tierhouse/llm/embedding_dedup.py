"""Near-duplicate vector detection using spherical k-means and blockwise cosine similarity.

Identical vectors are first deduplicated into one node, and each node is assigned to its nearest
cell (see ``vector_cells``). Nodes are sorted by cell and packed into blocks. Within a block, each
cell's vectors are bounded by a spherical cap: a centre and an angular radius. A vector is compared
with every cap that could contain a near duplicate, so no match is missed. Without tight clusters,
few caps are pruned and the runtime is quadratic. Tasks return only match counts and spanning edges,
never the full set of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    cos,
    count,
    exists,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    zip_with,
)

from tierhouse.llm import arrays
from tierhouse.llm.components import (
    connected_components,
    local_connected_components,
    propagate_component_min,
)
from tierhouse.llm.rows import fingerprint, dedup_sort_key
from tierhouse.llm.runtime import Materializer, configure_workers, stored, workspace
from tierhouse.llm.vector_cells import CellIndex, assign_cells, normalize_vectors
from tierhouse.operators.joins import lookup

_BLOCK_SCHEMA = """
    block long, length int, nodes binary, copies binary, units binary,
    caps array<struct<start: long, stop: long, centre: array<double>, radius: double>>
"""
_SPHERICAL_CAP_TYPE = pa.struct(
    dict(
        start=pa.int64(),
        stop=pa.int64(),
        centre=pa.list_(pa.float64()),
        radius=pa.float64(),
    )
)
# Added to the maximum match angle so that floating-point error never prunes a candidate cap.
_TOLERANCE = 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, index: CellIndex = CellIndex()
) -> DataFrame:
    """Match all rows whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether
    that is its own id). Similarity uses double precision, and identical vectors always match.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match. Null ids sort last. Duplicate rows match each
    other. Other columns are ignored, and empty input returns an empty result.
    """
    spark = vectors.sparkSession
    configure_workers(spark)
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = coalesce(
        is_finite & exists(vector, lambda value: value != 0), lit(False)
    )
    keyed_df = vectors.select(
        "vec_id",
        "embedding",
        fingerprint(vector).alias("key"),
        is_valid.alias("usable"),
    )
    valid_df = keyed_df.where("usable")
    with workspace(spark, "embedding-dedup") as materialize:
        nodes = valid_df.groupBy("key").agg(
            F.min(dedup_sort_key(col("vec_id"), lit(0))).alias("first"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        matches = materialize(
            _compare_blocks(nodes, min_cosine, index, materialize), "found"
        )
        edges = matches.where("node != root").selectExpr("node AS a", "root AS b")
        results_by_key = (
            propagate_component_min(
                nodes,
                connected_components(edges, materialize, "components"),
                materialize,
            )
            .join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .selectExpr(
                "key",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "first.id AS component_id",
            )
        )
        results_by_key = stored(results_by_key, "vector-classes")
    valid_results = lookup(valid_df, results_by_key, ["key"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_results = keyed_df.where("NOT usable").selectExpr("vec_id", "0L", "vec_id")
    return valid_results.union(invalid_results).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def fit_centroids(
    sample: np.ndarray, num_cells: int, num_iterations: int
) -> np.ndarray:
    """Fit spherical k-means on shuffled unit vectors. Empty cells keep their previous centroid."""
    centroids = sample[:num_cells].copy()
    for _ in range(num_iterations):
        nearest = np.concatenate(
            [(batch @ centroids.T).argmax(1) for batch in _parts(sample, num_cells)]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _compare_blocks(
    nodes: DataFrame, min_cosine: float, index: CellIndex, materialize: Materializer
) -> DataFrame:
    """Return each matched node's match count (``links``) and ``root`` per tile (block pair)."""
    max_angle = math.acos(min(max(min_cosine, -1), 1)) + _TOLERANCE

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low_block, high_block in zip(batch["low"], batch["high"]):
                yield _compare_tile(low_block, high_block, min_cosine, max_angle)

    sorted_nodes = (
        assign_cells(nodes.drop("first"), min_cosine, index, materialize)
        .withColumn("length", size("embedding"))
        .orderBy("length", "cell", "key")
    )
    blocks = materialize(
        sorted_nodes.mapInArrow(partial(_pack_blocks, index.block_rows), _BLOCK_SCHEMA),
        "blocks",
    )
    low_df, high_df = (
        blocks.select(struct("*").alias(side)) for side in ("low", "high")
    )
    join_condition = expr(
        "low.block <= high.block AND low.length = high.length"
    ) & _caps_within_angle(max_angle)
    # The nested loop join rereads materialized blocks; a shuffle would write a copy for every tile.
    tiles = low_df.join(high_df.hint("shuffle_replicate_nl"), join_condition)
    return tiles.mapInArrow(compare_tiles, "node long, links long, root long")


def _pack_blocks(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted nodes into blocks of at most ``block_rows`` vectors of the same dimension."""
    for batch in batches:
        for start, stop in _iter_run_bounds(batch["length"]):
            for block_start in range(start, stop, block_rows):
                yield _build_block(
                    batch[block_start : min(block_start + block_rows, stop)]
                )


def _build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack nodes into one row with a spherical cap per cell. The first node id is the block id."""
    unit_vectors = normalize_vectors(batch["embedding"], batch["length"][0].as_py())
    caps = []
    for start, stop in _iter_run_bounds(batch["cell"]):
        total = unit_vectors[start:stop].sum(axis=0)
        centre = (
            total / norm
            if (norm := np.linalg.norm(total)) > _TOLERANCE
            else unit_vectors[start]
        )
        radius = math.acos(np.clip((unit_vectors[start:stop] @ centre).min(), -1, 1))
        caps.append(
            {"start": start, "stop": stop, "centre": centre.tolist(), "radius": radius}
        )
    return pa.record_batch(
        {
            "block": batch["node"][:1],
            "length": batch["length"][:1],
            "nodes": [batch["node"].to_numpy().tobytes()],
            "copies": [batch["copies"].to_numpy().tobytes()],
            "units": [unit_vectors.tobytes()],
            "caps": pa.array([caps], pa.list_(_SPHERICAL_CAP_TYPE)),
        }
    )


def _iter_run_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    return pairwise(arrays.run_offsets(arrays.run_starts(values.to_numpy())).tolist())


def _caps_within_angle(max_angle: float) -> Column:
    """Check whether any cap of block ``low`` is within ``max_angle`` of any cap of ``high``."""

    def is_within_angle(low_cap: Column, high_cap: Column) -> Column:
        cosine = aggregate(
            zip_with(low_cap["centre"], high_cap["centre"], mul), lit(0.0), add
        )
        angle = low_cap["radius"] + high_cap["radius"] + max_angle
        return (angle >= math.pi) | (cosine >= cos(angle))

    return exists(
        "low.caps", lambda x: exists("high.caps", lambda y: is_within_angle(x, y))
    )


def _compare_tile(
    low_block: pa.StructScalar,
    high_block: pa.StructScalar,
    min_cosine: float,
    max_angle: float,
) -> pa.RecordBatch:
    """Compare each cap's vectors with the other block's vectors within ``max_angle`` of the cap."""
    blocks = (
        [low_block]
        if low_block["block"] == high_block["block"]
        else [low_block, high_block]
    )
    nodes, row_counts = (
        np.concatenate(
            [np.frombuffer(block[name].as_buffer(), np.int64) for block in blocks]
        )
        for name in ("nodes", "copies")
    )
    low_vectors, high_vectors = (
        np.frombuffer(block["units"].as_buffer()).reshape(-1, block["length"].as_py())
        for block in (low_block, high_block)
    )
    pairs = []
    for cap in low_block["caps"].as_py():
        angles = np.arccos(np.clip(high_vectors @ cap["centre"], -1, 1))
        candidates = np.flatnonzero(angles <= cap["radius"] + max_angle)
        is_match = (
            low_vectors[cap["start"] : cap["stop"]] @ high_vectors[candidates].T
            >= min_cosine
        )
        left, right = np.divmod(np.flatnonzero(is_match), len(candidates))
        pairs.append(
            (left + cap["start"], candidates[right] + len(nodes) - len(high_vectors))
        )
    left, right = map(np.concatenate, zip(*pairs))
    upper_triangle = left < right
    nodes, unique_idx, inverse = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    left = inverse[left[upper_triangle]]
    right = inverse[right[upper_triangle]]
    row_counts = row_counts[unique_idx]

    match_counts = np.bincount(left, row_counts[right], len(nodes)).astype(np.int64)
    match_counts += np.bincount(right, row_counts[left], len(nodes)).astype(np.int64)
    roots = nodes[local_connected_components(len(nodes), left, right)]
    return pa.record_batch(
        {"node": nodes, "links": match_counts, "root": roots}
    ).filter(match_counts > 0)
