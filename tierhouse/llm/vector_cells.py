"""Cluster similar vectors into cells using hierarchical spherical k-means.

The top-level centroids are fitted on a bounded sample and broadcast. If the corpus needs more
cells, each cell is split recursively using its own centroids, which are fitted on the executors and
distributed with a join. This keeps cell sizes stable as the corpus grows. At each level a vector is
assigned only to its nearest cell, so near-duplicates may fall on opposite sides of a cell boundary.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from tierhouse.llm import arrays
from tierhouse.llm.runtime import Materializer
from tierhouse.operators.joins import lookup

_MAX_DOT_PRODUCTS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class CellIndex:
    """Configuration for assigning vectors to cells.

    One cell is created per ``cell_rows`` distinct vectors. Centroids are fitted for ``rounds``
    iterations on a sample of ``sample_per_cell`` vectors per cell. Each fit uses at most
    ``sample_values`` scalar values, which limits the broadcast size; more cells require more tree
    levels. Each task multiplies two blocks of ``block_rows`` vectors at a time. These settings do
    not affect which similarity edges are found.
    """

    cell_rows: int = 256
    block_rows: int = 1024
    sample_per_cell: int = 16
    sample_values: int = 1 << 24
    rounds: int = 8
    seed: int = 0


def assign_cells(
    nodes_df: DataFrame, min_cosine: float, index: CellIndex, materialize: Materializer
) -> DataFrame:
    """Add a ``cell`` column to a DataFrame with ``node``, ``key`` and ``embedding`` columns.

    Centroids use the most common embedding dimension. Vectors of other dimensions are truncated or
    padded for cell assignment.
    """
    dim_counts_df = nodes_df.groupBy(size("embedding").alias("length")).count()
    most_common = dim_counts_df.orderBy(desc("count"), "length").first()
    if most_common is None:
        return nodes_df.withColumn("cell", lit(0).cast("long"))
    dim, num_vectors = most_common
    tree = _CellTree(index, dim, min_cosine)
    num_leaves = -(-num_vectors // index.cell_rows)
    num_levels = 1
    while tree.most_children**num_levels < num_leaves:
        num_levels += 1
    branching_factor = min(
        math.ceil(num_leaves ** (1 / num_levels)), tree.most_children
    )

    assigned_df = materialize(tree.enter(nodes_df, branching_factor), "top-cells")
    for levels_below in reversed(range(num_levels - 1)):
        sizes_df = materialize(_cell_sizes(assigned_df), f"sizes-{levels_below}")
        reassigned_df = tree.descend(
            assigned_df, sizes_df, index.cell_rows * branching_factor**levels_below
        )
        assigned_df = materialize(reassigned_df, f"cells-{levels_below}")
    return assigned_df


def fit_centroids(
    sample: np.ndarray, num_cells: int, num_iterations: int, min_cosine: float
) -> np.ndarray:
    """Fit spherical k-means on randomly ordered unit vectors. Empty cells keep their centroids.

    Initial centroids that are near-duplicates of an earlier one are dropped. Otherwise a large
    cluster of near-duplicates would be split across many cells, losing the edges between them.
    """
    initial_centroids = sample[:num_cells]
    duplicate_masks = [
        np.tril(
            initial_centroids[chunk] @ initial_centroids.T >= min_cosine,
            chunk.start - 1,
        ).any(axis=1)
        for chunk in _chunk_slices(len(initial_centroids), num_cells)
    ]
    centroids = initial_centroids[~np.concatenate(duplicate_masks)]
    for _ in range(num_iterations):
        labels = [
            (sample[chunk] @ centroids.T).argmax(1)
            for chunk in _chunk_slices(len(sample), num_cells)
        ]
        sums = np.zeros_like(centroids)
        np.add.at(sums, np.concatenate(labels), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def normalize_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Truncate or pad vectors to ``dim`` and L2-normalize them, avoiding overflow and underflow."""
    matrix = arrays.to_padded_matrix(embeddings, dim, 0.0)
    for norm_order in (np.inf, 2):
        norms = np.linalg.norm(matrix, norm_order, axis=1, keepdims=True)
        np.divide(matrix, norms, out=matrix, where=norms > 0)
    return matrix


@dataclass(frozen=True)
class _CellTree:
    """Builds the k-means tree one level at a time."""

    index: CellIndex
    length: int
    min_cosine: float

    @property
    def most_children(self) -> int:
        return max(
            self.index.sample_values // (self.length * self.index.sample_per_cell), 2
        )

    def enter(self, nodes_df: DataFrame, num_cells: int) -> DataFrame:
        """Fit the top-level centroids and assign each node to its nearest cell."""
        sample_df = (
            nodes_df.where(size("embedding") == self.length)
            .orderBy(xxhash64(lit(self.index.seed), "key"))
            .select("embedding")
            .limit(num_cells * self.index.sample_per_cell)
        )
        broadcast_centroids = nodes_df.sparkSession.sparkContext.broadcast(
            self._fit(sample_df.toArrow(), num_cells)
        )

        @arrow_udf("long")
        def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(self._nearest(embeddings, broadcast_centroids.value))

        return nodes_df.withColumn("cell", find_nearest_cell("embedding"))

    def descend(
        self, assigned_df: DataFrame, sizes_df: DataFrame, rows_per_child: int
    ) -> DataFrame:
        """Split every cell and reassign each node to the nearest child of its current cell."""
        rows_per_slice = self.most_children * self.index.sample_per_cell
        sizes_df = sizes_df.withColumns(
            {
                "children": least(
                    ceil(col("homes") / rows_per_child), lit(self.most_children)
                ),
                "slices": ceil(col("homes") / rows_per_slice),
            }
        )
        members_df = lookup(assigned_df, sizes_df, ["cell"], "inner")

        def assign_child_cells(
            nodes_table: pa.Table, centroids_table: pa.Table
        ) -> pa.Table:
            if not nodes_table.num_rows:
                return _build_assignment_table([], [])
            centroids = np.frombuffer(
                centroids_table["centroids"][0].as_py(), np.float32
            )
            embeddings = nodes_table["embedding"].combine_chunks()
            labels = self._nearest(embeddings, centroids.reshape(-1, self.length))
            first_child_id = centroids_table["cell"][0].as_py() * self.most_children
            return _build_assignment_table(
                nodes_table["node"].to_numpy(), first_child_id + labels
            )

        child_assignments_df = (
            members_df.withColumn("slice", pmod(xxhash64("key"), "slices"))
            .select("cell", "slice", "node", "embedding")
            .groupBy("cell", "slice")
            .cogroup(self._children(members_df).groupBy("cell", "slice"))
            .applyInArrow(assign_child_cells, "node long, cell long")
        )
        return assigned_df.drop("cell").join(child_assignments_df, "node")

    def _children(self, members_df: DataFrame) -> DataFrame:
        """Fit child ``centroids`` on a sample of each cell's nodes, replicated for each ``slice``."""

        def fit_child_centroids(sample: pa.Table) -> pa.Table:
            centroids = self._fit(sample.sort_by("draw"), sample["children"][0].as_py())
            cell_row = sample.select(["cell", "slices"]).slice(0, 1)
            return cell_row.append_column("centroids", pa.array([centroids.tobytes()]))

        is_sampled = (
            pmod("draw", "homes") < col("children") * self.index.sample_per_cell
        )
        return (
            members_df.withColumn("draw", xxhash64(lit(self.index.seed), "key", "cell"))
            .where(is_sampled | (col("key") == col("least_key")))
            .groupBy("cell")
            .applyInArrow(
                fit_child_centroids, "cell long, slices long, centroids binary"
            )
            .selectExpr(
                "cell", "centroids", "explode(sequence(0, slices - 1)) AS slice"
            )
        )

    def _fit(self, sample: pa.Table, num_cells: int) -> np.ndarray:
        embeddings = sample["embedding"][
            : num_cells * self.index.sample_per_cell
        ].combine_chunks()
        unit_vectors = normalize_vectors(embeddings, self.length).astype(np.float32)
        return fit_centroids(
            unit_vectors, num_cells, self.index.rounds, self.min_cosine
        )

    def _nearest(self, embeddings: pa.Array, centroids: np.ndarray) -> np.ndarray:
        unit_vectors = normalize_vectors(embeddings, self.length).astype(np.float32)
        chunks = _chunk_slices(len(unit_vectors), len(centroids))
        return np.concatenate(
            [(unit_vectors[chunk] @ centroids.T).argmax(1) for chunk in chunks]
        )


def _cell_sizes(assigned_df: DataFrame) -> DataFrame:
    """Return the node count (``homes``) and minimum key (``least_key``) of each non-empty cell."""
    return assigned_df.groupBy("cell").agg(
        count("*").alias("homes"), F.min("key").alias("least_key")
    )


def _build_assignment_table(node_ids: np.ndarray, cell_ids: np.ndarray) -> pa.Table:
    return pa.table(
        [node_ids, cell_ids], schema=pa.schema({"node": pa.int64(), "cell": pa.int64()})
    )


def _chunk_slices(num_rows: int, num_centroids: int) -> list[slice]:
    """Return row slices whose dot products with ``num_centroids`` vectors fit in memory."""
    chunk_size = max(_MAX_DOT_PRODUCTS_PER_CHUNK // num_centroids, 1)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
