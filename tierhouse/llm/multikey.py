"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized over each recursion level."""

import numpy as np

from tierhouse.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort matrix rows and return the sort order and longest common prefix (LCP) array.

    ``lcp[i]`` is the number of leading columns that the ``i``-th sorted row shares with the previous
    row, or 0 for the first row. Each unsorted range is three-way partitioned around a pivot in its
    current column. Only the equal partition advances to the next column, so a common prefix is
    never compared twice. All ranges are partitioned in the same pass.
    """
    num_rows, num_cols = keys.shape
    flat_keys = np.ascontiguousarray(keys).reshape(-1)
    order = np.arange(num_rows)
    lcp = np.full(num_rows, num_cols)
    lcp[:1] = 0
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < num_cols)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        offsets = sizes_to_offsets(sizes)[:-1]
        rows = order[concat_ranges(starts, sizes)]
        values = flat_keys[rows * num_cols + np.repeat(depths, sizes)]
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)

        partitions, partition_starts = [], starts
        for mask, depth_increment in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            partition_sizes = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(partition_starts, partition_sizes)] = rows[
                np.flatnonzero(mask)
            ]
            is_boundary = (partition_sizes > 0) & (partition_starts > starts)
            lcp[partition_starts[is_boundary]] = depths[is_boundary]
            partitions.append(
                (partition_starts, partition_sizes, depths + depth_increment)
            )
            partition_starts = partition_starts + partition_sizes
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order, lcp
