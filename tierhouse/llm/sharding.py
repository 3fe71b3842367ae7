"""Uniformly shuffle rows into shards of exact size, using only DataFrame operations.

Follows Sanders (1998) and Gustedt (2003). Rows start in source partitions of known size. A
communication matrix, sampled from the hypergeometric distribution induced by a uniform
permutation, specifies how many rows each source sends to each target partition. Each source
permutes its rows and distributes them according to its row of the matrix, and each target permutes
the rows it receives. A target is a contiguous range of slots within one shard, so no task has to
hold an entire shard.

The matrix is quadratic in the number of partitions, so there may be more tasks than partitions:
each source and target is split into *subpartitions*, one per task. Randomly assigning rows to
subpartitions and permuting each one permutes the whole partition (Rao, 1961), and requires only
one row count per task.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    from_json,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    transform,
    when,
    xxhash64,
)

from tierhouse.llm.hypergeometric import draw, even_sizes
from tierhouse.llm.rows import (
    hot_key_salt,
    row_fingerprint,
    unwrap_columns,
    wrap_columns,
)
from tierhouse.session import get_shuffle_partitions


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, matrix_side: int = 1024
) -> DataFrame:
    """Shuffle rows into shards whose sizes differ by at most one, with the larger shards first.

    Adds a zero-based ``shard`` ID and ``slot``, a contiguous zero-based index within the shard,
    overwriting existing columns with those names. The work is distributed across all of the
    session's shuffle partitions. The communication matrix is embedded in the query plan as a
    literal and has at most ``matrix_side`` sources and ``max(matrix_side, num_shards)`` targets.

    All randomness derives from the seed and the row contents, so task retries and reruns with the
    same number of shuffle partitions give the same result regardless of input partitioning. Nulls
    are treated as ordinary values, and each duplicate row gets its own slot. If there are fewer
    rows than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_tasks = get_shuffle_partitions(df.sparkSession)
    num_subpartitions = -(-num_tasks // matrix_side)
    num_sources = -(-num_tasks // num_subpartitions)
    keyed_df = wrap_columns(df, key=row_fingerprint(df))
    salted_hash = xxhash64(lit(seed), "key", hot_key_salt(keyed_df, "key"))
    source_df = keyed_df.withColumn(
        "sender", pmod(salted_hash, lit(num_sources * num_subpartitions)).cast("int")
    )

    sender_counts = _count_rows_per_task(
        source_df, "sender", num_sources * num_subpartitions
    ).reshape(num_sources, num_subpartitions)
    total_rows = int(sender_counts.sum())
    targets_per_shard = max(num_sources // num_shards, 1)
    target_sizes = np.concatenate(
        [even_sizes(n, targets_per_shard) for n in even_sizes(total_rows, num_shards)]
    )
    matrix = sample_communication_matrix(sender_counts.sum(axis=1), target_sizes, seed)

    # A row's receiver depends only on its permuted index ("ticket"), so the rows per receiver
    # can be counted without reading the data.
    num_receivers = len(target_sizes) * num_subpartitions
    indices_df = df.sparkSession.range(total_rows).toDF("ticket")
    receiver_counts = _count_rows_per_task(
        _with_target_task(indices_df, matrix, num_subpartitions, seed),
        "receiver",
        num_receivers,
    )
    receiver_counts = receiver_counts.reshape(num_shards, -1)
    slot_offsets = _long_array_literal(
        np.cumsum(receiver_counts, axis=1) - receiver_counts
    )

    permuted_df = _with_permuted_index(
        source_df.repartitionById(sender_counts.size, "sender"), sender_counts, seed
    )
    shuffled_df = _with_target_task(
        permuted_df, matrix, num_subpartitions, seed
    ).repartitionById(num_receivers, "receiver")
    receiver_window = Window.partitionBy("receiver").orderBy(
        xxhash64(lit(seed), "ticket"), "ticket"
    )
    return unwrap_columns(
        shuffled_df,
        shard=floor(col("receiver") / (targets_per_shard * num_subpartitions)).cast(
            "int"
        ),
        slot=slot_offsets[col("receiver")] + _position(receiver_window),
    )


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each file holds a sorted, contiguous range of slots. A shard's files are numbered in slot order.
    """
    sharded_df = assign_shards(df, num_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample the number of rows a uniform permutation moves from each source to each target."""
    rng = np.random.default_rng(seed)
    remaining_capacity = np.array(target_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(remaining_capacity)), np.int64)
    for source, size in enumerate(source_sizes):
        matrix[source] = draw(rng, remaining_capacity, int(size))
        remaining_capacity -= matrix[source]
    return matrix


def _count_rows_per_task(df: DataFrame, task_col: str, num_tasks: int) -> np.ndarray:
    """Return an array of row counts indexed by task ID."""
    counts = np.zeros(num_tasks, np.int64)
    for task_id, count in df.groupBy(task_col).count().collect():
        counts[task_id] = count
    return counts


def _with_permuted_index(
    df: DataFrame, sender_counts: np.ndarray, seed: int
) -> DataFrame:
    """Permute each source and add ``ticket``, a zero-based global row index in source order.

    A source's subpartitions are interleaved round-robin. Duplicate rows share a subpartition, so
    they would stay clustered if the subpartitions were concatenated.
    """
    duplicate_window = Window.partitionBy("sender", "key").orderBy("sender")
    sender_window = Window.partitionBy("sender").orderBy(
        xxhash64("key", "sender", "repeat", lit(seed)), "key", "repeat"
    )
    ranked_df = df.withColumn("repeat", _position(duplicate_window))
    ranked_df = ranked_df.withColumn("rank", _position(sender_window))

    num_subpartitions = sender_counts.shape[1]
    sender_sizes = _long_array_literal(sender_counts)
    source_sizes = sender_counts.sum(axis=1)
    sender, rank = col("sender"), col("rank")
    source = floor(sender / num_subpartitions).cast("int")
    subpartition = sender % num_subpartitions
    preceding_counts = transform(
        F.slice(sender_sizes, source * num_subpartitions + 1, num_subpartitions),
        lambda size, i: least(size, rank + (i < subpartition).cast("long")),
    )
    source_offset = _long_array_literal(np.cumsum(source_sizes) - source_sizes)[source]
    permuted_index = aggregate(preceding_counts, source_offset, lambda acc, x: acc + x)
    input_changed_error = raise_error(
        "The rows changed after they were counted; store them first"
    )
    return ranked_df.withColumn(
        "ticket",
        when(rank < sender_sizes[sender], permuted_index).otherwise(
            input_changed_error
        ),
    )


def _with_target_task(
    df: DataFrame, matrix: np.ndarray, num_subpartitions: int, seed: int
) -> DataFrame:
    """Add ``receiver``, the destination task for each ``ticket``.

    The target is found by binary search over the matrix's cumulative sum, and the subpartition is
    chosen by hash.
    """
    cumulative_counts = _long_array_literal(np.cumsum(matrix))
    num_cells = lit(matrix.size)
    strides = [1 << bit for bit in reversed(range(matrix.size.bit_length()))]

    def binary_search_step(position: Column, stride: Column) -> Column:
        candidate = least(position + stride, num_cells)
        return when(
            cumulative_counts[candidate - 1] <= col("ticket"), candidate
        ).otherwise(position)

    target = aggregate(lit(strides), lit(0), binary_search_step) % matrix.shape[1]
    subpartition = pmod(
        xxhash64("ticket", lit(seed), lit(num_subpartitions)), lit(num_subpartitions)
    )
    return df.withColumn(
        "receiver", (target * num_subpartitions + subpartition).cast("int")
    )


def _position(window: Window) -> Column:
    return row_number().over(window).cast("long") - 1


def _long_array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.reshape(-1).tolist())), "array<long>")
