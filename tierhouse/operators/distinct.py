"""Exact distinct counts over many overlapping groups, without replicating rows per group."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, inline, lit, sort_array, struct

from tierhouse.sources.frames import materialize

# Approximate number of (cell set, group) pairs that each task deduplicates.
PAIRS_PER_TASK = 500_000


def count_distinct_overlapping(
    rows: DataFrame,
    member: str,
    cell: Sequence[str],
    assign_groups: Callable[[DataFrame], DataFrame],
    group: Sequence[str],
    name: str,
) -> DataFrame:
    """Count distinct ``member`` values, including null, in groups defined as sets of cells.

    ``assign_groups`` expands a row with the ``cell`` columns into one row per ``group`` containing
    that cell, such as its subtotals or the users with access to it.

    Each member is first aggregated to the set of cells it occurs in (``_footprint``), whose size
    is bounded by the number of cells regardless of row count. Members with the same cell set
    belong to the same groups, so only distinct cell sets are assigned, each with its member count.
    The sets are materialized to scratch storage and repartitioned by their exploded size, because
    Spark would otherwise size partitions by the much smaller unexploded data.
    """
    cell_struct = struct(*cell) if cell else struct(lit(0))
    cell_set = sort_array(collect_set(cell_struct)).alias("_footprint")
    cell_sets_df = (
        rows.groupBy(member)
        .agg(cell_set)
        .groupBy("_footprint")
        .agg(count("*").alias("_members"), F.min(member).alias("_first_member"))
    )
    cell_sets_df = materialize(cell_sets_df, "footprints")

    def explode_to_groups(df: DataFrame) -> DataFrame:
        cells_df = df.select("_first_member", "_members", inline("_footprint"))
        return assign_groups(cells_df).select("_first_member", "_members", *group)

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        num_cores, math.ceil(explode_to_groups(cell_sets_df).count() / PAIRS_PER_TASK)
    )
    # _first_member identifies a cell set, so partitioning by it lets distinct() avoid a shuffle.
    pairs_df = explode_to_groups(
        cell_sets_df.repartition(num_tasks, "_first_member")
    ).distinct()
    return pairs_df.groupBy(*group).agg(F.sum("_members").alias(name))
