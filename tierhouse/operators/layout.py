"""File layout utilities: compaction, Z-ordering, range partitioning and hash bucketing."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tierhouse.operators.joins import estimate_size_bytes, lookup
from tierhouse.operators.sampling import (
    bounded_sample,
    sort_in_spark_order,
    struct_array_literal,
)
from tierhouse.operators.skew import salt_count, salt_of
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources import catalog, files
from tierhouse.sources.frames import create_local_dataframe
from tierhouse.sources.tables import FolderTable

ROWS_PER_FILE = 1_000_000

_MIN_FILE_BYTES = 1 << 20
_FULL_FILE_BYTES = 128 << 20
_BYTES_PER_BUCKET = 1 << 30
_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16
_MIN_Z_BITS, _MAX_Z_BITS = 4, 12
_POINTS_PER_CELL = 200
_PLACE_IN_FILES = ("_metadata.file_path", "_metadata.row_index")

_log = logging.getLogger(__name__)


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan's partitions to produce well-sized output files without a shuffle.

    If the table is too small for one full file per core, prefer smaller files over idle cores.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(num_cores, math.ceil(size_bytes / _MIN_FILE_BYTES))
    return df.coalesce(max(1, usable_cores, math.ceil(size_bytes / _FULL_FILE_BYTES)))


def coalesce_small_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce cached shuffle partitions, which Spark does not coalesce regardless of size."""
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_FILE)
    )
    return df.coalesce(num_tasks) if num_tasks < get_shuffle_partitions(spark) else df


@dataclass(frozen=True)
class CompactionResult:
    """A table's data file counts before and after compaction."""

    files_before: int
    files_after: int


def compact(table: FolderTable, rows_per_file: int = ROWS_PER_FILE) -> CompactionResult:
    """Rewrite partitions that have an oversized file or more than twice their target file count.

    Each output file gets its own task, so a skewed partition is spread across many tasks.
    """
    stored = table.read()
    files_before = len(stored.inputFiles())
    file_counts = _find_partitions_to_compact(stored, table.partition, rows_per_file)
    if not file_counts:
        return CompactionResult(files_before, files_before)

    allocations = zip(
        file_counts, file_counts.values(), accumulate(file_counts.values(), initial=0)
    )
    allocations_df = create_local_dataframe(
        table.spark, allocations, f"{table.partition} string, _files int, _first int"
    )
    to_compact_df = stored.where(col(table.partition).isin(*file_counts))
    hashed_df = to_compact_df.withColumn("_hash", _row_hash(to_compact_df))
    compacted_df = lookup(
        hashed_df, allocations_df, [table.partition], "inner"
    ).repartitionById(
        sum(file_counts.values()), expr("int(_first + pmod(_hash, _files))")
    )
    table.replace_partitions(
        compacted_df.select(*stored.columns), maxRecordsPerFile=rows_per_file
    )
    return CompactionResult(files_before, len(table.read().inputFiles()))


def zorder(
    rows: DataFrame, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Partition rows along a Z-order curve to enable file skipping on any of ``columns``.

    A row's Z-value interleaves one bit from each column, and each bit splits the current cell at
    its sample median. Cells therefore have even row counts regardless of skew or correlation, and
    each becomes one partition. If the table needs more files than the bounded sample supports, it
    is further range-partitioned along the curve. ``rows`` is evaluated several times, so it
    should be a plain scan.
    """
    row_count = rows.count()
    num_bits = min(max(_ceil_log2(row_count / rows_per_file), _MIN_Z_BITS), _MAX_Z_BITS)
    # The tiebreaker allows splitting rows that have equal values in all Z-order columns.
    keyed_df = rows.withColumn("_tie", _row_hash(rows))
    sort_keys_df = keyed_df.select(*columns, "_tie")
    sample = bounded_sample(
        sort_keys_df, _POINTS_PER_CELL << num_bits, row_count
    ).toArrow()
    if not sample.num_rows:
        return rows

    keyed_df = keyed_df.withColumn("_z", lit(0))
    num_bits = min(num_bits, sample.num_rows.bit_length() - 1)
    for bit in range(num_bits):
        sort_cols = list(
            dict.fromkeys([columns[bit % len(columns)], *sort_keys_df.columns])
        )
        sample, medians = _split_at_medians(sample, 1 << bit, sort_cols)
        key_schema = StructType([sort_keys_df.schema[name] for name in sort_cols])
        in_upper_half = (
            struct(*sort_cols) >= struct_array_literal(medians, key_schema)[col("_z")]
        )
        keyed_df = keyed_df.withColumn("_z", col("_z") * 2 + in_upper_half.cast("int"))
    if (num_files := math.ceil(row_count / rows_per_file)) > 1 << num_bits:
        clustered_df = keyed_df.repartitionByRange(
            num_files, "_z", *columns, "_tie"
        ).drop("_tie")
    else:
        clustered_df = keyed_df.drop("_tie").repartitionById(1 << num_bits, "_z")
    return clustered_df.sortWithinPartitions(*columns).drop("_z")


def range_index(value: Column, bounds: Sequence) -> Column:
    """Return the zero-based index of the range containing ``value``. Lower bounds are inclusive."""
    return sum((when(value >= bound, 1).otherwise(0) for bound in bounds), lit(0))


def bucket_count(rows: DataFrame) -> int:
    """Return a power-of-two bucket count that targets at most about 1 GB per bucket."""
    num_buckets = 1 << _ceil_log2(estimate_size_bytes(rows) / _BYTES_PER_BUCKET)
    if num_buckets > _MAX_BUCKETS:
        _log.warning(
            "Using %d buckets of about %d GB", _MAX_BUCKETS, num_buckets // _MAX_BUCKETS
        )
    return min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS)


def bucket_id(key: str, num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row in a table bucketed by ``key``."""
    return pmod(F.hash(key), lit(num_buckets))


def write_bucketed(
    rows: DataFrame,
    table: FolderTable,
    key: str,
    num_buckets: int,
    hot_key_hashes: Sequence[int] = (),
) -> DataFrame:
    """Overwrite a table with rows bucketed by ``key``, and return it as read from the catalog.

    Joins and aggregations on the key then avoid a shuffle. Hot keys, and any bucket that Spark
    considers too large, are written by multiple tasks, each producing its own file.
    """
    partition_cols = [table.partition] if table.partition else []
    routing_cols = {
        "_bucket": bucket_id(key, num_buckets),
        "_salt": salt_of([key], hot_key_hashes, salt_count(table.spark)),
    }
    rebalanced_df = (
        rows.withColumns(routing_cols)
        .hint("rebalance", *partition_cols, *routing_cols)
        .drop(*routing_cols)
    )
    catalog.check_name_available(table.spark, table.name, table.path)
    writer = rebalanced_df.write.option(
        "path", files.qualify_path(table.spark, table.path)
    )
    writer.bucketBy(num_buckets, key).saveAsTable(
        table.name, "parquet", "overwrite", table.partition
    )
    return table.spark.table(table.name)


def _find_partitions_to_compact(
    stored: DataFrame, partition: str, rows_per_file: int
) -> dict[str, int]:
    """Return the target file count for each partition that needs compaction."""
    file_stats_df = stored.groupBy(partition, "_metadata.file_path").count()
    partition_stats_df = file_stats_df.groupBy(partition).agg(
        ceil(F.sum("count") / rows_per_file).alias("needed"),
        count("*").alias("files"),
        (F.max("count") > rows_per_file).alias("oversized"),
    )
    to_compact_df = partition_stats_df.where("oversized OR files > 2 * needed")
    return dict(to_compact_df.select(partition, "needed").collect())


def _row_hash(rows: DataFrame) -> Column:
    """Return a per-row hash that, unlike a random value, is deterministic across task retries.

    File scans hash the file path and row index, which distinguishes even duplicate rows without
    reading any data columns. Other DataFrames hash all columns and the partition ID.
    """
    try:
        rows.select(*_PLACE_IN_FILES)
    except AnalysisException:
        return xxhash64(*rows.columns, spark_partition_id())
    return xxhash64(*_PLACE_IN_FILES)


def _split_at_medians(
    sample: pa.Table, num_cells: int, sort_cols: Sequence[str]
) -> tuple[pa.Table, pa.Table]:
    """Sort within ``num_cells`` equal slices, and return the sorted sample and the slice medians.

    A subsequent call with twice as many cells operates on the halves of these slices.
    """
    half_ids = np.arange(sample.num_rows) * 2 * num_cells // sample.num_rows
    with_cell_ids = sample.append_column("_cell", pa.array(half_ids // 2))
    sorted_sample = sort_in_spark_order(with_cell_ids, ["_cell", *sort_cols]).select(
        sort_cols
    )
    return sorted_sample, sorted_sample.take(
        np.searchsorted(half_ids, np.arange(1, 2 * num_cells, 2))
    )


def _ceil_log2(value: float) -> int:
    """Return ``ceil(log2(value))``, or 0 if ``value`` is at most 1."""
    return (max(1, math.ceil(value)) - 1).bit_length()
