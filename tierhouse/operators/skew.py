"""Hot key detection and salting for skewed shuffles.

A key is hot when it has at least half the average number of rows per task, so there are at most
about twice as many hot keys as tasks. Keys are identified by their hash, so null and composite
keys need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tierhouse.operators.sampling import (
    bounded_sample,
    sort_in_spark_order,
    struct_array_literal,
)
from tierhouse.session import get_shuffle_partitions

_SAMPLES_PER_TASK = 100
_HOT_KEY_MIN_SAMPLES = _SAMPLES_PER_TASK // 2
_SAMPLES_PER_SLICE = _SAMPLES_PER_TASK // 5
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Detect hot keys by sampling and return their sorted hashes."""
    counts_df = (
        _sample_rows(df.select(xxhash64(*keys).alias("_group")))
        .groupBy("_group")
        .count()
    )
    return sorted(
        key_hash
        for key_hash, _ in counts_df.where(
            col("count") >= _HOT_KEY_MIN_SAMPLES
        ).collect()
    )


def is_hot_key(keys: Sequence[str | Column], hot_key_hashes: Sequence[int]) -> Column:
    """Return whether a row's key hash is in ``hot_key_hashes``."""
    return xxhash64(*keys).isin(list(hot_key_hashes))


def salt_count(spark: SparkSession) -> int:
    """Return the maximum number of salt values per hot key."""
    return _SALTS_PER_TASK * get_shuffle_partitions(spark)


def salt_of(
    keys: Sequence[str], hot_key_hashes: Sequence[int], num_salts: int
) -> Column:
    """Return a salt in ``[0, num_salts)`` for rows with a hot key, and 0 for all other rows.

    The salt is derived from the input partition ID, so it can separate even identical rows and,
    unlike a random salt, is stable across task retries.
    """
    return when(
        is_hot_key(keys, hot_key_hashes), spark_partition_id() % num_salts
    ).otherwise(0)


def ordered_slice_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column | None:
    """Build a slice ID that range-partitions each hot key's rows into similarly sized slices.

    Within a key, the ID is non-decreasing when sorted by ``order_by``. It is null for keys that
    are not hot. Return ``None`` if there are no hot keys.
    """
    sort_cols = [xxhash64(*keys).alias("_group"), *order_by]
    sort_keys_df = df.select(*sort_cols)
    # These window functions run only on the sample.
    key_window = Window.partitionBy("_group")
    bounds = (
        _sample_rows(sort_keys_df)
        .withColumn("_hits", count("*").over(key_window))
        .withColumn("_position", row_number().over(key_window.orderBy(*order_by)))
        .where(
            f"_hits >= {_HOT_KEY_MIN_SAMPLES} AND _position % {_SAMPLES_PER_SLICE} = 0"
        )
        .select(*sort_keys_df.columns)
        .toArrow()
    )
    if not bounds.num_rows:
        return None
    bounds_array = struct_array_literal(
        sort_in_spark_order(bounds, sort_keys_df.columns), sort_keys_df.schema
    )
    slice_id = _bisect_right(bounds_array, bounds.num_rows, struct(*sort_cols))
    return when(is_hot_key(keys, bounds["_group"].unique().to_pylist()), slice_id)


def _sample_rows(df: DataFrame) -> DataFrame:
    return bounded_sample(
        df, _SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the array elements less than or equal to ``value`` using binary search."""
    strides = [1 << bit for bit in reversed(range(size.bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(
            try_element_at(sorted_array, candidate) <= value, candidate
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)
