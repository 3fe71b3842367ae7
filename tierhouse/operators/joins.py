"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tierhouse.operators.key_filter import split_by_bloom_filter
from tierhouse.operators.skew import (
    find_hot_key_hashes,
    is_hot_key,
    salt_count,
    salt_of,
)

_SMALL_ROWS, _SMALL_BYTES = 100_000, 10 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is high after filters, joins and aggregations."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(summary_df: DataFrame, max_rows: int = _SMALL_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow summary and broadcast it if it is within the row and byte limits.

    Spark cannot tell at planning time that an aggregate of a large table is tiny, and would
    shuffle the other side of the join before finding out. A larger summary is returned unchanged.
    """
    head = summary_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > _SMALL_BYTES:
        return summary_df
    return broadcast(summary_df.sparkSession.createDataFrame(head, summary_df.schema))


def prefilter_by_keys(
    rows: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in ``batch_df``. A large batch may leave false positives.

    Apply this before a shuffle so that the shuffle cost scales with the batch, not the table.
    """
    if not fits_broadcast(batch_df):
        return split_by_bloom_filter(rows, batch_df, keys)[0]
    return rows.join(broadcast(batch_df.select(*keys)), list(keys), "left_semi")


def within_ranges_of(
    rows: DataFrame, batch_df: DataFrame, key: str, ranges: int = 32
) -> DataFrame:
    """Filter rows to a few ``key`` ranges that cover the batch's non-null keys.

    Unlike a join, this predicate is pushed down to the scan, which skips row groups and pages if
    the table is sorted by the key. Fewer or more tightly clustered batch keys mean less I/O.
    """
    batch_keys_df = batch_df.select(key).repartitionByRange(ranges, key)
    by_partition = batch_keys_df.withColumn("_share", spark_partition_id()).groupBy(
        "_share"
    )
    bounds = by_partition.agg(F.min(key), F.max(key)).collect()
    range_predicates = (col(key).between(low, high) for _, low, high in bounds)
    return rows.where(reduce(or_, range_predicates, lit(False)))


def lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a dimension (``left``, ``inner``, ``left_semi`` or ``left_anti``).

    A small dimension is broadcast. Otherwise hot keys, including null, are salted across all
    tasks, and only their dimension rows are replicated per salt. Hot key detection evaluates
    ``rows``; pass ``sample_from`` to use a cheaper DataFrame with the same keys instead.
    """
    keys = list(keys)
    if fits_broadcast(dim_df):
        return rows.join(broadcast(dim_df), keys, how)
    hot_key_hashes = find_hot_key_hashes(
        rows if sample_from is None else sample_from, keys
    )
    if not hot_key_hashes:
        return rows.join(dim_df, keys, how)

    num_salts = salt_count(rows.sparkSession)
    salted_df = rows.withColumn("_salt", salt_of(keys, hot_key_hashes, num_salts))
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    max_salt = when(is_hot_key(cast_keys, hot_key_hashes), num_salts - 1).otherwise(0)
    salted_dim_df = dim_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(salted_dim_df, [*keys, "_salt"], how).drop("_salt")


def sparse_lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left ``lookup`` optimized for a dimension that matches few rows.

    Most unmatched rows skip the shuffle even if the dimension is too large to broadcast. In that
    case both sides are evaluated more than once, so they should be cheap to read.
    """
    if fits_broadcast(dim_df):
        return lookup(rows, dim_df, keys)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, dim_df, keys)
    sample_source_df = rows if sample_from is None else sample_from
    return union_all(
        [
            lookup(candidates_df, dim_df, keys, sample_from=sample_source_df),
            unmatched_df,
        ]
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two DataFrames on ``keys``, treating nulls as equal."""
    join_key = struct(*keys)
    keyed_df = right_df.withColumn("_keys", join_key).drop(*keys)
    return (
        left_df.withColumn("_keys", join_key).join(keyed_df, "_keys", how).drop("_keys")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_join_aggregates(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join aggregates that share the same grouping keys, using a single shuffle."""
    if len(dfs) == 1:
        return dfs[0]
    unioned_df = union_all(dfs)
    value_cols = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
