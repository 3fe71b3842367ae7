"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tierhouse.operators.joins import null_safe_join

# 2^14 registers take at most 16 KB and have a standard error of 0.8 percent.
_HLL_PRECISION = 14
# A frequent-items sketch with m slots has a count error below 3.5 / m of the total row count.
_SLOTS_PER_HEAVY_HITTER = 20
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
_DOUBLE_PRECISION_DIGITS = 15


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch."""
    # Hashing first makes the sketch count the empty string, which it would otherwise skip.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_PRECISION)


def merged_distinct_estimate(sketch_col: str) -> Column:
    """Merge stored HyperLogLog sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``row_count`` and approximate percentiles of a decimal column for each group.

    ``quantiles`` maps output column names to fractions. Each percentile is a value in the group.
    """
    estimates = percentile_approx(column, list(quantiles.values()), _RANK_ACCURACY)
    result_df = df.groupBy(*group_cols).agg(
        expr("count(*) AS row_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )

    # The sketch stores doubles, so join back to recover decimals that exceed double precision.
    # File statistics can rule out such values without a full scan.
    limit = 10 ** (_DOUBLE_PRECISION_DIGITS - df.schema[column].dataType.scale)
    high_precision_df = df.where(~col(column).between(-limit, limit))
    if high_precision_df.isEmpty():
        return result_df
    lookup_df = high_precision_df.groupBy(
        *group_cols, col(column).cast("double").alias("_double")
    ).agg(F.min(column).alias("_original"))
    for name in quantiles:
        keyed_df = result_df.withColumn("_double", col(name).cast("double"))
        joined_df = null_safe_join(keyed_df, lookup_df, [*group_cols, "_double"])
        result_df = joined_df.withColumn(name, coalesce("_original", name)).select(
            *result_df.columns
        )
    return result_df


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Find each column's values, including null, in at least a ``threshold`` fraction of rows.

    There are no false negatives, the frequency error is below ``threshold / 4``, and no value with
    a frequency below ``threshold / 2`` is returned. Only the sketches are shuffled, regardless of
    cardinality.
    """
    top_k = math.ceil(2 / threshold)
    max_tracked = math.ceil(_SLOTS_PER_HEAVY_HITTER / threshold)
    top_k_exprs = [
        struct(
            lit(name).alias("column_name"),
            expr(f"approx_top_k(string(`{name}`), {top_k}, {max_tracked}) AS frequent"),
        )
        for name in columns
    ]
    counts_df = df.agg(
        count("*").alias("total_rows"), array(*top_k_exprs).alias("found")
    )
    return (
        counts_df.selectExpr("total_rows", "inline(found)")
        .selectExpr(
            "column_name", "inline(frequent) AS (key_value, approx_rows)", "total_rows"
        )
        .where(col("approx_rows") >= col("total_rows") * (0.75 * threshold))
    )


def profile_text(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile text columns by group: null, blank and approximate distinct counts, max length."""
    profile_exprs = [
        struct(
            lit(name).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count_if(`{name}` IS NULL) AS null_rows"),
            expr(f"count_if(trim(`{name}`) = '') AS blank_rows"),
            expr(f"max(length(`{name}`)) AS max_length"),
            hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in columns
    ]
    profiles_df = df.groupBy(*group_cols).agg(array(*profile_exprs).alias("_profiles"))
    return profiles_df.select(*group_cols, inline("_profiles"))
