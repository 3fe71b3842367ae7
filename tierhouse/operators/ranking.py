"""Ranking and top-k operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    when,
    xxhash64,
    zeroifnull,
)

from tierhouse.operators.joins import null_safe_join
from tierhouse.operators.skew import salt_count

# Each log-scale band spans 1% of its values' magnitude, so 18,000 cover all 38-digit decimals.
_BANDS_PER_E_FOLD = 100


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    dense: bool = True,
) -> DataFrame:
    """Rank rows by a numeric column, descending, within groups of any size. Nulls are not ranked.

    The rank is 1 plus the number of greater distinct values or, if ``dense`` is false, of rows
    with a greater value. Ties are aggregated first. Distinct values are then ranked in parallel
    within narrow log-scale bands and offset by the total weight of the higher bands. Ranks are
    joined back on a salted key, so tied rows do not skew a single task either.
    """
    band = floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_E_FOLD)
    salted_df = df.withColumn(
        "_share", pmod(xxhash64("*"), lit(salt_count(df.sparkSession)))
    )
    partial_counts_df = salted_df.groupBy(*keys, value_col, "_share").agg(
        count("*").alias("_rows")
    )
    weights_df = (
        partial_counts_df.groupBy(*keys, value_col)
        .agg((lit(1) if dense else F.sum("_rows")).alias("_weight"))
        .withColumn("_band", band)
    )
    band_keys = [*keys, "_band"]
    band_offsets_df = (
        weights_df.groupBy(*band_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(*band_keys, _weight_above(keys, "_band").alias("_above_band"))
    )
    value_offsets_df = weights_df.withColumn(
        "_above_level", _weight_above(band_keys, value_col)
    )
    rank = when(isnotnull(value_col), expr("_above_band + _above_level + 1"))
    ranks_df = null_safe_join(value_offsets_df, band_offsets_df, band_keys).select(
        *keys, value_col, rank.alias(output_col)
    )
    salted_ranks_df = null_safe_join(
        partial_counts_df.drop("_rows"), ranks_df, [*keys, value_col]
    )
    return null_safe_join(
        salted_df, salted_ranks_df, [*keys, value_col, "_share"]
    ).drop("_share")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group or, with ``keep_ties``, the top ``k`` dense ranks.

    Spark applies the limit both before and after the shuffle, so a large group shuffles only the
    top rows from each input partition.
    """
    rank = dense_rank() if keep_ties else row_number()
    ranked_df = df.withColumn(
        output_col, rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(output_col) <= k)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows overall, numbered from 1."""
    return with_row_number(df.orderBy(*order_by).limit(k), order_by, output_col)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number. This runs in a single task, so ``df`` should be small."""
    return df.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))


def _weight_above(keys: Sequence[str], column: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(desc(column))
    return zeroifnull(
        F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
