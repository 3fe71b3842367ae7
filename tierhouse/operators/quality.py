"""Table-level data quality checks that count failing rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from tierhouse.operators.joins import fits_broadcast, full_join_aggregates


@dataclass(frozen=True)
class RowCheck:
    """Row-level check. A row fails if the ``fails`` predicate is true."""

    name: str
    fails: Column


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check. All nulls fail, as do duplicates after a value's first occurrence."""

    name: str
    column: str

    def count(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return the ``failed_rows`` count for each group."""
        failed_count = F.count("*") - count_distinct(self.column)
        return df.groupBy(*group_cols).agg(failed_count.alias("failed_rows"))


@dataclass(frozen=True)
class ReferenceCheck:
    """Referential integrity check. A row fails if its key is null or missing from the dimension."""

    name: str
    key: str
    dimension: DataFrame

    def count(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return the ``failed_rows`` count for each group that has failures."""
        orphans_df = aggregate_orphan_keys(
            df, self.dimension, self.key, [expr("count(*) AS uses")], group_cols
        )
        return orphans_df.groupBy(*group_cols).agg(expr("sum(uses) AS failed_rows"))


Check = RowCheck | UniqueCheck | ReferenceCheck


def not_null(column: str) -> Check:
    """Check that the column has no nulls."""
    return RowCheck(f"{column} NULL count", isnull(column))


def not_negative(column: str) -> Check:
    """Check that the column has no negative values. Zeros and nulls pass."""
    return RowCheck(f"{column} negative", col(column) < 0)


def not_future(column: str, today: date) -> Check:
    """Check that the column has no dates after ``today``. Nulls pass."""
    return RowCheck(f"Future {column}", col(column) > today)


def unique(column: str) -> Check:
    """Check that the column is unique and non-null."""
    return UniqueCheck(f"Duplicate {column}", column)


def references(key: str, dim_df: DataFrame) -> Check:
    """Check that every row's foreign key exists in the dimension."""
    return ReferenceCheck(f"Orphan {key}", key, dim_df)


def run_checks(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``check_name``, ``checked_rows``, ``failed_rows`` and ``result`` per group and check.

    Row-level checks share one aggregation; every other check scans only the column it validates.
    """
    checks_by_alias = {f"_failed_{index}": check for index, check in enumerate(checks)}
    agg_exprs = [expr("count(*) AS checked_rows")]
    count_dfs = []
    for alias, check in checks_by_alias.items():
        if isinstance(check, RowCheck):
            agg_exprs.append(count_if(check.fails).alias(alias))
        else:
            count_dfs.append(
                check.count(df, group_cols).withColumnRenamed("failed_rows", alias)
            )
    summary_df = full_join_aggregates(
        [df.groupBy(*group_cols).agg(*agg_exprs), *count_dfs], group_cols
    )

    check_structs = [
        struct(
            lit(check.name).alias("check_name"), zeroifnull(alias).alias("failed_rows")
        )
        for alias, check in checks_by_alias.items()
    ]
    result = expr("if(failed_rows = 0, 'PASS', 'FAIL') AS result")
    unpivoted_df = summary_df.select(
        *group_cols, "checked_rows", inline(array(*check_structs))
    )
    return unpivoted_df.select(
        *group_cols, "check_name", "checked_rows", "failed_rows", result
    )


def aggregate_orphan_keys(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    agg_exprs: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the rows for each key that is null or missing from the dimension.

    A small dimension is broadcast so that the anti join runs before any shuffle. For a large one,
    rows are pre-aggregated so that a hot key reaches the join as a single row per group.
    """
    dim_keys_df = dim_df.select(key)
    if fits_broadcast(dim_keys_df):
        return (
            df.join(broadcast(dim_keys_df), key, "left_anti")
            .groupBy(key, *group_cols)
            .agg(*agg_exprs)
        )
    return (
        df.groupBy(key, *group_cols).agg(*agg_exprs).join(dim_keys_df, key, "left_anti")
    )
