"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from tierhouse.functions.predicates import all_of
from tierhouse.operators.joins import lookup, union_all


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, with nulls sorting lowest.

    The remaining columns break ties, so the result is independent of input order. Partial
    aggregation reduces each key to one row per task before the shuffle, even for skewed keys.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``, retaining unmatched target rows.

    The source is deduplicated to the latest row per key by ``order_by``. Rows with a null in any
    key column never match, so they are always kept.
    """
    has_key = all_of(isnotnull(key) for key in keys)
    dfs = [
        latest_per_key(source.where(has_key), keys, order_by),
        source.where(~has_key),
    ]
    if target is not None:
        source_keys = source.where(has_key).select(*keys).distinct()
        unmatched_df = lookup(target, source_keys, keys, "left_anti").select(
            *target.columns
        )
        dfs = [unmatched_df, *dfs]
    return union_all(dfs)
