"""SCD Type 2 history: one row per version of a key, valid over a half-open time interval.

A merge has three steps. ``versions`` assigns validity intervals to the incoming rows, ``changes``
compares them with the history using only the key and tracked columns, and ``merge`` applies the
result to the full rows. This way, wide history rows are joined only to keys that actually changed.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tierhouse.functions.dates import timestamp_literal
from tierhouse.functions.predicates import all_of
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup,
    union_all,
)
from tierhouse.operators.key_filter import split_by_bloom_filter
from tierhouse.operators.sequences import SkewAwareWindow
from tierhouse.sources.frames import collect_aggregates

FROM = "_effective_from"
TO = "_effective_to"
CURRENT = "_is_current"

# Flag added by a merge: true for rows that it expired or inserted.
CHANGED = "_changed"


def current_rows(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.where(CURRENT)


def versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions in effect at ``as_of``, including any that have since expired."""
    return history.where((col(FROM) <= as_of) & (isnull(TO) | (col(TO) > as_of)))


def versions_changed_since(history: DataFrame, since: datetime) -> DataFrame:
    """Return the versions that took effect or expired at or after ``since``."""
    return history.where((col(FROM) >= since) | (col(TO) >= since))


@dataclass(frozen=True)
class Scd2Policy:
    """SCD2 rules for a table: its business ``keys`` and the columns ``tracked`` for changes.

    Tracked columns are compared with null-safe equality.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]

    def versions(
        self, incoming: DataFrame, effective_at: Column, sequence: str | None = None
    ) -> DataFrame:
        """Convert incoming rows to versions that take effect at ``effective_at``.

        ``incoming`` has one row per key, or one per key and ``sequence`` value. In the latter case
        a single merge is equivalent to one merge per sequence value, in ascending order. Rows with
        a null in any key column are dropped.
        """
        valid_df = incoming.where(all_of(isnotnull(key) for key in self.keys))
        df = valid_df.withColumn(FROM, effective_at)
        if sequence is None:
            effective_to = lit(None).cast("timestamp")
            is_first = lit(True)
        else:
            # A key has at most one row per sequence value, which bounds the window size.
            window = Window.partitionBy(*self.keys).orderBy(sequence)
            df = df.withColumn("_before", lag(self._values()).over(window))
            df = df.where(~self._values().eqNullSafe(col("_before")))
            effective_to = lead(FROM).over(window)
            is_first = isnull("_before")
        versions_df = df.withColumns({TO: effective_to, "_is_first": is_first}).drop(
            "_before"
        )
        return versions_df.withColumn(CURRENT, isnull(TO))

    def first_history(self, versions_df: DataFrame) -> DataFrame:
        """Build the history for an initial load, when there is no existing table to merge into."""
        return versions_df.drop("_is_first")

    def changes(self, history: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Flag each version with its merge actions: insert a row, expire rows or no-op.

        Only a key's first version is compared with the history; later versions follow from it.
        Each key's current rows are aggregated to their min and max tracked values before the
        shuffle, so a corrupt key with many current rows costs no more than a valid one.
        """
        values = self._values()
        summary = struct(
            count("*").alias("rows"),
            F.min(FROM).alias("since"),
            F.min(values).alias("least"),
            F.max(values).alias("greatest"),
        )
        summary_df = (
            current_rows(history).groupBy(*self.keys).agg(summary.alias("_stored"))
        )

        stored = col("_stored")
        is_matched = col("_is_first") & stored.isNotNull()
        equals_min = values == stored.least
        equals_max = values == stored.greatest
        is_between = (values > stored.least) & (values < stored.greatest)
        is_unchanged = equals_min & equals_max & col(CURRENT)
        action_cols = {
            "_adds": ~(is_matched & (equals_min | equals_max)),
            "_closes_since": when(is_matched & ~is_unchanged, stored.since),
            # This version may equal a current row that lies between the min and the max.
            "_in_doubt": is_matched & is_between & (stored.rows > 2),
        }
        joined_df = versions_df.join(summary_df, list(self.keys), "left")
        return joined_df.withColumns(action_cols).drop("_stored", "_is_first")

    def merge(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` to the history and return it with the ``CHANGED`` flag.

        A version expires each current row for its key that differs in a tracked column, and is
        inserted unless a matching current row remains. As a result, updates to only untracked
        columns are discarded, the merge is idempotent, and keys not in the batch are unaffected.

        Expired rows, rows older than any being expired, and most rows for other keys skip the
        join. ``changes`` is evaluated several times, so it should be cached or materialized.
        """
        keys = list(self.keys)
        (since,) = collect_aggregates(changes, F.min("_closes_since"))
        first_version = struct(self._values().alias("tracked"), FROM, TO).alias(
            "_first"
        )
        expiring_df = changes.where("_closes_since IS NOT NULL").select(
            *keys, first_version
        )

        is_recent = (
            lit(False) if since is None else col(FROM) >= timestamp_literal(since)
        )
        may_expire = col(CURRENT) & is_recent
        if fits_broadcast(expiring_df):
            candidates_df = history.where(may_expire)
            unchanged_df = history.where(~may_expire)
        else:
            candidates_df, unchanged_df = split_by_bloom_filter(
                history, expiring_df, keys, among=may_expire
            )
        joined_df = lookup(
            candidates_df, expiring_df, keys, sample_from=history.where(may_expire)
        )
        values_match = col("_first.tracked") == self._values()
        expired_at = when(values_match, col(f"_first.{TO}")).otherwise(
            col(f"_first.{FROM}")
        )
        updated_df = joined_df.withColumns(
            {
                TO: coalesce(expired_at, TO),
                CURRENT: isnull(expired_at),
                CHANGED: isnotnull(expired_at),
            }
        )

        inserts_df = self._added(changes, joined_df).withColumn(CHANGED, lit(True))
        merged_df = union_all(
            [unchanged_df.withColumn(CHANGED, lit(False)), updated_df, inserts_df]
        )
        return merged_df.drop("_first", "_adds", "_closes_since", "_in_doubt")

    def touched(self, history: DataFrame, changes: DataFrame, column: Column) -> set:
        """Collect a low-cardinality column's values in the rows ``merge`` will expire or insert."""
        first_version = struct(self._values().alias("tracked"), TO).alias("_first")
        expiring_df = changes.where("_closes_since IS NOT NULL").select(
            *self.keys, first_version
        )
        joined_df = lookup(current_rows(history), expiring_df, self.keys, "inner")
        expired_df = joined_df.where(
            (col("_first.tracked") != self._values()) | isnotnull(f"_first.{TO}")
        )
        values_df = expired_df.select(column).union(
            self._added(changes, joined_df).select(column)
        )
        return {value for (value,) in values_df.distinct().collect()}

    def compare(
        self, history: DataFrame, incoming: DataFrame, untracked_cols: tuple[str, ...]
    ) -> DataFrame:
        """Preview a merge by adding ``change_type`` and the ``stored`` values to each incoming row.

        The type is ``new``, ``changed``, ``unchanged``, or ``discarded`` if only ``untracked_cols``
        differ. If a key has multiple current rows, the latest one is used.
        """
        compare_cols = [*self.tracked, *untracked_cols]
        current_df = current_rows(history).select(*self.keys, FROM, *compare_cols)
        latest_df = latest_per_key(current_df, self.keys, [FROM]).select(
            *self.keys,
            self._values().alias("_values"),
            struct(*compare_cols).alias("stored"),
        )
        change_type = (
            when(isnull("stored"), "new")
            .when(col("_values") != self._values(), "changed")
            .when(col("stored") != struct(*compare_cols), "discarded")
            .otherwise("unchanged")
        )
        joined_df = incoming.join(latest_df, list(self.keys), "left")
        return joined_df.withColumn("change_type", change_type).drop("_values")

    def corrections(self, history: DataFrame) -> DataFrame:
        """Return versions whose tracked values changed, with the previous values in ``before``."""
        df = (
            SkewAwareWindow.of(history, self.keys, [FROM])
            .with_previous("before", self._values())
            .rows
        )
        return df.where(col("before") != self._values())

    def audit(self, history: DataFrame) -> DataFrame:
        """Return keys with gaps, overlaps, redundant versions or not exactly one current row."""
        version = struct(col(FROM).alias("begins"), self._values().alias("tracked"))
        with_next_df = (
            SkewAwareWindow.of(history, self.keys, [FROM])
            .with_next("_next", version)
            .rows
        )
        overlaps = f"_next IS NOT NULL AND ({TO} IS NULL OR {TO} > _next.begins)"
        counts_df = with_next_df.groupBy(*self.keys).agg(
            expr("count(*) AS versions"),
            expr(f"count_if({CURRENT}) AS current_rows"),
            expr(f"count_if({TO} < _next.begins) AS gaps"),
            expr(f"count_if({overlaps}) AS overlapping"),
            count_if(col("_next.tracked") == self._values()).alias("needless_versions"),
        )
        return counts_df.where(
            "current_rows <> 1 OR gaps + overlapping + needless_versions > 0"
        )

    def repair(self, history: DataFrame) -> DataFrame:
        """Drop consecutive duplicates, make intervals contiguous and mark the latest as current."""
        contiguous_df = (
            SkewAwareWindow.of(history, self.keys, [FROM])
            .with_previous("_before", self._values())
            .where(~col("_before").eqNullSafe(self._values()))
            .with_next(TO, col(FROM))
            .rows
        )
        return contiguous_df.withColumn(CURRENT, isnull(TO)).select(*history.columns)

    def _added(self, changes: DataFrame, joined_df: DataFrame) -> DataFrame:
        """Return the versions to insert, given current rows joined to their key's ``_first``."""
        inserts_df = changes.where("_adds")
        keys = list(self.keys)
        if inserts_df.where("_in_doubt").isEmpty():
            return inserts_df
        matched_df = joined_df.where(col("_first.tracked") == self._values())
        matched_keys_df = matched_df.select(*keys, lit(True).alias("_held")).distinct()
        inserts_df = inserts_df.join(broadcast_if_small(matched_keys_df), keys, "left")
        return inserts_df.where("_held IS NULL OR NOT _in_doubt").drop("_held")

    def _values(self) -> Column:
        return struct(*self.tracked)
