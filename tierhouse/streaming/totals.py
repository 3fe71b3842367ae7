"""Streaming queries that incrementally aggregate sales without dropping late-arriving rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.dates import utc_date
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import lookup, within_ranges_of
from tierhouse.sales import (
    TYPED_COLUMNS,
    DEDUP_ORDER,
    build_sales_rules,
    cast_sales,
    get_latest_valid_sales,
)
from tierhouse.sources.frames import cached
from tierhouse.sources.tables import SnapshotTable
from tierhouse.star import group_by_month_and_region
from tierhouse.streaming.runner import EpochLog, make_idempotent_overwrite, start


def get_live_monthly_table(lake: Lakehouse) -> SnapshotTable:
    """Return the table of orders, units and revenue by month and region."""
    return lake.gold("live_sales_monthly")


def get_live_quality_table(lake: Lakehouse) -> SnapshotTable:
    """Return the table of total and invalid row counts by modification date."""
    return lake.snapshot_table("ops", "live_quality_by_day")


def start_monthly_totals(
    lake: Lakehouse,
    sales_stream: DataFrame,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains monthly totals over the latest valid version of each sale.

    Each micro-batch logs the new latest versions alongside the values they supersede, then applies
    the delta to the totals. Earlier log entries are never rewritten. They are sorted by
    ``sale_id``, so a small batch reads only the Parquet pages covering its key ranges.
    """
    totals_table = get_live_monthly_table(lake)
    version_log = EpochLog.of(lake, "silver", "live_sale_winners")

    def build_snapshot(batch_df: DataFrame, epoch_id: int) -> DataFrame:
        typed_df = cast_sales(batch_df).select(*TYPED_COLUMNS)
        with cached(
            get_latest_valid_sales(typed_df, Run.start(lake.spark, now=now).today)
        ) as incoming_df:
            updates_df = _get_superseding_sales(
                incoming_df, version_log.before(epoch_id)
            ).orderBy("sale_id")
            updates_df = version_log.append(updates_df, epoch_id)
        signed_changes_df = updates_df.selectExpr(
            "posexplode(array(displaced, struct(sale_date, region, quantity, revenue)))"
        ).selectExpr("2 * pos - 1 AS sign", "col.*")
        delta_df = group_by_month_and_region(
            signed_changes_df.where("sale_date IS NOT NULL")
        ).agg(
            expr("sum(sign) AS order_count"),
            expr("sum(sign * quantity) AS total_units"),
            expr("sum(sign * revenue) AS total_revenue"),
        )
        return _merge_totals(totals_table, delta_df, ["year_month", "region"]).where(
            "order_count > 0"
        )

    writer = sales_stream.writeStream.foreachBatch(
        make_idempotent_overwrite(totals_table, build_snapshot)
    )
    return start(writer, lake, "monthly_totals", interval)


def start_daily_quality(
    lake: Lakehouse,
    sales_stream: DataFrame,
    customers: DataFrame,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that accumulates daily row and rule violation counts in the quality table.

    Counts are computed in ``foreachBatch`` rather than as a streaming aggregation, because the join
    with a large customer table can split a skewed key across tasks only in a batch query.
    """
    quality_table = get_live_quality_table(lake)
    known_customers_df = customers.selectExpr("customer_id", "true AS is_known")

    def build_snapshot(batch_df: DataFrame, _epoch_id: int) -> DataFrame:
        rules = build_sales_rules(Run.start(lake.spark, now=now).today)
        sales_df = cast_sales(lookup(batch_df, known_customers_df, ["customer_id"]))
        delta_df = sales_df.groupBy(utc_date("modified_date").alias("change_day")).agg(
            expr("count(*) AS total_rows"),
            count_if(~rules.is_valid()).alias("rejected_rows"),
            count_if(rules.faults["missing_id"]).alias("null_id_rows"),
            expr("count_if(unit_price < 0) AS negative_price_rows"),
            count_if(rules.faults["future_date"]).alias("future_date_rows"),
            expr("count_if(is_known IS NULL) AS orphan_rows"),
        )
        return _merge_totals(quality_table, delta_df, ["change_day"])

    writer = sales_stream.writeStream.foreachBatch(
        make_idempotent_overwrite(quality_table, build_snapshot)
    )
    return start(writer, lake, "daily_quality", interval)


def _get_superseding_sales(
    incoming_df: DataFrame, history_df: DataFrame | None
) -> DataFrame:
    """Return the incoming sales that are new or supersede their current version.

    The ``displaced`` column holds the superseded version's values, or null for a new sale.
    """
    if history_df is None:
        matched_history_df = incoming_df.limit(0)
    else:
        pruned_history_df = within_ranges_of(
            history_df.drop("displaced"), incoming_df, "sale_id"
        )
        matched_history_df = pruned_history_df.join(incoming_df, "sale_id", "left_semi")
    current_df = latest_per_key(matched_history_df, ["sale_id"], DEDUP_ORDER).select(
        "sale_id",
        struct(*DEDUP_ORDER).alias("to_beat"),
        expr("struct(sale_date, region, quantity, revenue) AS displaced"),
    )
    is_latest = isnull("to_beat") | (struct(*DEDUP_ORDER) > col("to_beat"))
    return (
        incoming_df.join(current_df, "sale_id", "left").where(is_latest).drop("to_beat")
    )


def _merge_totals(
    table: SnapshotTable, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if not table.exists():
        return delta_df
    sum_exprs = [
        F.sum(name).alias(name) for name in delta_df.columns if name not in keys
    ]
    return delta_df.unionByName(table.read()).groupBy(*keys).agg(*sum_exprs)
