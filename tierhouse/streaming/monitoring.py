"""Streaming run log monitoring: per-source load health and alerts for stalled loads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.dates import timestamp_literal, seconds_between
from tierhouse.jobs.run_log import OUTCOMES, RUNNING
from tierhouse.lakehouse import Lakehouse
from tierhouse.operators.joins import lookup
from tierhouse.reports.loads import RUN_COUNTS
from tierhouse.sources.frames import collect_aggregates
from tierhouse.sources.tables import SnapshotTable
from tierhouse.streaming.runner import (
    EpochLog,
    format_epoch_label,
    make_idempotent_overwrite,
    start,
)

COPY_TIMEOUT = timedelta(hours=12)

_LOG_ENTRY_COLUMNS = ("log_id", "table_name", "status", "run_at")


def get_live_health_table(lake: Lakehouse) -> SnapshotTable:
    """Return the table that stores run counts and the latest log entry for each source."""
    return lake.snapshot_table("ops", "live_load_health")


def stall_alerts(lake: Lakehouse) -> EpochLog:
    """Return the alert table for loads that did not reach a terminal status in time."""
    return EpochLog.of(lake, "ops", "stalled_loads")


def start_load_health(
    lake: Lakehouse, run_log_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the live health table, allowing out-of-order entries. State is one row per source."""
    health_df = (
        run_log_df.where("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(
            *(
                expr(f"{count_expr} AS {name}")
                for name, count_expr in RUN_COUNTS.items()
            ),
            expr("max(struct(run_at, log_id, status, rows_copied)) AS latest"),
        )
        .selectExpr(
            "table_name",
            *RUN_COUNTS,
            "latest.status AS last_status",
            "latest.run_at AS last_run_at",
            "latest.rows_copied AS last_rows_copied",
        )
    )

    def publish_health(batch_df: DataFrame, epoch_id: int) -> None:
        get_live_health_table(lake).replace(batch_df, format_epoch_label(epoch_id))

    writer = health_df.writeStream.outputMode("complete").foreachBatch(publish_health)
    return start(writer, lake, "load_health", interval)


def start_stall_alerts(
    lake: Lakehouse,
    run_log_df: DataFrame,
    timeout: timedelta = COPY_TIMEOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append loads to ``stall_alerts`` if their source logs no terminal status within ``timeout``.

    Entries must arrive in ``run_at`` order, as the maximum ``run_at`` is used as the current time.
    Entries within one timeout of that time are saved as state for the next micro-batch. This
    covers every start event whose deadline has not passed and any terminal event that could match.
    """
    alerts_table = stall_alerts(lake)
    state_table = lake.snapshot_table("ops", "recent_load_entries")

    def process_batch(batch_df: DataFrame, epoch_id: int) -> DataFrame:
        entries_df = batch_df.dropna(subset=["table_name", "run_at"]).select(
            *_LOG_ENTRY_COLUMNS
        )
        if state_table.exists():
            entries_df = entries_df.unionByName(state_table.read())
        max_event_time = timestamp_literal(
            *collect_aggregates(entries_df, F.max("run_at"))
        )
        timed_out_df = find_timed_out_starts(entries_df, timeout).where(
            col("deadline") < max_event_time
        )
        alerts_table.append(timed_out_df, epoch_id)
        return entries_df.where(
            seconds_between("run_at", max_event_time) <= timeout.total_seconds()
        )

    writer = run_log_df.writeStream.foreachBatch(
        make_idempotent_overwrite(state_table, process_batch)
    )
    return start(writer, lake, "stall_alerts", interval)


def find_timed_out_starts(entries_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return start events with no terminal event for the same source by their ``deadline``.

    Events are assigned to time buckets of width ``timeout``. Each start only needs to be checked
    against the last terminal event in its bucket and the first in the next, so terminal events
    reduce to two timestamps per source and bucket. This turns a range join into a lookup, which
    also handles skew when one source dominates a bucket.
    """
    timeout_micros = timeout // timedelta(microseconds=1)
    bucket_start = expr(
        f"unix_micros(run_at) - pmod(unix_micros(run_at), {timeout_micros})"
    )
    bucketed_df = entries_df.withColumn("slot", bucket_start)
    outcomes_df = (
        bucketed_df.where(col("status").isin(*OUTCOMES))
        .selectExpr(
            "table_name", "run_at", f"posexplode(array(slot, slot - {timeout_micros}))"
        )
        .groupBy("table_name", expr("col AS slot"))
        .agg(
            expr("max(run_at) FILTER (WHERE pos = 0) AS last_in_slot"),
            expr("min(run_at) FILTER (WHERE pos = 1) AS first_in_next"),
        )
    )
    return (
        lookup(
            bucketed_df.where(col("status") == RUNNING),
            outcomes_df,
            ["table_name", "slot"],
        )
        .withColumn(
            "deadline",
            expr(f"timestamp_micros(unix_micros(run_at) + {timeout_micros})"),
        )
        .where("(last_in_slot >= run_at OR first_in_next <= deadline) IS NOT TRUE")
        .selectExpr("log_id", "table_name", "run_at AS started_at", "deadline")
    )
