"""Load monitoring reports: health, run durations, outages and rows missed by a watermark."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tierhouse.functions.dates import (
    timestamp_literal,
    count_hour_boundaries,
    seconds_between,
)
from tierhouse.jobs.control import INITIAL_WATERMARK, has_timestamp_column
from tierhouse.jobs.run_log import FAILED, OUTCOMES, RUNNING, SUCCESS
from tierhouse.operators.joins import broadcast_if_small, lookup, union_all
from tierhouse.operators.sequences import SkewAwareWindow
from tierhouse.sources.frames import collect_records, create_local_dataframe

# Every log entry counts as a run; successes and failures require an exact status match.
RUN_COUNTS = {
    "total_runs": "count(*)",
    "successful_runs": f"count_if(status = '{SUCCESS}')",
    "failed_runs": f"count_if(status = '{FAILED}')",
}


def health(control: DataFrame, run_log: DataFrame, now: datetime) -> DataFrame:
    """Return each control row's state, watermark age in hours and source run counts."""
    counts = run_log.groupBy(expr("table_name AS source_table")).agg(
        *(expr(f"{agg_expr} AS {name}") for name, agg_expr in RUN_COUNTS.items())
    )
    state = control.drop("watermark_col", "updated_at").withColumn(
        "hours_since_last_load", count_hour_boundaries("last_load_time", lit(now))
    )
    joined = state.join(counts, "source_table", "left").fillna(0, list(RUN_COUNTS))
    return joined.select(*state.columns, *RUN_COUNTS)


def compute_backlog(control: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the incremental load backlog for each control row of the given sources.

    Reports the source's ``high_watermark``, ``rows_waiting`` (above the stored watermark) and
    ``rows_untimed`` (null timestamp, so never copied). All loads of a source share one scan. The
    metrics are null if a load's watermark column is not a timestamp column of its source.
    """
    state = control.where(col("source_table").isin(list(sources))).select(
        "id", "job_name", "source_table", "watermark_col", "last_load_time"
    )
    loads = collect_records(state)
    schema = (
        "id bigint, high_watermark timestamp, rows_waiting bigint, rows_untimed bigint"
    )
    backlogs = [create_local_dataframe(control.sparkSession, [], schema)]
    for source, df in sources.items():
        aggregates = [
            _backlog_aggregate(
                load["id"], load["watermark_col"], load["last_load_time"]
            )
            for load in loads
            if load["source_table"] == source
            and has_timestamp_column(df, load["watermark_col"])
        ]
        if aggregates:
            backlogs.append(
                df.agg(array(*aggregates).alias("loads")).selectExpr("inline(loads)")
            )
    return state.join(union_all(backlogs), "id", "left")


def run_durations(run_log: DataFrame) -> DataFrame:
    """Return the duration and outcome of each started run.

    A run ends at its source's next log entry. It is unfinished if that entry is another start or
    does not exist.
    """
    window = _build_log_window(run_log, (RUNNING, *OUTCOMES))
    paired = window.with_next("next", struct("status", "run_at", "rows_copied")).rows
    runs = paired.where(col("status") == RUNNING).withColumn(
        "ending", when(col("next.status") != RUNNING, col("next"))
    )
    outcome = (
        when(isnull("ending"), "UNFINISHED")
        .when(col("ending.status") == FAILED, FAILED)
        .otherwise(SUCCESS)
    )
    return runs.select(
        "log_id",
        "table_name",
        expr("run_at AS started_at"),
        outcome.alias("outcome"),
        seconds_between("run_at", "ending.run_at").alias("duration_seconds"),
        "ending.rows_copied",
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures, grouped by source and next success."""
    is_failed = col("status") == FAILED
    sort_key = struct("run_at", "log_id")
    outcomes = (
        _build_log_window(run_log, OUTCOMES)
        .with_next("recovery", when(~is_failed, sort_key))
        .rows
    )
    streaks = (
        outcomes.where(is_failed)
        .groupBy("table_name", "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            expr("max(run_at) AS last"),
            expr("count(*) AS failures"),
        )
    )
    return streaks.selectExpr(
        "first.log_id AS first_log_id",
        "table_name",
        "failures",
        "first.run_at AS first_failed_at",
        "last AS last_failed_at",
        "recovery.run_at AS recovered_at",
    )


def find_rows_missed_by_watermark(
    raw: DataFrame, content_cols: Sequence[str], watermark_col: str
) -> DataFrame:
    """Return the raw rows an incremental load would skip, with ``watermark`` and ``reason``.

    A batch's watermark is the maximum ``watermark_col`` value in earlier batches. A row at or below
    it is ``redelivered`` (a harmless duplicate) if an earlier batch had the same ``content_cols``
    values, and ``late`` (data loss) otherwise. A row with a null ``watermark_col`` has the reason
    ``no_watermark``.
    """
    # This unpartitioned window has only one row per batch.
    batch_window = Window.orderBy("_batch_id")
    preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    batches = (
        raw.groupBy("_batch_id")
        .agg(F.max(watermark_col).alias("high"))
        .select(
            "_batch_id",
            row_number().over(batch_window).alias("_turn"),
            greatest(
                F.max("high").over(preceding_window), lit(INITIAL_WATERMARK)
            ).alias("watermark"),
        )
    )
    df = raw.join(broadcast_if_small(batches), "_batch_id")
    df = df.withColumn("_content", struct(*content_cols))
    missed = df.where(isnull(watermark_col) | (col(watermark_col) <= col("watermark")))
    # Prefilter by content hash so only possible duplicates of missed rows are shuffled in full.
    missed_hashes = broadcast_if_small(
        missed.select(xxhash64("_content").alias("_hash")).distinct()
    )
    candidates = lookup(
        df.withColumn("_hash", xxhash64("_content")),
        missed_hashes,
        ["_hash"],
        "left_semi",
    )
    first_seen = candidates.groupBy("_content").agg(expr("min(_turn) AS _first_turn"))
    reason = (
        when(isnull(watermark_col), "no_watermark")
        .when(expr("_first_turn < _turn"), "redelivered")
        .otherwise("late")
    )
    joined = lookup(missed, first_seen, ["_content"])
    return joined.select(*raw.columns, "watermark", reason.alias("reason"))


def _backlog_aggregate(
    control_id: int, watermark_col: str, watermark: datetime
) -> Column:
    return struct(
        lit(control_id).alias("id"),
        F.max(watermark_col).alias("high_watermark"),
        count_if(col(watermark_col) > timestamp_literal(watermark)).alias(
            "rows_waiting"
        ),
        count_if(isnull(watermark_col)).alias("rows_untimed"),
    )


def _build_log_window(run_log: DataFrame, statuses: Sequence[str]) -> SkewAwareWindow:
    """Build an ordered per-source window over timestamped log entries with the given statuses.

    The window is skew-aware because one source may dominate the log.
    """
    entries = run_log.dropna(subset=["table_name", "run_at"]).where(
        col("status").isin(*statuses)
    )
    return SkewAwareWindow.of(entries, ["table_name"], ["run_at", "log_id"])
