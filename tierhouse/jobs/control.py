"""The control table: one row per incremental load, with its watermark and last run status."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tierhouse.jobs.run_log import SUCCESS
from tierhouse.lakehouse import Lakehouse
from tierhouse.operators.ranking import with_row_number
from tierhouse.sources import schemas
from tierhouse.sources.frames import create_local_dataframe

# Defaults for a source that has never been loaded.
DEFAULT_WATERMARK_COLUMN = "modified_date"
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)
PENDING = "PENDING"


def read_control(lake: Lakehouse) -> DataFrame:
    """Read the control table, or return an empty DataFrame if it does not exist yet."""
    control_df = lake.control().read_or(None)
    return (
        create_local_dataframe(lake.spark, [], schemas.LOAD_CONTROL_SCHEMA)
        if control_df is None
        else control_df
    )


def has_timestamp_column(df: DataFrame, column: str) -> bool:
    """Return whether ``df`` has a timestamp column with this exact name to use as a watermark."""
    return dict(df.dtypes).get(column, "").startswith("timestamp")


def add_control_rows(
    control_df: DataFrame,
    sources_df: DataFrame,
    job: str,
    now: datetime,
    watermark_column: str = DEFAULT_WATERMARK_COLUMN,
) -> DataFrame:
    """Append a pending row per ``source_table`` in ``sources_df``, assigning ids in name order."""
    max_id = control_df.agg(zeroifnull(F.max("id"))).scalar()
    new_rows_df = with_row_number(sources_df, ["source_table"], "position").select(
        (max_id + col("position")).alias("id"),
        lit(job).alias("job_name"),
        "source_table",
        lit(watermark_column).alias("watermark_col"),
        lit(INITIAL_WATERMARK).alias("last_load_time"),
        expr("0L AS last_rows_copied"),
        lit(PENDING).alias("last_run_status"),
        lit(now).alias("updated_at"),
    )
    return control_df.unionByName(new_rows_df)


def register_logged_sources(
    lake: Lakehouse, control_df: DataFrame, log_df: DataFrame, job: str, now: datetime
) -> DataFrame:
    """Add a control row for each unregistered source in the log, then save and return the table."""
    logged_sources_df = (
        log_df.selectExpr("table_name AS source_table").dropna().distinct()
    )
    unregistered_df = logged_sources_df.join(control_df, "source_table", "left_anti")
    return (
        lake.control()
        .replace(add_control_rows(control_df, unregistered_df, job, now))
        .rows
    )


def advance_watermarks(
    control_df: DataFrame,
    load_results: Iterable[tuple[int, datetime, int]],
    now: datetime,
) -> DataFrame:
    """Apply each successful load's ``(id, watermark, rows copied)``. Watermarks never decrease."""
    results_df = create_local_dataframe(
        control_df.sparkSession,
        load_results,
        "id bigint, high timestamp, copied bigint",
    )
    was_loaded = isnotnull("copied")
    updates = {
        "last_load_time": greatest("last_load_time", "high"),
        "last_rows_copied": coalesce("copied", "last_rows_copied"),
        "last_run_status": when(was_loaded, SUCCESS).otherwise(col("last_run_status")),
        "updated_at": when(was_loaded, now).otherwise(col("updated_at")),
    }
    return (
        control_df.join(results_df, "id", "left")
        .withColumns(updates)
        .select(*control_df.columns)
    )
