"""Watermark-based incremental loads: copy rows changed since the last run into a landing batch.

A load writes its rows before committing its watermark. The batch id is derived from the low
watermark, so a run that fails between those steps retries into the same folder without creating
duplicates. Rows with a null watermark, late-arriving rows and deletes are not captured.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierhouse.functions.dates import timestamp_literal
from tierhouse.jobs.audit import add_batch_metadata
from tierhouse.jobs.control import (
    advance_watermarks,
    has_timestamp_column,
    read_control,
    add_control_rows,
)
from tierhouse.jobs.run_log import Entry, RunLog, attempt_copies
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.sources import files
from tierhouse.sources.frames import (
    collect_records,
    collect_aggregates,
    create_local_dataframe,
)
from tierhouse.sources.jdbc import Database
from tierhouse.sources.parquet import SourceReader, read_landing
from tierhouse.sources.tables import write_parquet


@dataclass(frozen=True)
class LoadSpec:
    """The load defined by one control row: rows of ``source`` where ``column`` exceeds ``low``."""

    control_id: int
    source: str
    column: str
    low: datetime
    batch_id: str


def load_source(
    lake: Lakehouse,
    reader: SourceReader,
    job: str,
    source: str,
    watermark_column: str,
    now: datetime,
    batch_id: str | None = None,
) -> Entry:
    """Run the incremental load for one source and return its run log entry."""
    return run_loads(
        lake,
        reader,
        [plan_next_load(lake, job, source, watermark_column, now, batch_id)],
        now,
    )[0]


def load_job(
    lake: Lakehouse,
    reader: SourceReader,
    job: str,
    now: datetime,
    sources: Sequence[str] | None = None,
) -> list[Entry]:
    """Run a job's loads, optionally limited to ``sources``, each with its own watermark column."""
    control_filter = col("job_name") == job
    if sources is not None:
        control_filter &= col("source_table").isin(list(sources))
    return run_loads(
        lake, reader, _build_load_specs(read_control(lake), control_filter), now
    )


def plan_next_load(
    lake: Lakehouse,
    job: str,
    source: str,
    watermark_column: str,
    now: datetime,
    batch_id: str | None = None,
) -> LoadSpec:
    """Build a load spec from the source's first control row, registering the source if new."""
    control_df = read_control(lake)
    control_filter = (col("job_name") == job) & (col("source_table") == source)
    loads = _build_load_specs(control_df, control_filter, watermark_column, batch_id)
    if not loads:
        new_source_df = create_local_dataframe(
            lake.spark, [(source,)], "source_table string"
        )
        control_df = (
            lake.control()
            .replace(
                add_control_rows(control_df, new_source_df, job, now, watermark_column)
            )
            .rows
        )
        loads = _build_load_specs(
            control_df, control_filter, watermark_column, batch_id
        )
    return loads[0]


def run_loads(
    lake: Lakehouse, reader: SourceReader, loads: Sequence[LoadSpec], now: datetime
) -> list[Entry]:
    """Land each increment, then commit the watermarks of all successful loads in one write."""
    results_by_id: dict[int, tuple[datetime, int]] = {}

    def copy_increment(load: LoadSpec) -> int:
        if isinstance(reader, Database):
            source_df = reader.read(load.source, changed=(load.column, load.low))
        else:
            source_df = reader(load.source)
        high_watermark, copied_count = land_increment(lake, source_df, load, now)
        results_by_id[load.control_id] = high_watermark, copied_count
        return copied_count

    log = RunLog(lake.run_log())
    log_entries = attempt_copies(
        log, [(load.source, partial(copy_increment, load)) for load in loads], now
    )
    if results_by_id:
        results = [
            (control_id, *result) for control_id, result in results_by_id.items()
        ]
        lake.control().replace(advance_watermarks(read_control(lake), results, now))
    log.record(log_entries)
    return log_entries


def land_increment(
    lake: Lakehouse, source_df: DataFrame, load: LoadSpec, now: datetime
) -> tuple[datetime, int]:
    """Write a landing batch if any rows changed, and return the new watermark and row count.

    The high watermark is fixed before the copy, so concurrent changes are left for the next run.
    Both bounds are literals, which allows predicate pushdown. Writes are atomic and append-only:
    a retry adds only newer changes, so a streaming reader sees each row once.
    """
    if not has_timestamp_column(source_df, load.column):
        raise ValueError(f"{load.source} has no timestamp column named {load.column!r}")
    changed_at = col(load.column)
    batch_path = lake.landing(load.source, load.batch_id)
    low_watermark, existing_count = _read_uncommitted_attempt(lake, batch_path, load)
    changed_df = source_df.where(changed_at > timestamp_literal(low_watermark))
    (high_watermark,) = collect_aggregates(
        changed_df, F.max(changed_at).cast("timestamp")
    )
    if high_watermark is None:
        return low_watermark, existing_count

    increment_df = changed_df.where(changed_at <= timestamp_literal(high_watermark))
    staging_path = files.aside(lake.landing(load.source), "staging")
    copied_count = write_parquet(
        add_batch_metadata(increment_df, Run(load.batch_id, now)), staging_path
    )
    is_retry = files.exists(lake.spark, batch_path)
    files.move_folder(
        lake.spark,
        staging_path,
        f"{batch_path}/after-{existing_count}" if is_retry else batch_path,
    )
    return high_watermark, existing_count + copied_count


def list_committed_batches(lake: Lakehouse, next_load: LoadSpec) -> list[str]:
    """List the batch ids committed for a control row before ``next_load``, oldest first.

    A batch whose watermark was never committed is excluded, as a retry may still change it.
    Batches with caller-supplied ids are also excluded.
    """
    folders = files.list_names(lake.spark, lake.landing(next_load.source))
    matches = [
        re.fullmatch(rf"batch=(\d+T\d+-{next_load.control_id})", name)
        for name in folders
    ]
    return [match[1] for match in matches if match and match[1] < next_load.batch_id]


def _read_uncommitted_attempt(
    lake: Lakehouse, batch_path: str, load: LoadSpec
) -> tuple[datetime, int]:
    """Return the watermark and row count of an uncommitted attempt, or else ``(load.low, 0)``."""
    if all(
        name.startswith(("_", ".")) for name in files.list_names(lake.spark, batch_path)
    ):
        return load.low, 0
    changed_at = col(load.column).cast("timestamp")
    min_changed_at, max_changed_at, row_count = collect_aggregates(
        read_landing(lake.spark, batch_path),
        F.min(changed_at),
        F.max(changed_at),
        count("*"),
    )
    if min_changed_at is None or min_changed_at <= load.low:
        raise ValueError(
            f"Batch {load.batch_id} of {load.source} belongs to an earlier load"
        )
    return max_changed_at, row_count


def _build_load_specs(
    control_df: DataFrame,
    control_filter: Column,
    watermark_column: str | None = None,
    batch_id: str | None = None,
) -> list[LoadSpec]:
    loads = []
    for row in sorted(
        collect_records(control_df.where(control_filter)), key=lambda row: row["id"]
    ):
        low_watermark = row["last_load_time"]
        load_batch_id = (
            batch_id
            or f"{low_watermark.year:04d}{low_watermark:%m%dT%H%M%S%f}-{row['id']}"
        )
        loads.append(
            LoadSpec(
                row["id"],
                row["source_table"],
                watermark_column or row["watermark_col"],
                low_watermark,
                load_batch_id,
            )
        )
    return loads
