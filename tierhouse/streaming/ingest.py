"""Streaming ingestion: landing files to Bronze, Bronze to Silver, and deduplication."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.dates import timestamp_literal, utc_date
from tierhouse.jobs.audit import add_source_metadata
from tierhouse.jobs.bronze import collect_batch_ids
from tierhouse.jobs.silver import run_silver
from tierhouse.lakehouse import BATCH_ID, Lakehouse, Run
from tierhouse.sources import catalog
from tierhouse.sources.frames import collect_records
from tierhouse.streaming.runner import EpochLog, format_epoch_label, start

_MAX_TIME_RANGES = 32


def start_bronze_ingest(
    lake: Lakehouse, source: str, landing_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each landing file to Bronze exactly once, with its audit metadata.

    Spark's file sink tracks committed files in its own log, so it must be the table's only writer.
    """
    table = lake.bronze(source)
    bronze_df = add_source_metadata(landing_df, source)
    catalog.register_table(lake.spark, table.name, table.path, bronze_df.schema)
    writer = bronze_df.writeStream.format("parquet").option("path", table.path)
    return start(
        writer.partitionBy(table.partition), lake, f"bronze_{source}", interval
    )


def start_silver_history(
    lake: Lakehouse,
    source: str,
    bronze_df: DataFrame,
    initial_history_df: DataFrame | None = None,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the Silver job on full Bronze batches as they arrive, in batch ID order.

    Each micro-batch supplies only the batch IDs. Those batches are read in full from Bronze, and
    the history table tracks which ones it has merged. Micro-batch retries, batch replays and
    compaction are therefore no-ops, and a batch split across micro-batches is still fully merged.
    """

    def merge_batch(batch_df: DataFrame, epoch_id: int) -> None:
        run = Run.start(lake.spark, format_epoch_label(epoch_id), now)
        full_batches_df = (
            lake.bronze(source)
            .read()
            .where(col(BATCH_ID).isin(collect_batch_ids(batch_df)))
        )
        run_silver(
            lake, source, run, full_batches_df, initial_history_df, per_batch=True
        )

    writer = bronze_df.select(BATCH_ID).writeStream.foreachBatch(merge_batch)
    return start(writer, lake, f"silver_{source}", interval)


def get_deduplicated_table(lake: Lakehouse, source: str) -> EpochLog:
    """Return the table of deduplicated change records for a source."""
    return EpochLog.of(lake, "bronze", f"{source}_changes")


def start_deduplication(
    lake: Lakehouse,
    source: str,
    landing_df: DataFrame,
    dedup_cols: Sequence[str],
    timestamp_col: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append distinct ``dedup_cols`` records to the deduplicated table, with no lateness limit.

    Without a watermark, a state store would grow indefinitely, so each micro-batch is anti-joined
    against the output table instead. Output files are sorted by ``timestamp_col``, so only the
    Parquet pages for dates present in the micro-batch are read.
    """
    output_table = get_deduplicated_table(lake, source)
    dedup_key = struct(*dedup_cols).alias("change")

    def append_new_records(batch_df: DataFrame, epoch_id: int) -> None:
        new_df = batch_df.select(dedup_key).distinct()
        existing_df = output_table.before(epoch_id)
        if existing_df is not None:
            candidates_df = existing_df.where(
                build_date_range_filter(batch_df, timestamp_col)
            )
            new_df = new_df.join(candidates_df.select(dedup_key), "change", "left_anti")
        output_table.append(
            new_df.select("change.*").sortWithinPartitions(timestamp_col), epoch_id
        )

    return start(
        landing_df.writeStream.foreachBatch(append_new_records),
        lake,
        f"changes_{source}",
        interval,
    )


def build_date_range_filter(batch_df: DataFrame, timestamp_col: str) -> Column:
    """Build a pushdown predicate that matches every ``timestamp_col`` value in a batch.

    The predicate covers the batch's dates and excludes the largest gaps between them.
    """
    timestamp = col(timestamp_col)
    daily_bounds = batch_df.groupBy(utc_date(timestamp)).agg(
        F.min(timestamp).alias("first"), F.max(timestamp).alias("last")
    )
    daily_bounds = collect_records(daily_bounds.select("first", "last"))
    ranges = sorted(
        (bounds["first"], bounds["last"]) for bounds in daily_bounds if bounds["first"]
    )
    predicates = [isnull(timestamp) if len(ranges) < len(daily_bounds) else lit(False)]
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    for begin, end in pairwise(
        sorted({0, *gap_indices[: _MAX_TIME_RANGES - 1], len(ranges)})
    ):
        predicates.append(
            timestamp.between(
                timestamp_literal(ranges[begin][0]),
                timestamp_literal(ranges[end - 1][1]),
            )
        )
    return reduce(or_, predicates)
