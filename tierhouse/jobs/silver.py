"""The Silver layer: typed, validated, deduplicated sales with SCD Type 2 history.

Current rows are partitioned by sale month, and closed rows by the run that closed them. A merge
rewrites only the affected month partitions and never rewrites closed rows.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, when

from tierhouse.functions.dates import year_month
from tierhouse.jobs.audit import add_silver_metadata
from tierhouse.lakehouse import BATCH_ID, Lakehouse, Run
from tierhouse.operators.joins import prefilter_by_keys
from tierhouse.operators.layout import coalesce_small_partitions
from tierhouse.operators.scd2 import (
    CHANGED,
    CURRENT,
    FROM,
    TO,
    Scd2Policy,
    current_rows,
)
from tierhouse.sales import (
    TRACK_MEASURES,
    build_sales_rules,
    cast_sales,
    get_latest_valid_sales,
)
from tierhouse.session import run_concurrently
from tierhouse.sources.frames import cached
from tierhouse.sources.partitioned import (
    PARTITION_COLUMN,
    SnapshotManifest,
    PartitionedTable,
    generate_unique_id,
)
from tierhouse.sources.tables import Snapshot

QUARANTINE_REASON = "failed_dq_checks"

_CLOSED = "closed-"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverCounts:
    """Row counts for each step of a Silver run and for the stored history."""

    typed: int
    valid: int
    quarantined: int
    deduplicated: int
    stored: int


def run_silver(
    lake: Lakehouse,
    source: str,
    run: Run,
    bronze_df: DataFrame,
    initial_history: DataFrame | None = None,
    scd2_policy: Scd2Policy = TRACK_MEASURES,
    per_batch: bool = False,
) -> SilverCounts:
    """Cleanse whole Bronze batches, quarantine invalid rows and merge the rest into Silver.

    The latest valid record for each sale is effective from the run timestamp. With ``per_batch``,
    batches are applied in order and each record is effective from its ingestion time, preserving
    intermediate versions that a single merge would skip. The manifest records the row count of
    every applied batch. In per-batch mode, an already applied batch is skipped unless it has
    grown, in which case it is reprocessed.

    If the Silver table does not exist, the merge starts from ``initial_history`` or an empty
    history. Closed and new versions are published atomically, and reruns are idempotent.
    """
    silver_table, batch_counts = lake.silver(source), dict(
        bronze_df.groupBy(BATCH_ID).count().collect()
    )
    manifest = silver_table.contents()
    applied_batches = manifest.notes.get("batches", {})
    pending_batches = dict(batch_counts.items() - applied_batches.items())
    if per_batch:
        bronze_df, batch_counts = (
            bronze_df.where(col(BATCH_ID).isin(list(pending_batches))),
            pending_batches,
        )
    reprocessed_batch_ids = (
        list(pending_batches.keys() & applied_batches.keys()) if per_batch else []
    )

    typed_df, history_df = cast_sales(bronze_df), initial_history
    if silver_table.exists():
        history_df = silver_table.read_parts(
            {part for part in manifest.parts if not part.startswith(_CLOSED)}
        )
    latest_df = add_silver_metadata(
        get_latest_valid_sales(typed_df, run.today, per_batch), run
    )
    if reprocessed_batch_ids:
        latest_df = _drop_superseded(latest_df, history_df, reprocessed_batch_ids)
    if per_batch:
        versions_df = scd2_policy.versions(
            latest_df, col("_ingested_at"), sequence=BATCH_ID
        )
    else:
        versions_df = scd2_policy.versions(latest_df, lit(run.now))

    def merge_and_stage() -> tuple[int, Snapshot | None]:
        if history_df is None:
            initial_snapshot = _stage_history(
                silver_table, scd2_policy.first_history(versions_df), run, batch_counts
            )
            return initial_snapshot.row_count, initial_snapshot
        comparison_columns = dict.fromkeys(
            [*scd2_policy.keys, *scd2_policy.tracked, "sale_date"]
        )
        current_df = current_rows(history_df).select(*comparison_columns, FROM, CURRENT)
        with (
            cached(
                prefilter_by_keys(current_df, typed_df, scd2_policy.keys)
            ) as prefiltered_df,
            cached(scd2_policy.changes(prefiltered_df, versions_df)) as changes_df,
        ):
            # count() materializes the cache, which also tells the merge whether it can broadcast.
            incoming_count = changes_df.count()
            changes_df = coalesce_small_partitions(changes_df, incoming_count)
            affected_months = scd2_policy.touched(
                prefiltered_df, changes_df, year_month("sale_date")
            )
            if silver_table.exists() and not affected_months and not pending_batches:
                return incoming_count, None
            affected_df = (
                silver_table.read_parts(affected_months)
                if silver_table.exists()
                else history_df
            )
            # Late-arriving files may supersede a record already merged from the same batch.
            is_retracted = (
                col(CHANGED)
                & col(BATCH_ID).isin(reprocessed_batch_ids)
                & expr(f"{FROM} <=> {TO}")
            )
            merged_df = (
                scd2_policy.merge(affected_df, changes_df)
                .where(~is_retracted)
                .drop(CHANGED)
            )
            return incoming_count, _stage_history(
                silver_table, merged_df, run, batch_counts, affected_months
            )

    (deduplicated_count, staged_snapshot), (rejected_count, quarantined_count) = (
        run_concurrently(
            lake.spark,
            [
                merge_and_stage,
                partial(quarantine, lake, source, typed_df, run, batch_counts),
            ],
        )
    )
    stored_count = (
        manifest.row_count
        if staged_snapshot is None
        else silver_table.publish(staged_snapshot).row_count
    )
    input_count = sum(batch_counts.values())
    counts = SilverCounts(
        input_count,
        input_count - rejected_count,
        quarantined_count,
        deduplicated_count,
        stored_count,
    )
    _log.info("Silver run %s of %s: %s", run.batch_id, source, counts)
    return counts


def get_month_change_tokens(lake: Lakehouse, source: str) -> dict[str, str]:
    """Return the latest change token for each month whose current rows any run has changed."""
    return _extract_month_change_tokens(lake.silver(source).contents())


def quarantine(
    lake: Lakehouse,
    source: str,
    typed: DataFrame,
    run: Run,
    batches: Collection[str] = (),
) -> tuple[int, int]:
    """Write deduplicated rejected rows by batch and return the rejected and stored row counts.

    Each batch's partition is overwritten, so reprocessing is idempotent. Partitions are cleared
    for any of ``batches`` that no longer have rejected rows.
    """
    rejected_df = build_sales_rules(run.today).rejected(typed)
    # Deduplicate identical rows even if they came from different source files.
    lineage_columns = [name for name in rejected_df.columns if name == "_source_file"]
    deduplicated_df = rejected_df.groupBy(
        *rejected_df.drop(*lineage_columns).columns
    ).agg(
        expr("count(*) AS _copies"),
        *(F.min(name).alias(name) for name in lineage_columns),
    )
    observation = Observation()
    metrics = expr("zeroifnull(sum(_copies)) AS rejected"), collect_set(BATCH_ID).alias(
        "ids"
    )
    observed_df = deduplicated_df.observe(observation, *metrics).drop("_copies")
    quarantine_df = add_silver_metadata(observed_df, run).withColumn(
        "_quarantine_reason", lit(QUARANTINE_REASON)
    )
    stored_count = lake.quarantine(source).replace_partitions(quarantine_df)
    lake.quarantine(source).clear_partitions(
        set(batches).difference(observation.get["ids"])
    )
    return observation.get["rejected"], stored_count


def repair_history(
    lake: Lakehouse,
    source: str,
    history_df: DataFrame,
    run: Run,
    scd2_policy: Scd2Policy = TRACK_MEASURES,
) -> Snapshot:
    """Rebuild Silver from ``history_df`` with contiguous versions and one current row per sale."""
    silver_table = lake.silver(source)
    return silver_table.publish(
        _stage_history(silver_table, scd2_policy.repair(history_df), run, {})
    )


def _stage_history(
    silver_table: PartitionedTable,
    history_df: DataFrame,
    run: Run,
    batches: Mapping[str, int],
    months: Collection[str] | None = None,
) -> Snapshot:
    """Stage an overwrite of ``months``, or of the full history if None, rebalancing file sizes."""
    manifest = silver_table.contents()
    change_token = generate_unique_id()
    month_tokens = _extract_month_change_tokens(manifest)
    metadata = {
        "batches": manifest.notes.get("batches", {}) | batches,
        "changes": month_tokens
        | dict.fromkeys(month_tokens if months is None else months, change_token),
        "rewrite": change_token if months is None else None,
    }
    partition_expr = when(col(CURRENT), year_month("sale_date")).otherwise(
        _CLOSED + change_token
    )
    return silver_table.stage(
        history_df.withColumn(PARTITION_COLUMN, partition_expr).hint(
            "rebalance", PARTITION_COLUMN
        ),
        run.batch_id,
        months,
        metadata,
    )


def _extract_month_change_tokens(manifest: SnapshotManifest) -> dict[str, str]:
    rewrite_token = manifest.notes.get("rewrite")
    month_tokens = manifest.notes.get("changes", {})
    rewritten_months = (
        part
        for part in manifest.parts
        if rewrite_token and not part.startswith(_CLOSED)
    )
    return month_tokens | dict.fromkeys(rewritten_months, rewrite_token)


def _drop_superseded(
    incoming_df: DataFrame, current_df: DataFrame, reprocessed_batch_ids: list[str]
) -> DataFrame:
    """Drop records from reprocessed batches if the sale already has a newer version."""
    latest_start_df = current_df.groupBy("sale_id").agg(F.max(FROM).alias("_latest"))
    is_superseded = col(BATCH_ID).isin(reprocessed_batch_ids) & expr(
        "(_latest > _ingested_at) IS TRUE"
    )
    return (
        incoming_df.join(latest_start_df, "sale_id", "left")
        .where(~is_superseded)
        .drop("_latest")
    )
