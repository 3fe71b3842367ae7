"""A restartable pipeline from landing files through Bronze, Silver and quality checks to Gold."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierhouse.jobs.bronze import collect_batch_ids, ingest_batches_with_metadata
from tierhouse.jobs.gold import build_gold
from tierhouse.jobs.monthly_refresh import refresh_gold
from tierhouse.jobs.silver import get_month_change_tokens, run_silver
from tierhouse.lakehouse import BATCH_ID, Lakehouse, Run
from tierhouse.reports.quality import quality_report
from tierhouse.sources import files
from tierhouse.sources.parquet import read_landing
from tierhouse.sources.tables import FolderTable

LAYERS = ("bronze", "silver", "quality", "gold")
QUALITY_TABLE = "quality_report"

_log = logging.getLogger(__name__)


def run_medallion(
    lake: Lakehouse,
    source: str,
    landing: Sequence[str],
    customers: DataFrame,
    run: Run,
    initial_history: DataFrame | None = None,
    rebuild_gold: bool = True,
) -> list[str]:
    """Process the batches in the ``landing`` folders through to Gold; return the layers that ran.

    The landing files must already contain batch metadata. Each layer writes a completion marker
    under the run's batch id, and a restart with that id resumes at the first layer without one.
    Layers are idempotent, so a failure before the marker is written is safe. Quality checks are
    non-blocking. If ``rebuild_gold`` is false, only changed months are overwritten in Gold.
    """
    silver = lake.silver(source)

    def load_bronze() -> None:
        ingest_batches_with_metadata(lake, source, read_landing(lake.spark, *landing))

    def load_silver() -> None:
        batch_filter = col(BATCH_ID).isin(
            collect_batch_ids(read_landing(lake.spark, *landing))
        )
        run_silver(
            lake,
            source,
            run,
            lake.bronze(source).read().where(batch_filter),
            initial_history,
        )

    def run_quality_checks() -> None:
        write_quality_report(lake, source, customers, run)

    def load_gold() -> None:
        if rebuild_gold:
            build_gold(
                lake, silver.read(), run, seen=get_month_change_tokens(lake, source)
            )
        else:
            refresh_gold(lake, source, run)

    steps = dict(
        zip(
            LAYERS,
            (load_bronze, load_silver, run_quality_checks, load_gold),
            strict=True,
        )
    )
    pending = get_pending_layers(lake, source, run.batch_id)
    for layer in pending:
        steps[layer]()
        files.touch(lake.spark, f"{_marker_dir(lake, source, run.batch_id)}/{layer}")
        _log.info("Run %s of %s finished %s", run.batch_id, source, layer)
    return pending


def get_pending_layers(lake: Lakehouse, source: str, batch_id: str) -> list[str]:
    """Return the layers with no completion marker for this batch id, in execution order."""
    completed = files.list_names(lake.spark, _marker_dir(lake, source, batch_id))
    return [layer for layer in LAYERS if layer not in completed]


def quality_report_table(lake: Lakehouse) -> FolderTable:
    """Return the table of Silver quality check results, partitioned by batch id."""
    return lake.folder_table("ops", QUALITY_TABLE, BATCH_ID)


def write_quality_report(
    lake: Lakehouse, source: str, customers: DataFrame, run: Run
) -> None:
    """Validate the source's current Silver rows and write the results under the run's batch id."""
    silver = lake.silver(source)
    report_df = quality_report(silver.read(), customers, run.today, silver.name)
    output_df = report_df.withColumns(
        {"checked_at": lit(run.now), BATCH_ID: lit(run.batch_id)}
    )
    quality_report_table(lake).replace_partitions(output_df)


def _marker_dir(lake: Lakehouse, source: str, batch_id: str) -> str:
    return files.get_partition_path(lake.path("runs", source), "batch", batch_id)
