"""The nightly job: load the sales source incrementally, then process it through every layer."""

from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame

from tierhouse.jobs.control import DEFAULT_WATERMARK_COLUMN
from tierhouse.jobs.incremental_load import (
    list_committed_batches,
    load_source,
    plan_next_load,
)
from tierhouse.jobs.medallion import get_pending_layers, run_medallion
from tierhouse.jobs.run_log import raise_on_failure
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.sources.parquet import SourceReader


def run_nightly(
    lake: Lakehouse,
    reader: SourceReader,
    job: str,
    source: str,
    customers: DataFrame,
    now: datetime,
    watermark_column: str = DEFAULT_WATERMARK_COLUMN,
    initial_history: DataFrame | None = None,
) -> list[str]:
    """Load and publish the source's changes; return the ids of the batches published to Gold.

    These include the new batch and any that an earlier run landed but did not finish, so a rerun
    recovers from a failure. Previously published batches are not read, only changed months are
    overwritten in Gold, and no layer runs if there are no changes to process.
    """
    raise_on_failure([load_source(lake, reader, job, source, watermark_column, now)])
    committed_batches = list_committed_batches(
        lake, plan_next_load(lake, job, source, watermark_column, now)
    )

    # A run uses the id of its latest batch and also covers all earlier pending batches.
    pending_batches = sorted(
        takewhile(
            lambda batch_id: get_pending_layers(lake, source, batch_id),
            committed_batches[::-1],
        )
    )
    if pending_batches:
        landing_paths = [lake.landing(source, batch_id) for batch_id in pending_batches]
        run = Run(pending_batches[-1], now)
        run_medallion(
            lake,
            source,
            landing_paths,
            customers,
            run,
            initial_history,
            rebuild_gold=False,
        )
    return pending_batches
