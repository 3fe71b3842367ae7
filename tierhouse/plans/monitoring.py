"""Monitoring queries for load jobs and source databases."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.inputs import AS_OF, INCREMENTAL_SOURCES
from tierhouse.reports import loads, telemetry
from tierhouse.sales import SOURCE_COLUMNS
from tierhouse.sources.parquet import make_folder_reader, read_table


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's watermark age and its logged success and failure counts.

    Returns one row per control table entry. A stale watermark indicates a stalled load or an idle
    source. ``total_runs`` counts log entries of every status.
    """
    control_df = read_table(spark, data_dir, "load_control")
    return loads.health(control_df, read_table(spark, data_dir, "load_run_log"), AS_OF)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows newer than each load's watermark in the available sources.

    Returns one row per control table entry for those sources, to distinguish a stalled load from an
    idle source. Also counts rows with a null change timestamp, which no load will copy.
    """
    reader = make_folder_reader(spark, data_dir)
    sources = {source: reader(source) for source in INCREMENTAL_SOURCES}
    return loads.compute_backlog(read_table(spark, data_dir, "load_control"), sources)


def load_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and duration of every run with a logged start.

    The log does not link a run's start and end, so each start is paired with the next entry for the
    same source. If that entry is missing or is another start, the run is marked UNFINISHED.
    """
    return loads.run_durations(read_table(spark, data_dir, "load_run_log"))


def load_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's streaks of consecutive failures and their recovery times.

    Returns one row per streak, with the failure count and the timestamps of the first failure, last
    failure and next success. The recovery time is null while the outage is ongoing.
    """
    return loads.failure_streaks(read_table(spark, data_dir, "load_run_log"))


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales rows that a watermark-based load would skip, with the reason.

    A row is skipped if its change timestamp is null, or at or below the watermark set by earlier
    batches. The latter is either a redelivery (harmless) or a late-arriving row (data loss).
    """
    raw_df = read_table(spark, data_dir, "raw_sales")
    missed_df = loads.find_rows_missed_by_watermark(
        raw_df, SOURCE_COLUMNS, "modified_date"
    )
    return missed_df.select(
        "sale_id", "modified_date", "_batch_id", "watermark", "reason"
    )


def top_missing_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 missing index suggestions per database, ranked by estimated benefit.

    The benefit is the product of the affected statements' cost, expected percentage saving and
    execution count. Each row includes the suggested index columns.
    """
    return telemetry.top_index_suggestions(
        read_table(spark, data_dir, "missing_indexes")
    )


def redundant_index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially redundant pairs of indexes of the same type on the same table.

    Every index slows writes, so similar ones are worth reviewing. Index columns are not compared,
    so verify the recommendation before dropping the later index.
    """
    return telemetry.similar_index_pairs(read_table(spark, data_dir, "index_catalog"))


def redundant_index_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with multiple indexes of the same type.

    Returns one row per table and index type, with the index count and the oldest index's name.
    Prefer this to ``redundant_index_pairs`` for tables with many indexes.
    """
    return telemetry.similar_index_groups(read_table(spark, data_dir, "index_catalog"))


def top_expensive_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cached statements with the highest average elapsed time.

    These are the first candidates for tuning. Each row includes average elapsed time, logical reads
    and CPU time, plus the statement text extracted from its cached batch.
    """
    return telemetry.get_slowest_statements(read_table(spark, data_dir, "query_cache"))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tables by storage size within each database.

    Shows which tables to partition or archive first. Each table has one row per distinct row count
    among its partitions and indexes.
    """
    return telemetry.get_storage_by_table(read_table(spark, data_dir, "index_catalog"))
