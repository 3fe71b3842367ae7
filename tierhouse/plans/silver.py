"""Queries that cleanse raw sales and maintain, audit or repair their SCD2 history."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.jobs.audit import add_source_metadata
from tierhouse.jobs.silver import quarantine, repair_history, run_silver
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.operators.scd2 import CURRENT, FROM, TO, Scd2Policy, versions_as_of
from tierhouse.plans.inputs import AS_OF, SALES_SOURCE, TODAY, read_typed_sales
from tierhouse.reports.history import (
    amount_corrections,
    build_change_set,
    restatements,
    totals_as_of,
)
from tierhouse.sales import TRACK_ALL, TRACK_MEASURES, TYPED_COLUMNS, build_sales_rules
from tierhouse.sources.parquet import read_table
from tierhouse.star import FACT_COLUMNS

_RUN = Run("silver-1", AS_OF)


def silver_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales cast to the Silver schema, with revenue and a validity flag.

    One row per raw row. Unparseable numbers become 0 and unparseable dates null, so bad values
    cannot fail the job. A valid sale has an id, a positive quantity and price, and a date no later
    than today.
    """
    is_valid = build_sales_rules(TODAY).is_valid().alias("is_valid")
    return read_typed_sales(spark, data_dir).select(*TYPED_COLUMNS, is_valid)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected sales to the quarantine table and return it.

    Rows that fail validation are stored with their typed values so they can be corrected at the
    source. Identical rejected rows are deduplicated within each batch.
    """
    lake = Lakehouse.scratch(spark)
    quarantine(lake, SALES_SOURCE, read_typed_sales(spark, data_dir), _RUN)
    return (
        lake.quarantine(SALES_SOURCE)
        .read()
        .select(*TYPED_COLUMNS, "_quarantine_reason")
    )


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from raw sales and return the Silver table.

    The lakehouse starts empty. Rejected rows are quarantined, and each sale's latest valid record
    becomes its first, open-ended version.
    """
    return _run_and_read_silver(spark, data_dir, history=None)


def silver_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw sales into the existing SCD2 history and return the full history.

    When a sale's latest valid record differs in quantity or revenue, its current version is closed
    and a new one opened, so earlier reports remain reproducible. New sales are inserted, changes
    that affect only untracked columns are discarded, and rejected rows are quarantined.
    """
    return _run_and_read_silver(
        spark, data_dir, read_table(spark, data_dir, "sales_history")
    )


def scd2_backfill_all_columns(
    spark: SparkSession, data_dir: str, versioning: Scd2Policy = TRACK_ALL
) -> DataFrame:
    """Backfill raw batches in order, tracking every business column, and return the history.

    Use this to catch up after missed runs. A single merge of all batches would keep only each
    sale's final state; here every batch that changes a sale creates a version, effective from that
    batch's ingestion time.
    """
    history = read_table(spark, data_dir, "sales_history")
    return _run_and_read_silver(spark, data_dir, history, versioning, per_batch=True)


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 merge for each incoming sale, including corrections it would discard.

    One row per incoming sale, with its stored and incoming measures. The change type is ``new``,
    ``changed``, ``unchanged``, or ``discarded`` if only untracked columns differ. Nothing is
    written.
    """
    history = read_table(spark, data_dir, "sales_history")
    return build_change_set(history, read_typed_sales(spark, data_dir), TODAY)


def history_as_of_totals(
    spark: SparkSession, data_dir: str, first_month: date = date(2019, 2, 1)
) -> DataFrame:
    """Return Silver totals by region as of the start of each month up to today.

    One row per month and region, with the count, units and revenue of the versions effective at
    that time. These are the totals that a report run on that day would have shown.
    """
    return totals_as_of(
        read_table(spark, data_dir, "sales_history"), first_month, TODAY
    )


def history_point_in_time(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the Silver facts.

    One row per version effective at ``instant``, with its validity interval. Use it in place of
    the current facts to reproduce a past report at any grain.
    """
    history = read_table(spark, data_dir, "sales_history")
    return versions_as_of(history, instant).select(*FACT_COLUMNS, FROM, TO)


def history_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every correction to a sale's quantity or revenue, with old and new values.

    One row per version whose measures differ from the previous version, with its effective time
    and the Silver run that wrote it. This is the audit trail for restated totals.
    """
    return amount_corrections(read_table(spark, data_dir, "sales_history"))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose stored versions violate SCD2 invariants.

    One row per affected sale, with counts of its versions, current rows, gaps, overlaps and
    redundant versions. A sale with two current rows is double-counted in Gold, and a sale with
    none is missing from it.
    """
    return TRACK_MEASURES.audit(read_table(spark, data_dir, "sales_history"))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history with contiguous versions and one current row per sale, and return it.

    This fixes the violations reported by the integrity audit. Versions with unchanged measures are
    dropped, each remaining version ends when the next begins, and the last is open-ended.
    """
    history = read_table(spark, data_dir, "sales_history")
    repaired = repair_history(Lakehouse.scratch(spark), SALES_SOURCE, history, _RUN)
    return repaired.rows.select(*FACT_COLUMNS, FROM, TO, CURRENT)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare originally loaded revenue with corrected revenue by month and region.

    One row per month and region, comparing the first and latest versions of its sales. A correction
    to a sale's month or region appears as a decrease in one row and an increase in another.
    """
    return restatements(read_table(spark, data_dir, "sales_history"))


def _run_and_read_silver(
    spark: SparkSession,
    data_dir: str,
    history: DataFrame | None,
    versioning: Scd2Policy = TRACK_MEASURES,
    per_batch: bool = False,
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    bronze = add_source_metadata(read_table(spark, data_dir, "raw_sales"), SALES_SOURCE)
    run_silver(lake, SALES_SOURCE, _RUN, bronze, history, versioning, per_batch)
    return lake.silver(SALES_SOURCE).read().select(*TYPED_COLUMNS, FROM, TO, CURRENT)
