"""Data quality queries for raw and processed sales."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.lakehouse import BATCH_ID, Run
from tierhouse.operators.quality import run_checks
from tierhouse.operators.sketches import profile_text
from tierhouse.plans.inputs import AS_OF, TODAY, read_facts, read_typed_sales
from tierhouse.reports.quality import (
    build_orphan_report,
    quality_report,
    summarize_rejections,
    count_rows_by_stage,
)
from tierhouse.sales import TEXT_COLUMNS, build_sales_checks
from tierhouse.sources.parquet import read_table
from tierhouse.star import CALENDAR_RANGE


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks on the current Silver rows.

    Returns one PASS or FAIL row per check: missing IDs, negative prices, duplicate IDs, future
    dates and unknown customers. A check passes if it has no violations. Review the results before
    building Gold.
    """
    history_df = read_table(spark, data_dir, "sales_history")
    return quality_report(
        history_df, read_table(spark, data_dir, "dim_customer"), TODAY
    )


def landing_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks on each raw batch, before any filtering.

    Returns five rows per batch. Invalid rows never reach Silver, so use this to trace them to the
    batch that introduced them.
    """
    checks = build_sales_checks(read_table(spark, data_dir, "dim_customer"), TODAY)
    return run_checks(read_typed_sales(spark, data_dir), checks, [BATCH_ID])


def approx_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, max length and approximate distinct count per batch and text column.

    Gives an overview of each batch in a single pass over the raw text. Only the distinct count is
    approximate, with a standard error below 1%.
    """
    return profile_text(
        read_table(spark, data_dir, "raw_sales"), [BATCH_ID], TEXT_COLUMNS
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, and the sales missing from Silver as a result, by failed rules.

    Returns one row per batch and combination of failed rules. A rejected row has little impact if
    the same sale also has a valid row; ``lost_sales`` counts the sales that have none.
    """
    history_df = read_table(spark, data_dir, "sales_history")
    return summarize_rejections(read_typed_sales(spark, data_dir), history_df, TODAY)


def orphan_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table foreign keys with no matching dimension row, and the affected revenue.

    Returns one row per dimension and orphan key, including null. These fact rows appear under a
    blank label in reports, or are excluded when the dimension is filtered.
    """
    dimensions = {
        "customer": (read_table(spark, data_dir, "dim_customer"), "customer_id"),
        "product": (read_table(spark, data_dir, "dim_product"), "product_id"),
        "region": (read_table(spark, data_dir, "dim_region"), "region"),
    }
    return build_orphan_report(read_facts(spark, data_dir), dimensions, CALENDAR_RANGE)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage from landing to Gold.

    Returns eight counts for reconciliation: landed, valid, rejected, quarantined, deduplicated,
    Silver, fact table and monthly aggregate.
    """
    history_df = read_table(spark, data_dir, "sales_history")
    return count_rows_by_stage(
        read_typed_sales(spark, data_dir), history_df, Run("preview", AS_OF)
    )
