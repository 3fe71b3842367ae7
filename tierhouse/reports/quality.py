"""Data quality reports: check results, rejection reasons, orphan keys and row counts by stage."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, trunc

from tierhouse.lakehouse import Run
from tierhouse.operators.joins import prefilter_by_keys, full_join_aggregates, union_all
from tierhouse.operators.quality import aggregate_orphan_keys, run_checks
from tierhouse.operators.ranking import with_row_number
from tierhouse.operators.scd2 import current_rows
from tierhouse.periods import DateRange
from tierhouse.sales import (
    TRACK_MEASURES,
    preview_changes,
    build_sales_checks,
    build_sales_rules,
)


def quality_report(
    history: DataFrame,
    customers: DataFrame,
    today: date,
    table_name: str = "silver.sales",
) -> DataFrame:
    """Run the five quality checks on current Silver rows and number the results, passes first."""
    results = run_checks(current_rows(history), build_sales_checks(customers, today))
    report = results.select(
        lit(table_name).alias("table_name"), "check_name", "failed_rows", "result"
    )
    return with_row_number(report, [desc("result"), "check_name"], "report_order")


def summarize_rejections(
    typed_sales: DataFrame, history: DataFrame, today: date
) -> DataFrame:
    """Count rejected rows and lost sales by batch and combination of failed rules.

    A sale is lost if it has no valid row in any batch and does not already exist in Silver.
    """
    rules = build_sales_rules(today)
    rejected = (
        rules.rejected(typed_sales)
        .groupBy("sale_id", "_batch_id", rules.reasons().alias("reasons"))
        .count()
    )
    existing = prefilter_by_keys(history, typed_sales, ["sale_id"])
    retained_ids = union_all(
        [rules.valid(typed_sales).select("sale_id"), existing.select("sale_id")]
    )
    return (
        rejected.join(
            retained_ids.distinct().withColumn("is_safe", lit(True)), "sale_id", "left"
        )
        .groupBy("_batch_id", "reasons")
        .agg(
            expr("sum(count) AS rejected_rows"),
            expr("count_if(sale_id IS NOT NULL AND is_safe IS NULL) AS lost_sales"),
        )
    )


def build_orphan_report(
    facts: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, str]],
    calendar: DateRange,
) -> DataFrame:
    """Aggregate facts by orphan key for each named ``(dimension, key)`` pair and the calendar."""
    aggregates = [
        expr("count(*) AS fact_rows"),
        expr("sum(revenue) AS total_revenue"),
        expr("min(sale_date) AS first_sale_date"),
    ]
    orphans = {
        name: aggregate_orphan_keys(facts, dimension, key, aggregates)
        for name, (dimension, key) in dimensions.items()
    }
    outside_calendar = facts.where(
        ~col("sale_date").between(calendar.first, calendar.last)
    )
    orphans["date"] = outside_calendar.groupBy("sale_date").agg(*aggregates)
    return union_all(
        orphan_keys.select(
            lit(name).alias("dimension"),
            orphan_keys[0].cast("string").alias("key_value"),
            *orphan_keys.columns[1:],
        )
        for name, orphan_keys in orphans.items()
    )


def count_rows_by_stage(
    typed_sales: DataFrame, history: DataFrame, run: Run
) -> DataFrame:
    """Return the row count at each stage from landing to Gold for a dry run of the pipeline."""
    rejected = build_sales_rules(run.today).rejected(typed_sales)
    changes = preview_changes(history, typed_sales, run)
    merged = TRACK_MEASURES.merge(history, changes)
    groups = merged.groupBy(
        "_is_current", trunc("sale_date", "month"), "region"
    ).count()
    counts = [
        typed_sales.selectExpr("count(*) AS landed"),
        rejected.groupBy(*rejected.columns)
        .count()
        .selectExpr("sum(count) AS rejected", "count(*) AS quarantined"),
        changes.selectExpr("count(*) AS deduplicated"),
        groups.selectExpr(
            "sum(count) AS silver",
            "sum(count) FILTER (WHERE _is_current) AS fact",
            "count_if(_is_current) AS monthly",
        ),
    ]
    totals = (
        full_join_aggregates(counts, [])
        .fillna(0)
        .withColumn("valid", expr("landed - rejected"))
    )
    return totals.unpivot([], totals.columns, "stage", "row_count")
