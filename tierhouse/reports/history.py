"""SCD2 history reports: point-in-time totals, restatements, corrections and merge previews."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tierhouse.functions.dates import month_index, utc_date
from tierhouse.operators.joins import prefilter_by_keys
from tierhouse.operators.running import running_totals
from tierhouse.operators.scd2 import FROM, TO
from tierhouse.periods import DateRange, Grain
from tierhouse.sales import ATTRIBUTE_COLUMNS, TRACK_MEASURES, get_latest_valid_sales
from tierhouse.star import group_by_month_and_region


def totals_as_of(history: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Return active version count, units and revenue by region at each month start (00:00 UTC).

    Each version is added to a running total at the first month start in its validity interval and
    subtracted at the first one after it. This scans the history once and avoids a range join.
    """
    origin = lit(Grain.MONTH.start(first_month))
    num_months = len(DateRange(first_month, last_month).split(Grain.MONTH))

    def ceil_to_month(timestamp_col: str) -> Column:
        date_before = utc_date(expr(f"{timestamp_col} - INTERVAL 1 MICROSECOND"))
        month_offset = greatest(
            month_index(date_before) + 1 - month_index(origin), lit(0)
        )
        return when(isnull(timestamp_col), num_months).otherwise(month_offset)

    measures = {
        "versions_in_force": "count(*)",
        "total_units": "sum(quantity)",
        "total_revenue": "sum(revenue)",
    }
    intervals = (
        history.withColumns(
            {"enters": ceil_to_month(FROM), "leaves": ceil_to_month(TO)}
        )
        .groupBy("region", "enters", greatest("enters", "leaves").alias("leaves"))
        .agg(*(expr(f"{agg_expr} AS {name}") for name, agg_expr in measures.items()))
    )
    deltas = intervals.selectExpr(
        "*", "posexplode(array(enters, leaves)) AS (is_end, step)"
    ).withColumns({name: expr(f"if(is_end = 1, -{name}, {name})") for name in measures})
    totals = running_totals(
        deltas,
        ["region"],
        "step",
        num_months,
        list(measures),
        expr("versions_in_force > 0"),
    )
    return totals.select(add_months(origin, "step").alias("as_of"), "region", *measures)


def restatements(history: DataFrame) -> DataFrame:
    """Compare original and latest sale counts and revenue by month and region."""
    version = struct(FROM, "sale_date", "region", "revenue")
    bounds = history.groupBy("sale_id").agg(
        array(F.min(version), F.max(version)).alias("ends")
    )
    versions = bounds.selectExpr("posexplode(ends) AS (position, version)").selectExpr(
        "position = 0 AS is_first", "version.*"
    )
    totals = group_by_month_and_region(versions).agg(
        expr("count_if(is_first) AS first_sales"),
        expr("zeroifnull(sum(revenue) FILTER (WHERE is_first)) AS first_revenue"),
        expr("count_if(NOT is_first) AS latest_sales"),
        expr("zeroifnull(sum(revenue) FILTER (WHERE NOT is_first)) AS latest_revenue"),
    )
    return totals.withColumn("restatement", expr("latest_revenue - first_revenue"))


def amount_corrections(history: DataFrame) -> DataFrame:
    """Return each version that changed a sale's quantity or revenue, with old and new values."""
    return TRACK_MEASURES.corrections(history).selectExpr(
        "sale_id",
        f"{FROM} AS corrected_at",
        "_silver_batch_id",
        "before.quantity AS old_quantity",
        "quantity AS new_quantity",
        "before.revenue AS old_revenue",
        "revenue AS new_revenue",
    )


def build_change_set(
    history: DataFrame, typed_sales: DataFrame, today: date
) -> DataFrame:
    """Return one row per valid incoming sale, with its ``change_type`` and old and new measures."""
    existing = prefilter_by_keys(history, typed_sales, TRACK_MEASURES.keys)
    return TRACK_MEASURES.compare(
        existing, get_latest_valid_sales(typed_sales, today), ATTRIBUTE_COLUMNS
    ).selectExpr(
        "sale_id",
        "change_type",
        "stored.quantity AS old_quantity",
        "quantity AS new_quantity",
        "stored.revenue AS old_revenue",
        "revenue AS new_revenue",
    )
