"""Gold star schema tables: the sales fact, its monthly aggregate and the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, isnotnull, lit

from tierhouse.functions.dates import date_key, year_month
from tierhouse.operators.joins import full_join_aggregates, union_all
from tierhouse.operators.quality import aggregate_orphan_keys
from tierhouse.operators.scd2 import current_rows
from tierhouse.periods import DateRange

CALENDAR_RANGE = DateRange(date(2018, 1, 1), date(2030, 12, 31))
FISCAL_YEAR_START_MONTH = 7

FACT_COLUMNS = (
    "sale_id",
    "customer_id",
    "product_id",
    "sale_date",
    "quantity",
    "unit_price",
    "revenue",
    "region",
)

# Weeks are ISO weeks, Sunday is day 1, and a fiscal year is named after the year it ends in.
CALENDAR_COLUMNS = {
    "date": "day",
    "date_key": "year(day) * 10000 + month(day) * 100 + day(day)",
    "year": "year(day)",
    "quarter": "quarter(day)",
    "month_num": "month(day)",
    "month_name": "date_format(day, 'MMMM')",
    "month_short": "monthname(day)",
    "year_month": "date_format(day, 'yyyy-MM')",
    "week_of_year": "weekofyear(day)",
    "day_of_week": "dayofweek(day)",
    "day_name": "date_format(day, 'EEEE')",
    "is_weekend": "weekday(day) >= 5",
    "is_month_end": "day = last_day(day)",
    "fiscal_year": f"year(add_months(day, {(13 - FISCAL_YEAR_START_MONTH) % 12}))",
}


def get_current_facts(history_df: DataFrame) -> DataFrame:
    """Select the fact columns from the current Silver records."""
    return current_rows(history_df).select(*FACT_COLUMNS)


def with_calendar_keys(fact_df: DataFrame) -> DataFrame:
    """Add the ``date_key`` and ``year_month`` join keys for the date dimension."""
    return fact_df.withColumns(
        {"date_key": date_key("sale_date"), "year_month": year_month("sale_date")}
    )


def group_by_month_and_region(fact_df: DataFrame) -> GroupedData:
    """Group sales by the ``year_month`` of the sale date and by ``region``."""
    return fact_df.groupBy(year_month("sale_date").alias("year_month"), "region")


def monthly_sales(fact_df: DataFrame) -> DataFrame:
    """Aggregate revenue, units, orders and customers by month and region.

    These aggregates intentionally differ from the measures of the same name: they sum rounded
    line amounts, average per row, and exclude null customer IDs from the customer count.
    """
    grouped = group_by_month_and_region(fact_df)
    # Compute distinct counts separately to avoid keeping partial totals for every distinct ID.
    counts_df = grouped.agg(
        F.expr("count(DISTINCT sale_id) AS order_count"),
        F.expr("count(DISTINCT customer_id) AS unique_customers"),
    )
    totals_df = grouped.agg(
        F.expr("sum(revenue) AS total_revenue"),
        F.expr("sum(quantity) AS total_units"),
        F.expr("round(avg(revenue), 2) AS avg_order_value"),
        F.expr("max(revenue) AS max_order_value"),
        F.expr("min(sale_date) AS period_start"),
        F.expr("max(sale_date) AS period_end"),
    )
    join_keys = ["year_month", "region"]
    leading_cols = [
        *join_keys,
        "total_revenue",
        "total_units",
        "order_count",
        "unique_customers",
    ]
    return full_join_aggregates([totals_df, counts_df], join_keys).select(
        *leading_cols, *totals_df.drop(*leading_cols).columns
    )


def aggregate_daily_sales(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Aggregate row count, units and revenue per calendar day, zero-filling days without sales."""
    totals_df = fact_df.groupBy(F.expr("sale_date AS date")).agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("sum(quantity) AS total_units"),
        F.expr("sum(revenue) AS total_revenue"),
    )
    return calendar_df.join(totals_df, "date", "left").fillna(0, totals_df.columns[1:])


def with_inferred_members(
    dimension_df: DataFrame, fact_df: DataFrame, key: str
) -> DataFrame:
    """Add a placeholder row, flagged ``is_inferred``, for each fact key missing from the dimension.

    This handles late-arriving dimensions, such as a customer loaded after their sale. The sale is
    reported under its own key until the real row replaces the placeholder. Null keys are skipped.
    """
    orphans_df = aggregate_orphan_keys(
        fact_df, dimension_df, key, [lit(True).alias("is_inferred")]
    )
    existing_df = dimension_df.withColumn("is_inferred", lit(False))
    return union_all([existing_df, orphans_df.where(isnotnull(key))])


def build_date_dimension(
    spark: SparkSession, date_range: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Build the date dimension from ``CALENDAR_COLUMNS``, with one row per day."""
    day = date_add(lit(date_range.first), F.expr("int(id)"))
    date_spine_df = spark.range(0, date_range.days, numPartitions=1).select(
        day.alias("day")
    )
    return date_spine_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in CALENDAR_COLUMNS.items())
    )
