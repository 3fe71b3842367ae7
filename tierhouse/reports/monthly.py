"""Aggregates by month and region, and rollups derived from them without rescanning the facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tierhouse.functions.dates import year_month
from tierhouse.measures import Filters, SalesModel
from tierhouse.measures.formulas import base_measure
from tierhouse.operators.forecast import seasonal_forecast
from tierhouse.operators.joins import full_join_aggregates
from tierhouse.operators.sketches import (
    distinct_sketch,
    merged_distinct_estimate,
    percentiles,
)
from tierhouse.star import group_by_month_and_region, with_calendar_keys

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def quarterly_territory_totals(monthly: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up the monthly aggregate by quarter and territory.

    Distinct customer counts are non-additive, so they are omitted.
    """
    quarter_keys = [
        expr("year(period_start) AS year"),
        expr("quarter(period_start) AS quarter"),
    ]
    return (
        monthly.join(regions, "region", "left")
        .groupBy(*quarter_keys, "territory")
        .agg(
            expr("sum(total_revenue) AS total_revenue"),
            expr("sum(total_units) AS total_units"),
            expr("sum(order_count) AS order_count"),
            expr("max(max_order_value) AS max_order_value"),
            expr("min(period_start) AS period_start"),
            expr("max(period_end) AS period_end"),
        )
    )


def reconcile_with_measures(monthly: DataFrame, model: SalesModel) -> DataFrame:
    """Reconcile the monthly aggregate with the model's measures and flag whether they agree.

    Some differences are expected: the aggregate sums amounts rounded to cents (up to half a cent
    of error per row) and does not count null customers. A larger difference, or a month and region
    present on only one side, means that the aggregate is stale.
    """
    keys = ["year_month", "region"]
    stored = monthly.selectExpr(
        *keys, "total_revenue AS stored_revenue", "unique_customers AS stored_customers"
    )
    measured = (
        model.rows(keys)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS fact_rows"),
            base_measure("total_revenue").alias("measured_revenue"),
            base_measure("unique_customers").alias("measured_customers"),
            expr("max(int(customer_id IS NULL)) AS missing_customer"),
        )
    )
    return full_join_aggregates([stored, measured], keys).selectExpr(
        *keys,
        "stored_revenue",
        "measured_revenue",
        "cast(stored_revenue - measured_revenue AS decimal(38,4)) AS revenue_gap",
        "stored_customers",
        "measured_customers",
        """(abs(revenue_gap) <= fact_rows * 0.005
            AND stored_customers + missing_customer = measured_customers) IS TRUE AS agrees""",
    )


def monthly_customer_sketches(facts: DataFrame) -> DataFrame:
    """Aggregate revenue and a mergeable distinct-customer sketch by month and region."""
    return group_by_month_and_region(facts).agg(
        expr("year(min(sale_date)) AS year"),
        expr("sum(revenue) AS total_revenue"),
        distinct_sketch("customer_id").alias("customers"),
    )


def customer_rollup(sketches: DataFrame) -> DataFrame:
    """Aggregate revenue and approximate distinct customers over a cube of year and region."""
    cube = sketches.cube("year", "region").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'year_region', 'year', 'region', 'all') AS level"
        ),
        expr("sum(total_revenue) AS total_revenue"),
        merged_distinct_estimate("customers").alias("approx_customers"),
    )
    return cube.select("level", "year", "region", "total_revenue", "approx_customers")


def order_value_percentiles(facts: DataFrame) -> DataFrame:
    """Return approximate p50, p90 and p99 line revenue by month and region."""
    keyed_facts = with_calendar_keys(facts)
    estimates = percentiles(
        keyed_facts, ["year_month", "region"], "revenue", _PERCENTILES
    )
    return estimates.withColumnRenamed("row_count", "fact_rows")


def proposed_targets(model: SalesModel) -> DataFrame:
    """Forecast each region's next twelve months of revenue from its trend and seasonality."""
    by_month = model.with_attribute("month", trunc("sale_date", "month"))
    revenue = by_month.revenue(["region", "month"], Filters(dates=model.calendar))
    return seasonal_forecast(revenue, ["region"], "month", "total_revenue").select(
        "region",
        year_month("month").alias("year_month"),
        "training_months",
        expr("forecast AS forecast_revenue"),
    )
