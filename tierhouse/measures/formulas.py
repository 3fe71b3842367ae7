"""Measure definitions, each evaluated per report cell.

A sum over no facts is null. Differences and comparisons treat null revenue as 0.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    format_string,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

from tierhouse.functions.numbers import growth, ratio, format_whole_dollars
from tierhouse.periods import DateRange, Grain

LINE_AMOUNT = "quantity * unit_price"

# Aggregates of the cell's facts. Revenue is not rounded, and null counts as one distinct value.
BASE = {
    "total_revenue": f"sum({LINE_AMOUNT})",
    "total_orders": "count(DISTINCT sale_id) + max(int(sale_id IS NULL))",
    "total_units_sold": "sum(quantity)",
    "unique_customers": "count(DISTINCT customer_id) + max(int(customer_id IS NULL))",
}

# Revenue over a date range relative to the cell's period. The range overrides any date slicer.
SPAN_MEASURES: dict[str, Callable[[DateRange], DateRange]] = {
    "revenue_mtd": lambda period: period.to_date(Grain.MONTH),
    "revenue_qtd": lambda period: period.to_date(Grain.QUARTER),
    "revenue_ytd": lambda period: period.to_date(Grain.YEAR),
    "revenue_py": lambda period: period.shifted(-12),
    "revenue_pm": lambda period: period.shifted(-1),
    "rolling_3m_revenue": lambda period: period.trailing(3),
    "rolling_12m_revenue": lambda period: period.trailing(12),
}

# Dense ranks of one attribute's values by revenue, partitioned by the other grouping keys.
RANK_MEASURES = {
    "customer_revenue_rank": "customer_name",
    "product_revenue_rank": "product_name",
}

TARGET_MEASURE = "target_revenue"

# Amber threshold (percent either side of the target), RAG status labels and title template.
TARGET_MARGIN_PERCENT = 5
GREEN = "Green - On Track"
AMBER = "Amber - At Risk"
RED = "Red - Behind"
TITLE_TEMPLATE = "Sales Dashboard - %s  |  Revenue: %s"


def average_order_value(revenue: Column, orders: Column) -> Column:
    """Return revenue per order, or 0 if there are no orders."""
    return zeroifnull(ratio(revenue, orders))


def target_status(revenue: Column, target: Column) -> Column:
    """Return green if at least 5% above target, red if more than 5% below, and amber otherwise.

    A null or zero target is amber. Comparing decimals instead of dividing keeps thresholds exact.
    """
    target = nullifzero(target)
    variance = (zeroifnull(revenue) - target) * when(target < 0, -100).otherwise(100)
    margin = F.abs(target) * TARGET_MARGIN_PERCENT
    return (
        when(variance >= margin, GREEN).when(variance < -margin, RED).otherwise(AMBER)
    )


def title(revenue: Column, last_day: Column) -> Column:
    """Format the dashboard title from the cell's revenue and the month of its last day."""
    amount = coalesce(format_whole_dollars(revenue), lit(""))
    return format_string(TITLE_TEMPLATE, date_format(last_day, "MMMM yyyy"), amount)


class DerivedMeasure(NamedTuple):
    """A measure computed from other values in the same cell."""

    formula: Callable[..., Column]
    inputs: tuple[str, ...]


DERIVED_MEASURES = {
    "average_order_value": DerivedMeasure(
        average_order_value, ("total_revenue", "total_orders")
    ),
    "revenue_yoy_pct": DerivedMeasure(growth, ("total_revenue", "revenue_py")),
    "revenue_mom_pct": DerivedMeasure(growth, ("total_revenue", "revenue_pm")),
    "revenue_pct_of_total": DerivedMeasure(ratio, ("total_revenue", "_all_revenue")),
    "revenue_pct_of_region": DerivedMeasure(
        ratio, ("total_revenue", "_region_revenue")
    ),
    "revenue_pct_of_selection": DerivedMeasure(
        ratio, ("total_revenue", "_selected_revenue")
    ),
    "revenue_vs_target": DerivedMeasure(growth, ("total_revenue", TARGET_MEASURE)),
    "rag_status": DerivedMeasure(target_status, ("total_revenue", TARGET_MEASURE)),
    "title": DerivedMeasure(title, ("total_revenue", "_last_day")),
    "last_date": DerivedMeasure(lambda day: day, ("_last_day",)),
}

MEASURES = (*BASE, *SPAN_MEASURES, *RANK_MEASURES, TARGET_MEASURE, *DERIVED_MEASURES)


def base_measure(name: str) -> Column:
    """Return a base measure's aggregate expression, aliased to its name."""
    return expr(f"{BASE[name]} AS {name}")


def get_required_inputs(measures: Iterable[str]) -> set[str]:
    """Return the names of the columns required to compute the given measures."""
    required = set()
    for name in measures:
        required.update(
            DERIVED_MEASURES[name].inputs if name in DERIVED_MEASURES else [name]
        )
        if name in RANK_MEASURES:
            required.add("total_revenue")
    return required


def read_measure(name: str) -> Column | str:
    """Return a measure's column name or expression, assuming its input columns are present."""
    if name not in DERIVED_MEASURES:
        return name
    formula, inputs = DERIVED_MEASURES[name]
    return formula(*map(col, inputs)).alias(name)
