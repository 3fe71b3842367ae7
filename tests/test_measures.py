"""Tests for the measure library, using worked examples and a cell-by-cell reference implementation."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.builders import facts
from tests.comparison import assert_rows_equal, run_sql
from tierhouse.measures import Filters, Request, SalesModel, evaluate
from tierhouse.measures.formulas import AMBER, GREEN, RED, SPAN_MEASURES
from tierhouse.periods import DateRange, Grain
from tierhouse.plans.inputs_sql import FACTS
from tierhouse.plans.kpis import TRADE_REVIEW, kpi_ad_hoc_request
from tierhouse.sources import schemas
from tierhouse.sources.frames import create_local_dataframe
from tierhouse.star import CALENDAR_RANGE


def days(start, end):
    return DateRange(date.fromisoformat(start), date.fromisoformat(end))


def test_date_range_shift_preserves_whole_months_and_day_of_month():
    assert days("2025-02-01", "2025-02-28").shifted(-12) == days(
        "2024-02-01", "2024-02-29"
    )
    assert days("2024-04-01", "2024-06-30").shifted(-1) == days(
        "2024-03-01", "2024-05-31"
    )
    assert days("2024-04-30", "2024-04-30").shifted(-1) == days(
        "2024-03-30", "2024-03-30"
    )
    assert days("2024-03-31", "2024-03-31").shifted(-1) == days(
        "2024-02-29", "2024-02-29"
    )
    assert days("2024-04-30", "2024-04-30").trailing(3) == days(
        "2024-02-01", "2024-04-30"
    )
    assert days("2024-04-29", "2024-04-29").trailing(3) == days(
        "2024-01-30", "2024-04-29"
    )
    assert DateRange.year(2024, first_month=7) == days("2023-07-01", "2024-06-30")


def test_time_measures_read_outside_date_filter_and_handle_gaps(spark):
    sales_df = facts(
        spark,
        *(("2023-01-15", 100), ("2023-02-28", 200), ("2023-03-10", 50)),
        *(("2024-01-31", 150), ("2024-02-29", 300), ("2024-04-30", 60)),
    )
    measures = [
        "total_revenue",
        "revenue_qtd",
        "revenue_ytd",
        "revenue_py",
        "revenue_yoy_pct",
    ]
    measures += ["revenue_mom_pct", "rolling_3m_revenue", "rolling_12m_revenue"]
    date_filter = Filters(dates=days("2024-01-01", "2024-04-30"))
    assert_rows_equal(
        evaluate(
            SalesModel(sales_df),
            Request(measures, grain=Grain.MONTH, filters=date_filter),
        ),
        [
            ("2024-01", 150, 150, 150, 100, 0.5, None, 150, 400),
            ("2024-02", 300, 450, 450, 200, 0.5, 1.0, 450, 500),
            ("2024-03", None, 450, 450, 50, -1.0, -1.0, 450, 450),
            ("2024-04", 60, 60, 510, None, None, None, 360, 510),
        ],
    )


def test_target_thresholds_are_exact(spark):
    cases = [
        *(("105", 100, GREEN), ("104.9999", 100, AMBER), ("95", 100, AMBER)),
        *(("94.9999", 100, RED), (None, 100, RED), ("1", 0, AMBER), ("1", None, AMBER)),
        ("1", -100, RED),
    ]
    cases_by_month = {f"2024-{month:02d}": case for month, case in enumerate(cases, 1)}
    sales_df = facts(
        spark,
        *(
            (f"{month}-01", revenue)
            for month, (revenue, _, _) in cases_by_month.items()
            if revenue
        ),
    )
    target_rows = [
        (month, "EAST", None, target)
        for month, (_, target, _) in cases_by_month.items()
    ]
    model = SalesModel(
        sales_df,
        targets=create_local_dataframe(
            spark, target_rows, schemas.REVENUE_TARGETS_SCHEMA
        ),
    )
    assert_rows_equal(
        evaluate(model, Request(["rag_status"], grain=Grain.MONTH)),
        [(month, status) for month, (_, _, status) in cases_by_month.items()],
    )


def test_title_rounds_half_up_and_omits_amount_without_sales(spark):
    sales_df = facts(spark, ("2024-02-03", "1234.50"))
    model = SalesModel(sales_df, calendar=days("2024-02-01", "2024-03-31"))
    assert_rows_equal(
        evaluate(model, Request(["title"], grain=Grain.MONTH, show_empty=True)),
        [
            ("2024-02", "Sales Dashboard - February 2024  |  Revenue: $1,235"),
            ("2024-03", "Sales Dashboard - March 2024  |  Revenue: "),
        ],
    )


def test_calendar_attributes_set_date_context_per_cell(spark):
    sales = [
        ("2023-03-06", 1),
        ("2023-07-03", 20),
        ("2024-03-04", 300),
        ("2024-03-06", 4000),
    ]
    model = SalesModel(facts(spark, *sales))
    fiscal_filter = Filters({"fiscal_year": [2024]})
    titles_df = evaluate(
        model, Request(["title"], ["year_month"], filters=Filters({"year": [2024]}))
    )
    assert_rows_equal(
        titles_df, [("2024-03", "Sales Dashboard - March 2024  |  Revenue: $4,300")]
    )

    quarterly_df = evaluate(
        model, Request(["revenue_ytd"], ["year"], Grain.QUARTER, fiscal_filter)
    )
    assert quarterly_df.columns == ["year", "quarter", "revenue_ytd"]
    assert_rows_equal(
        quarterly_df, [(2023, 3, 21), (2023, 4, 21), (2024, 1, 4300), (2024, 2, 4300)]
    )

    by_weekday_df = evaluate(
        model,
        Request(["total_revenue", "revenue_py"], ["day_name"], None, fiscal_filter),
    )
    assert_rows_equal(by_weekday_df, [("Monday", 320, None), ("Wednesday", 4000, 1)])
    monthly_request = Request(
        ["total_orders"], [], Grain.MONTH, Filters({"year": [2024]}), show_empty=True
    )
    assert evaluate(model, monthly_request).count() == 12


def test_target_is_prorated_for_partial_month(spark):
    targets_df = create_local_dataframe(
        spark, [("2024-01", "EAST", None, 310)], schemas.REVENUE_TARGETS_SCHEMA
    )
    model = SalesModel(facts(spark, ("2024-01-20", 110)), targets=targets_df)
    date_filter = Filters(dates=days("2024-01-11", "2024-01-20"))
    measures = ["target_revenue", "rag_status"]
    assert_rows_equal(
        evaluate(model, Request(measures, filters=date_filter)), [(100, GREEN)]
    )
    by_weekend_df = evaluate(model, Request(measures, ["is_weekend"]))
    assert_rows_equal(by_weekend_df, [(True, 80, GREEN), (False, 230, RED)])


def test_combining_filters_returns_their_intersection():
    report_filters = Filters({"region": ["EAST", "WEST"]}, DateRange.year(2024))
    page_filters = Filters(
        {"region": ["WEST", "NORTH"], "segment": [None]}, DateRange.year(2024, 7)
    )
    expected = Filters(
        {"region": ["WEST"], "segment": [None]}, days("2024-01-01", "2024-06-30")
    )
    assert report_filters & page_filters == expected


def test_unmapped_user_sees_no_facts_or_targets(spark, odd_dir):
    request = Request(
        ["total_revenue", "target_revenue"], ["region"], user="nobody@corp.example"
    )
    assert_rows_equal(kpi_ad_hoc_request(spark, odd_dir, request), [])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"measures": ["profit"]}, "Choose measures"),
        ({"measures": ["customer_revenue_rank"]}, "needs customer_name"),
        ({"measures": ["revenue_ytd"], "filters": Filters({"year": [1999]})}, "no day"),
        (
            {"measures": ["total_revenue"], "by": ["colour"]},
            "no attribute named colour",
        ),
        ({"measures": ["rag_status"]}, "need the targets"),
        ({"measures": ["title"], "user": "east"}, "region dimension"),
        (
            {"measures": ["title"], "filters": Filters(dates=DateRange.year(1999))},
            "no day",
        ),
    ],
)
def test_invalid_request_raises_descriptive_error(spark, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate(SalesModel(facts(spark)), Request(**arguments))


ALL_MEASURES = (
    *TRADE_REVIEW.measures,
    *(SPAN_MEASURES.keys() - {"revenue_ytd"}),
    "revenue_mom_pct",
)
REQUESTS = {
    "default": TRADE_REVIEW,
    "partial months": Request(
        ALL_MEASURES,
        ["territory"],
        Grain.MONTH,
        Filters(dates=days("2024-01-31", "2024-04-29")),
    ),
    "years with empty cells": Request(
        measures=ALL_MEASURES,
        by=["segment"],
        grain=Grain.YEAR,
        filters=Filters({"category": [None, "Garden"], "region": ["EAST"]}),
        show_empty=True,
    ),
    "days in total": Request(
        ALL_MEASURES, [], Grain.DAY, Filters(dates=days("2024-02-27", "2024-03-02"))
    ),
    "one range": Request(
        ALL_MEASURES, ["region"], None, Filters(dates=DateRange.year(2024, 7))
    ),
}


@pytest.mark.parametrize("name", REQUESTS)
def test_request_matches_per_cell_reference(spark, data_dir, name):
    expected = list(evaluate_reference_measures(data_dir, REQUESTS[name]))
    assert expected
    assert_rows_equal(kpi_ad_hoc_request(spark, data_dir, REQUESTS[name]), expected)


def evaluate_reference_measures(data_dir, request):
    """Yield expected rows, filtering the user's visible data separately for each measure and cell."""
    rls_predicate = "true"
    if request.user:
        rls_predicate = f"""region IN (
            SELECT r.region FROM dim_region r JOIN user_region_map m
            ON lower(r.region) = lower(m.region) AND lower(email) = '{request.user}')"""
    sales = f"""
        FROM {FACTS} LEFT JOIN dim_customer USING (customer_id)
        LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_region USING (region)
        WHERE {rls_predicate}"""
    targets = f"""
        SELECT region, territory, sum(target_revenue) AS amount,
               (year_month || '-01')::DATE AS sale_date
        FROM revenue_targets LEFT JOIN dim_region USING (region)
        WHERE {rls_predicate} AND region IS NOT NULL AND length(year_month) = 7 GROUP BY ALL"""
    sales, targets = (run_sql(data_dir, sql).to_pylist() for sql in (sales, targets))
    targets = [
        daily_target for target in targets for daily_target in prorate_daily(target)
    ]

    filter_values = request.filters.values
    date_range = CALENDAR_RANGE & request.filters.dates
    include_target_cells = (
        set(request.by) <= {"region", "territory"} and not request.show_empty
    )
    filtered_rows = filter_rows(sales + targets * include_target_cells, filter_values)
    for group in {tuple(row[name] for name in request.by) for row in filtered_rows}:
        context = {
            **filter_values,
            **{name: [value] for name, value in zip(request.by, group)},
        }
        group_sales = filter_rows(sales, context)
        group_targets = filter_rows(targets, context)
        region_sales = filter_rows(
            sales, {name: context[name] for name in context if name == "region"}
        )
        for period in (
            date_range.split(request.grain) if request.grain else [date_range]
        ):
            measure_values = compute_cell_measures(
                group_sales,
                group_targets,
                period,
                sum_amounts(sales),
                sum_amounts(region_sales),
            )
            revenue_measures = {
                "total_revenue",
                "revenue_py",
                *(SPAN_MEASURES.keys() & set(request.measures)),
            }
            has_revenue = any(measure_values[name] for name in revenue_measures)
            if (
                has_revenue
                or request.show_empty
                or (include_target_cells and during(group_targets, period))
            ):
                labels = period_labels(period.last, request.grain)
                yield *group, *labels, *(
                    measure_values[name] for name in request.measures
                )


def prorate_daily(target):
    month_start = target["sale_date"]
    amount = target["amount"]
    days_in_month = Grain.MONTH.end(month_start).day
    for day in range(days_in_month):
        cumulative = [
            ((amount or Decimal(0)) * days_elapsed / days_in_month).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            for days_elapsed in (day, day + 1)
        ]
        yield target | {
            "sale_date": month_start.replace(day=day + 1),
            "amount": amount and cumulative[1] - cumulative[0],
        }


def compute_cell_measures(sales, targets, period, grand_total, region_total):
    period_sales = during(sales, period)
    revenue = sum_amounts(period_sales)
    target = sum_amounts(during(targets, period))
    order_count = len({row["sale_id"] for row in period_sales})
    span_totals = {
        name: sum_amounts(during(sales, range_fn(period) & CALENDAR_RANGE))
        for name, range_fn in SPAN_MEASURES.items()
    }
    target_variance = change(revenue, target) or 0
    return span_totals | {
        "total_revenue": revenue,
        "total_orders": order_count or None,
        "total_units_sold": sum(row["quantity"] for row in period_sales) or None,
        "unique_customers": len({row["customer_id"] for row in period_sales}) or None,
        "average_order_value": safe_divide(revenue, order_count) or 0.0,
        "revenue_yoy_pct": change(revenue, span_totals["revenue_py"]),
        "revenue_mom_pct": change(revenue, span_totals["revenue_pm"]),
        "revenue_pct_of_total": safe_divide(revenue, grand_total),
        "revenue_pct_of_region": safe_divide(revenue, region_total),
        "revenue_vs_target": change(revenue, target),
        "rag_status": (
            GREEN
            if target_variance >= 0.05
            else AMBER if target_variance >= -0.05 else RED
        ),
    }


def period_labels(day, grain):
    return {
        None: [],
        Grain.DAY: [day],
        Grain.MONTH: [f"{day:%Y-%m}"],
        Grain.QUARTER: [day.year, (day.month + 2) // 3],
        Grain.YEAR: [day.year],
    }[grain]


def filter_rows(rows, allowed_values):
    return [
        row
        for row in rows
        if all(
            row[name] in allowed_values[name] for name in allowed_values if name in row
        )
    ]


def during(rows, period):
    return [row for row in rows if period.first <= row["sale_date"] <= period.last]


def sum_amounts(rows):
    amounts = [row["amount"] for row in rows if row["amount"] is not None]
    return sum(amounts) if amounts else None


def safe_divide(numerator, denominator):
    return (
        float(numerator / denominator)
        if numerator is not None and denominator
        else None
    )


def change(value, baseline):
    return safe_divide((value or Decimal(0)) - baseline, baseline) if baseline else None
