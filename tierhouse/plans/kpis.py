"""Queries that evaluate the measure library."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.measures import Filters, Request, evaluate
from tierhouse.measures.evaluation import evaluate_by_attributes
from tierhouse.measures.formulas import BASE
from tierhouse.measures.visuals import matrix_with_subtotals, top_members
from tierhouse.periods import DateRange, Grain
from tierhouse.plans.inputs import REPORT_USER, REPORT_YEAR, read_model

BASE_MEASURES = (*BASE, "average_order_value")
TO_DATE = ("revenue_mtd", "revenue_qtd", "revenue_ytd")
GROWTH = ("revenue_yoy_pct", "revenue_mom_pct")
ROLLING = ("rolling_3m_revenue", "rolling_12m_revenue")
SHARES = ("revenue_pct_of_total", "revenue_pct_of_region")
AGAINST_TARGET = ("revenue_vs_target", "rag_status")

TRADE_REVIEW = Request(
    measures=(
        *BASE_MEASURES,
        "revenue_ytd",
        "revenue_yoy_pct",
        *SHARES,
        *AGAINST_TARGET,
    ),
    by=("territory", "region", "category"),
    grain=Grain.QUARTER,
    filters=Filters(
        {"segment": ("Wholesale", "Reseller")}, DateRange.year(REPORT_YEAR)
    ),
    user=REPORT_USER,
)


def sales_dashboard_refresh(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the dashboard measures by region and month for the given year.

    Returns one row per month and region, including those without sales, with the base measures,
    period-to-date totals, growth, rolling totals, shares, target status and title. Comparisons use
    data from before the selected year. The fact table is scanned twice: once for the distinct
    counts and once for all revenue sums.
    """
    comparisons = (*TO_DATE, "revenue_py", *GROWTH, *ROLLING, *SHARES, *AGAINST_TARGET)
    measures = (*BASE_MEASURES, *comparisons, "title")
    request = Request(
        measures, ["region"], Grain.MONTH, _year_filter(year), show_empty=True
    )
    measures_df = evaluate(
        read_model(spark, data_dir, "targets").with_daily_sums(), request
    )
    return measures_df.select("year_month", "region", *measures)


def kpi_ad_hoc_request(
    spark: SparkSession, data_dir: str, request: Request = TRADE_REVIEW
) -> DataFrame:
    """Evaluate an ad hoc request against the full model, as a report visual would.

    Pass a ``Request`` to set the measures, grouping, time grain, filters and viewing user. Defaults
    to one user's quarterly review of trade customers.
    """
    tables = ("customers", "products", "regions", "targets", "access_map")
    return evaluate(read_model(spark, data_dir, *tables), request)


def kpi_calendar_attributes(
    spark: SparkSession, data_dir: str, fiscal_year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each region's time measures for a fiscal year by month, by week and by weekday.

    The dates in a group need not be contiguous. Period-to-date and rolling totals end on the
    group's last date, and the prior-year comparison shifts each date back one year.
    """
    measures = (
        "last_date",
        "total_revenue",
        *TO_DATE,
        *ROLLING,
        "revenue_py",
        "revenue_yoy_pct",
    )
    fiscal_year_filter = Filters({"fiscal_year": [fiscal_year]})
    request = Request(measures, ["region"], filters=fiscal_year_filter, show_empty=True)
    attributes = ("year_month", "week_of_year", "day_name")
    return evaluate_by_attributes(read_model(spark, data_dir), request, attributes)


def kpi_base_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, units, customers and average order value by month and region.

    Returns one row per month and region with sales. Unlike in the Gold aggregate, revenue is not
    rounded, null customer IDs count as one distinct customer, and the average is per order.
    """
    return evaluate(
        read_model(spark, data_dir), Request(BASE_MEASURES, ["year_month", "region"])
    )


def kpi_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-, quarter- and year-to-date revenue by region and day.

    Returns one row per region and day, from the region's first sale of each calendar year to
    31 December, so totals carry forward over days without sales.
    """
    request = Request(["total_revenue", *TO_DATE], ["region"], Grain.DAY)
    return evaluate(read_model(spark, data_dir), request)


def kpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly revenue with the same month of the prior year.

    Returns one row per product and month with sales in either period. Growth is a fraction: -1 if
    the product sold only in the prior period, and null if it sold only in the current one.
    """
    measures = ["total_revenue", "revenue_py", "revenue_yoy_pct"]
    return evaluate(
        read_model(spark, data_dir), Request(measures, ["product_id"], Grain.MONTH)
    )


def kpi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue with the prior month, by region and product category.

    Returns one row per group and month with sales in either period. The comparison always uses the
    previous calendar month, even if it had no sales.
    """
    measures = ["total_revenue", "revenue_pm", "revenue_mom_pct"]
    request = Request(measures, ["region", "category"], Grain.MONTH)
    return evaluate(read_model(spark, data_dir, "products"), request)


def kpi_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling 3-month and 12-month revenue.

    Rolling totals smooth out irregular purchases. A customer has a row for every month with a sale
    in the trailing 12-month window, so declining activity stays visible.
    """
    request = Request(["total_revenue", *ROLLING], ["customer_id"], Grain.MONTH)
    return evaluate(read_model(spark, data_dir), request)


def kpi_daily_time_measures(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute prior-period comparisons and rolling totals by region and day for the given year.

    Each date is compared with the same day one month and one year earlier, clamped to month end for
    shorter months. Comparison dates and rolling windows may extend before the selected year.
    """
    measures = ["total_revenue", "revenue_py", "revenue_pm", *GROWTH, *ROLLING]
    request = Request(
        measures, ["region"], Grain.DAY, _year_filter(year), show_empty=True
    )
    return evaluate(read_model(spark, data_dir), request)


def kpi_quarterly_time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time measures by customer segment and quarter.

    Returns one row per segment and quarter with sales. At this grain, month-to-date covers the
    quarter's last month, and month-over-month growth compares the quarter with the 3-month window
    ending one month earlier.
    """
    period_totals = ["revenue_mtd", "revenue_ytd", "revenue_py", "rolling_12m_revenue"]
    request = Request(
        ["total_revenue", *period_totals, *GROWTH], ["segment"], Grain.QUARTER
    )
    measures_df = evaluate(read_model(spark, data_dir, "customers"), request)
    return measures_df.where("total_revenue IS NOT NULL")


def kpi_customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer names by revenue.

    Returns one row per name with sales, so customers with the same name are aggregated together and
    unknown customers are grouped under null. Ranking is dense: ties share a rank and leave no gaps.
    """
    request = Request(["total_revenue", "customer_revenue_rank"], ["customer_name"])
    measures_df = evaluate(read_model(spark, data_dir, "customers"), request)
    return measures_df.withColumnRenamed("customer_revenue_rank", "revenue_rank")


def kpi_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by revenue within each year and region.

    Returns one row per year, region and name with sales, to show each region's best sellers.
    Ranking is dense: ties share a rank and leave no gaps.
    """
    request = Request(
        ["total_revenue", "product_revenue_rank"], ["year", "region", "product_name"]
    )
    measures_df = evaluate(read_model(spark, data_dir, "products"), request)
    return measures_df.withColumnRenamed("product_revenue_rank", "revenue_rank")


def kpi_top_customers(spark: SparkSession, data_dir: str, ranks: int = 10) -> DataFrame:
    """Return the top-ranked customer names per month and region, with their revenue share.

    Shows customer concentration in each region. All ties are kept, and shares are relative to all
    customers in that month and region, including those outside the top ranks.
    """
    model = read_model(spark, data_dir, "customers")
    return top_members(model, "customer_name", ["year_month", "region"], ranks)


def kpi_revenue_shares(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute revenue and revenue shares by region and category for the given year.

    The three shares use different denominators: all-time revenue, the region's all-time revenue,
    and the selected year's revenue. Only the last share sums to 1.
    """
    measures = ["total_revenue", *SHARES, "revenue_pct_of_selection"]
    request = Request(measures, ["region", "category"], filters=_year_filter(year))
    return evaluate(read_model(spark, data_dir, "products"), request)


def kpi_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly regional revenue with its target and assign a red/amber/green status.

    Returns one row per month and region with sales or a target. The status is green at 5% or more
    above target, red at more than 5% below, and amber in between or when there is no target.
    """
    measures = ["total_revenue", "target_revenue", *AGAINST_TARGET]
    request = Request(measures, ["year_month", "region"])
    return evaluate(read_model(spark, data_dir, "targets"), request)


def kpi_dashboard_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard title for every month in the calendar.

    Each title shows the month and its revenue in whole dollars. The amount is omitted for months
    without sales.
    """
    request = Request(["title"], grain=Grain.MONTH, show_empty=True)
    return evaluate(read_model(spark, data_dir), request)


def kpi_matrix_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures by fiscal year, region and category, with all subtotals.

    Order and customer counts are non-additive, so exact distinct counts are computed at each level.
    The ``total_level`` bitmask distinguishes subtotals from null keys: 4, 2 and 1 are set when
    year, region and category, respectively, are rolled up.
    """
    model = read_model(spark, data_dir, "products")
    return matrix_with_subtotals(model, ["fiscal_year", "region", "category"])


def _year_filter(year: int) -> Filters:
    return Filters(dates=DateRange.year(year))
