"""Tests that approximations and model outputs match exact results within their error bounds."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.builders import facts
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tierhouse.measures import SalesModel
from tierhouse.periods import add_months
from tierhouse.plans import gold, planning, quality
from tierhouse.plans.inputs_sql import FACTS, IN_CALENDAR, TODAY
from tierhouse.reports.customers import segment_customers
from tierhouse.reports.monthly import order_value_percentiles, proposed_targets
from tierhouse.sales import TEXT_COLUMNS


def assert_last_column_close(estimated, exact):
    estimated, exact = collect_sorted_rows(estimated), collect_sorted_rows(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_value) in zip(estimated, exact):
        assert abs(estimate - exact_value) <= 0.05 * exact_value


def test_customer_rollup_is_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""
        SELECT ['year_region', 'year', 'region', 'all'][grouping(year, region) + 1], year, region,
               sum(revenue), count(DISTINCT customer_id)
        FROM (SELECT *, year(sale_date) AS year FROM {FACTS}) GROUP BY CUBE (year, region)"""
    estimated_df = gold.approx_unique_customers_rollup(spark, data_dir)
    assert_last_column_close(estimated_df, run_sql(data_dir, exact_sql))


def test_landing_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT _batch_id, '{column}', count(*), count(*) - count({column}),
                   count(*) FILTER (regexp_full_match({column}, ' *')), max(length({column})),
                   count(DISTINCT {column})
            FROM raw_sales GROUP BY 1""" for column in TEXT_COLUMNS
    )
    estimated_df = quality.approx_landing_profile(spark, data_dir)
    assert_last_column_close(estimated_df, run_sql(data_dir, exact_sql))


def test_percentiles_are_observed_revenues_within_rank_tolerance(spark, data_dir):
    exact_sql = f"SELECT year_month, region, list(revenue) FROM {FACTS} GROUP BY ALL"
    groups = run_sql(data_dir, exact_sql)
    estimated_rows = collect_sorted_rows(
        gold.approx_order_value_percentiles(spark, data_dir)
    )
    for (month, region, revenues), row in zip(
        collect_sorted_rows(groups), estimated_rows, strict=True
    ):
        assert row[:3] == (month, region, len(revenues))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in revenues
            assert sum(value < estimate for value in revenues) <= (
                quantile + 0.005
            ) * len(revenues)
            assert sum(value <= estimate for value in revenues) >= (
                quantile - 0.005
            ) * len(revenues)


def test_percentiles_preserve_precision_of_large_revenues(spark):
    sales_df = facts(spark, ("2024-01-01", "99999999999999.99"), ("2024-01-02", "1"))
    (row,) = order_value_percentiles(sales_df).collect()
    assert (str(row.p50), str(row.p99)) == ("1.00", "99999999999999.99")


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    current_sales = run_sql(
        data_dir, f"SELECT customer_id, product_id, region FROM {FACTS}"
    )
    counts = Counter(
        item for fact in current_sales.to_pylist() for item in fact.items()
    )
    total = current_sales.num_rows
    hot_keys = collect_sorted_rows(gold.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in hot_keys} >= {
        key for key in counts if counts[key] >= total / 100
    }
    for column, value, estimate, total_rows in hot_keys:
        assert counts[column, value] >= total / 200
        assert abs(estimate - counts[column, value]) <= total / 200
        assert total_rows == total


def test_forecast_matches_reference_least_squares_fit(spark, data_dir):
    monthly_sql = f"""
        SELECT region, year(sale_date) * 12 + month(sale_date) - 1, sum(amount)::DOUBLE
        FROM {FACTS} WHERE {IN_CALENDAR} GROUP BY ALL"""
    series = defaultdict(dict)
    for region, month, revenue in collect_sorted_rows(run_sql(data_dir, monthly_sql)):
        series[region][month] = revenue

    expected = []
    for region, revenue in series.items():
        months = np.arange(min(revenue), max(revenue) + 13)
        train_months, forecast_months = months[:-12], months[-12:]
        if len(train_months) >= 24:
            design_matrix = np.column_stack(
                [months - months[0], np.eye(12)[months % 12]]
            )
            weights = np.linalg.lstsq(
                design_matrix[:-12], [revenue.get(month, 0) for month in train_months]
            )[0]
            expected += [
                (
                    region,
                    f"{month // 12}-{month % 12 + 1:02d}",
                    len(train_months),
                    float(value),
                )
                for month, value in zip(forecast_months, design_matrix[-12:] @ weights)
            ]
    assert expected
    assert_rows_equal(planning.revenue_target_forecast(spark, data_dir), expected)


def test_forecast_predicts_a_held_out_year_and_skips_short_series(spark):
    months = [add_months(date(2020, 1, 1), i) for i in range(42)]
    actuals = [
        (str(day), 100 + 3 * i + 40 * (day.month == 12)) for i, day in enumerate(months)
    ]
    short_series = [(*sale, {"region": "WEST"}) for sale in actuals[:23]]
    targets_df = proposed_targets(
        SalesModel(facts(spark, *actuals[:30], *short_series))
    )
    assert_rows_equal(
        targets_df, [("EAST", day[:7], 30, float(value)) for day, value in actuals[30:]]
    )


def test_segmentation_uses_exact_features_and_converges(spark, data_dir):
    features_sql = f"""
        SELECT customer_id, count(DISTINCT sale_id), sum(amount), {TODAY} - max(sale_date)
        FROM {FACTS} WHERE customer_id IS NOT NULL GROUP BY 1"""
    rows = collect_sorted_rows(planning.customer_segments(spark, data_dir))
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        run_sql(data_dir, features_sql)
    )

    points = np.array([row[1:4] for row in rows], dtype=float)
    points[:, :2] = np.log1p(points[:, :2])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    ("distinct_points", "segments"), [(0, 0), (1, 1), (3, 3), (5, 5)]
)
def test_segment_count_is_limited_by_distinct_points(spark, distinct_points, segments):
    prices = [1] * 200 * bool(distinct_points) + list(range(1, distinct_points + 1))
    sales = [
        ("2024-01-01", price, {"customer_id": f"c{n}"})
        for n, price in enumerate(prices)
    ]
    result_df = segment_customers(facts(spark, *sales), date(2024, 2, 1))
    assert result_df.select("segment_no").distinct().count() == segments


def test_single_customer_yields_one_segment(spark):
    result_df = segment_customers(facts(spark, ("2024-01-01", 5)), date(2024, 2, 1))
    assert_rows_equal(result_df, [("c1", 1, 5, 31, 0)])
