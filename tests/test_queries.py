"""Test that built-in queries with a SQL equivalent match its results and use scalable plans."""

import importlib
import re

import pytest

from tests.builders import physical_plan
from tests.comparison import assert_matches_sql
from tierhouse.plans.directory import discover_queries

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop", physical_plan(result_df)
    )
    assert_matches_sql(result_df, data_dir, SQL[name])


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


def test_time_measures_push_down_date_filters_and_prune_columns(plan_of):
    plan = plan_of("kpi_daily_time_measures")
    assert "GreaterThanOrEqual(sale_date,2023-01-01)" in plan
    assert "LessThanOrEqual(sale_date,2024-12-31)" in plan
    assert "customer_id" not in plan


def test_row_level_security_filter_is_pushed_down(plan_of):
    assert "EqualTo(region,EAST)" in plan_of("rls_direct_region")


@pytest.mark.parametrize("name", ["top_missing_indexes", "kpi_top_customers"])
def test_top_n_queries_apply_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_rolling_revenue_shuffles_twice(plan_of):
    assert plan_of("kpi_rolling_revenue").count("Exchange hashpartitioning") == 2


def test_customer_rank_uses_only_banded_windows(plan_of):
    windows = [
        line for line in plan_of("kpi_customer_rank").splitlines() if "Window [" in line
    ]
    assert windows and all("_band" in window for window in windows)


def test_star_join_with_small_dimensions_does_not_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("star_join_sales")


def test_large_dimensions_are_not_broadcast(plan_of, no_broadcast):
    assert "Broadcast" not in plan_of("star_join_sales")


def test_colocated_totals_do_not_shuffle(plan_of, no_broadcast):
    assert "Exchange hashpartitioning" not in plan_of("colocated_customer_totals")
