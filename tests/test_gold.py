"""Tests for Gold publishing: end-to-end runs, the quality gate and incremental refresh."""

import pytest

from tests.builders import utc_timestamp, facts, landed
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tierhouse import Run
from tierhouse.jobs import gold, medallion, monthly_refresh
from tierhouse.jobs.medallion import QUALITY_TABLE, run_medallion
from tierhouse.jobs.nightly import run_nightly
from tierhouse.jobs.promotion import QualityGateError, publish_checked
from tierhouse.jobs.silver import run_silver
from tierhouse.measures import SalesModel
from tierhouse.reports.monthly import reconcile_with_measures
from tierhouse.sources import files
from tierhouse.sources.frames import create_local_dataframe
from tierhouse.star import build_date_dimension, monthly_sales

RUN = Run("run-1", utc_timestamp("2024-06-01"))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_arguments):
    raise SimulatedCrash


@pytest.fixture
def customers(spark):
    return create_local_dataframe(spark, [("c1",)], "customer_id string")


def test_crash_before_each_commit_marker_causes_no_data_loss_or_duplicates(
    spark, lake, customers, monkeypatch
):
    landing_paths = [lake.landing("dbo.sales")]
    changes = [
        {"sale_id": "s1"},
        {"sale_id": "s2", "_batch_id": "002"},
        {"sale_id": None},
    ]
    landed(spark, *changes).write.parquet(landing_paths[0])
    original_touch = files.touch
    pending_crashes = ["bronze", "silver", "quality", "gold"]

    def crash_once_per_layer(session, path):
        if pending_crashes and path.endswith(f"/{pending_crashes[0]}"):
            raise SimulatedCrash(pending_crashes.pop(0))
        original_touch(session, path)

    monkeypatch.setattr(files, "touch", crash_once_per_layer)
    while pending_crashes:
        with pytest.raises(SimulatedCrash):
            run_medallion(lake, "dbo.sales", landing_paths, customers, RUN)
    assert run_medallion(lake, "dbo.sales", landing_paths, customers, RUN) == ["gold"]
    assert run_medallion(lake, "dbo.sales", landing_paths, customers, RUN) == []

    assert lake.bronze("dbo.sales").read().count() == 3
    assert lake.quarantine("dbo.sales").read().count() == 1
    assert lake.silver("dbo.sales").read().count() == 2
    assert_rows_equal(
        spark.table(lake.name("ops", QUALITY_TABLE)).select("result"), [("PASS",)] * 5
    )
    monthly_df = spark.table(lake.name("gold", gold.MONTHLY_TABLE))
    assert_rows_equal(
        monthly_df.select("year_month", "total_revenue", "order_count"),
        [("2024-01", 20, 2)],
    )


def test_nightly_run_processes_only_pending_batches(
    spark, lake, customers, monkeypatch
):
    changes = []

    def append_and_run(day, *new_changes):
        changes.extend(
            change | {"modified_date": utc_timestamp(day)} for change in new_changes
        )
        reader = {"dbo.sales": landed(spark, *changes)}.get
        return run_nightly(
            lake,
            reader,
            "nightly",
            "dbo.sales",
            customers,
            utc_timestamp(f"{day} 23:00"),
        )

    assert len(append_and_run("2024-02-01", {"sale_id": "s1"})) == 1
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(medallion, "run_silver", stop)
        append_and_run(
            "2024-02-02", {"sale_id": "s1", "quantity": "2"}, {"sale_id": "s2"}
        )
    assert len(append_and_run("2024-02-03", {"sale_id": "s1", "quantity": "3"})) == 2
    assert append_and_run("2024-02-04") == []

    assert lake.bronze("dbo.sales").read().count() == 4
    published_df = lake.gold(gold.FACT_TABLE).read()
    assert_rows_equal(
        published_df.select("sale_id", "quantity"), [("s1", 3), ("s2", 1)]
    )


def test_no_gold_table_is_published_if_any_table_fails(spark, lake, monkeypatch):
    history_df = facts(spark, ("2024-01-01", 5)).selectExpr("*", "true AS _is_current")
    monkeypatch.setattr(gold, "monthly_sales", stop)
    with pytest.raises(SimulatedCrash):
        gold.build_gold(lake, history_df, RUN)
    assert (
        not lake.gold(gold.FACT_TABLE).exists()
        and not lake.gold(gold.CALENDAR_TABLE).exists()
    )


def test_quality_gate_failure_preserves_published_facts(spark, lake, customers):
    publish_checked(lake, facts(spark, ("2024-01-01", 5)), customers, RUN)
    with pytest.raises(QualityGateError, match="Future sale_date"):
        publish_checked(lake, facts(spark, ("2030-01-01", 7)), customers, RUN)
    assert_rows_equal(lake.gold(gold.FACT_TABLE).read().select("revenue"), [(5,)])
    assert_rows_equal(
        lake.gold(gold.MONTHLY_TABLE).read().select("total_revenue"), [(5,)]
    )


def test_refresh_clears_month_without_facts_and_skips_unaffected_partitions(
    spark, lake
):
    table = lake.gold(gold.MONTHLY_TABLE)

    def list_march_files():
        return [path for path in table.read().inputFiles() if "2024-03" in path]

    gold.publish_monthly(lake, facts(spark, ("2024-01-05", 1), ("2024-03-05", 3)), RUN)
    files_before = list_march_files()
    updated_df = facts(spark, ("2024-02-05", 1), ("2024-03-05", 3))
    monthly_refresh.refresh_aggregate(lake, updated_df, {"2024-01", "2024-02"}, RUN)

    stored_df = spark.table(table.name).select("year_month", "total_revenue")
    assert_rows_equal(stored_df, [("2024-02", 1), ("2024-03", 3)])
    assert files_before and list_march_files() == files_before


def test_refresh_handles_sentinel_dates(spark, lake):
    sales_df = facts(spark, ("0001-01-01", 1), ("9999-12-31", 2))
    monthly_refresh.refresh_aggregate(lake, sales_df, {"0001-01", "9999-12"}, RUN)
    stored_df = (
        lake.gold(gold.MONTHLY_TABLE).read().select("year_month", "total_revenue")
    )
    assert_rows_equal(stored_df, [("0001-01", 1), ("9999-12", 2)])


def test_refresh_moves_sale_between_months_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    def merge_and_refresh(day, *changes):
        run = Run(day, utc_timestamp(day))
        run_silver(lake, "dbo.sales", run, landed(spark, *changes))
        return monthly_refresh.refresh_gold(lake, "dbo.sales", run)

    fact_table = lake.gold(gold.FACT_TABLE)
    monthly_table = lake.gold(gold.MONTHLY_TABLE)
    march_sale = {"sale_id": "s2", "sale_date": "2024-03-01"}
    assert merge_and_refresh("2024-04-01", {}, march_sale) == {"2024-01", "2024-03"}
    march_files = fact_table.read_parts(["2024-03"]).inputFiles()

    moved_sale = {"sale_date": "2024-02-29", "quantity": "2"}
    original_touch = files.touch
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            files,
            "touch",
            lambda *args: (
                stop() if monthly_table.path in args[1] else original_touch(*args)
            ),
        )
        merge_and_refresh("2024-04-02", moved_sale, march_sale)
    assert monthly_refresh.refresh_gold(lake, "dbo.sales", RUN) == {
        "2024-01",
        "2024-02",
    }
    assert monthly_refresh.refresh_gold(lake, "dbo.sales", RUN) == set()

    expected = [("2024-02", 2), ("2024-03", 1)]
    assert_rows_equal(
        spark.table(monthly_table.name).select("year_month", "total_units"), expected
    )
    assert_rows_equal(
        spark.table(fact_table.name).select("year_month", "quantity"), expected
    )
    assert (
        march_files and fact_table.read_parts(["2024-03"]).inputFiles() == march_files
    )


def test_reconciliation_tolerates_rounding_and_flags_stale_aggregate(spark):
    january_sales = [
        ("2024-01-01", "1.004"),
        ("2024-01-02", "1.004", {"customer_id": None}),
    ]
    stored_df = monthly_sales(
        facts(spark, *january_sales, ("2024-02-01", 5), ("2024-03-01", 5))
    )
    model = SalesModel(
        facts(spark, *january_sales, ("2024-02-01", "5.01"), ("2024-04-01", 5))
    )
    assert_rows_equal(
        reconcile_with_measures(stored_df, model).select("year_month", "agrees"),
        [("2024-01", True), ("2024-02", False), ("2024-03", False), ("2024-04", False)],
    )


def test_date_dimension_uses_iso_weeks_and_july_fiscal_year(spark):
    dates_df = build_date_dimension(spark).where(
        "date_key IN (20210101, 20240630, 20240701)"
    )
    columns = [
        "week_of_year",
        "day_of_week",
        "is_weekend",
        "is_month_end",
        "fiscal_year",
    ]
    assert collect_sorted_rows(dates_df.select("date_key", *columns)) == [
        (20210101, 53, 6, False, False, 2021),
        (20240630, 26, 1, True, True, 2024),
        (20240701, 27, 2, False, False, 2025),
    ]
