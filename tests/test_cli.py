"""End-to-end CLI tests, from source ingestion through the Gold layer."""

from dataclasses import replace

import pytest

from tests.comparison import assert_rows_equal, run_sql
from tierhouse.cli import main
from tierhouse.plans.inputs_sql import FACTS
from tierhouse.streaming import ingest, monitoring, totals

SOURCE = "dbo.raw_sales"


@pytest.fixture
def run(lake, capsys):
    def run_cli(*args):
        lake_args = ["--root", lake.root, "--namespace", lake.namespace]
        main([*args, *lake_args, "--now", "2026-01-01"])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def load(odd_dir):
    return ["--from", odd_dir, "--job", "nightly"]


@pytest.fixture
def customers(odd_dir):
    return ["--customers", f"{odd_dir}/dim_customer.parquet"]


def test_batch_jobs_run_from_source_to_gold(run, load, customers):
    assert "SUCCESS" in run(
        "incremental-load", *load, "--source", SOURCE, "--batch-id", "b1"
    )
    assert "SUCCESS, 0 rows" in run("incremental-load", *load)
    assert "Bronze holds" in run("bronze", SOURCE, "--batch-id", "b1")
    assert "files_after=1" in run("compact", SOURCE)
    assert "quarantined=" in run("silver", SOURCE, "--batches", "b1")
    with pytest.raises(SystemExit, match="replay the old ones"):
        run("silver", SOURCE, "--per-batch")
    assert "Orphan customer_id" in run("check", SOURCE, *customers)
    assert "4748" in run("gold", SOURCE)
    assert "nightly" in run("health")


def test_maintenance_jobs_run_on_nightly_output(run, lake, load, customers, odd_dir):
    assert "Published: 19000101T" in run("nightly", SOURCE, *load, *customers)
    assert "Refreshed: nothing" in run("refresh", SOURCE)
    assert f"holds {lake.silver(SOURCE).read().count()} versions" in run(
        "repair", SOURCE
    )
    assert "Refreshed: 2024-01, 2024-02, 2026-01" in run("refresh", SOURCE)
    assert "and held" in run("promote", SOURCE, *customers)
    assert "year_range" in run("distribute", SOURCE)

    run("dimensions", "--from", odd_dir)
    output_path = f"{lake.root}/cells"
    main(
        [
            "measure",
            lake.root,
            "total_units_sold",
            "--gold",
            "--by",
            "segment",
            "--output",
            output_path,
        ]
    )
    expected_df = lake.gold("agg_sales_monthly").read().selectExpr("sum(total_units)")
    assert_rows_equal(
        lake.spark.read.parquet(output_path).selectExpr("sum(total_units_sold)"),
        expected_df,
    )


def test_full_load_accepts_sink_and_schema_options(run, lake, odd_dir):
    sink_args = [
        "--sink",
        "dim_region",
        "bronze/areas",
        "--schema",
        "dim_region",
        "region varchar(1)",
    ]
    assert "SUCCESS, 4 rows" in run(
        "full-load", "dim_region", "--from", odd_dir, *sink_args
    )
    assert_rows_equal(
        lake.bronze("areas").read().selectExpr("max(length(region))"), [(1,)]
    )


def test_upsert_merges_extracted_table_by_key(run, odd_dir):
    for batch_id in ("1", "2"):
        table_args = ["dbo.dim_customer", "--batch-id", batch_id]
        assert "Copied 40 rows" in run("extract", *table_args, "--from", odd_dir)
        stdout = run(
            "upsert", *table_args, "--keys", "customer_id", "--column", "last_modified"
        )
        assert "holds 40 rows" in stdout


def test_full_load_copies_remaining_tables_before_raising(run, lake, odd_dir):
    with pytest.raises(RuntimeError, match="dbo.missing"):
        run("full-load", "--from", odd_dir, "dbo.missing", "dbo.dim_customer")
    input_args = ["--landing", f"{odd_dir}/raw_sales.parquet"]
    input_args += ["--customers", lake.path("bronze", "dbo.dim_customer")]
    assert "bronze, silver, quality, gold" in run("medallion", SOURCE, *input_args)


def test_streaming_jobs_process_incremental_load(run, lake, load, customers):
    run("incremental-load", *load, "--source", SOURCE, "--batch-id", "007")
    for stream in ("bronze", "silver", "changes", "monthly"):
        run(f"stream-{stream}", SOURCE)
    run("stream-quality", SOURCE, *customers)
    run("stream-health")
    run("stream-stalls")

    reopened_lake = replace(lake, namespace=f"{lake.namespace}_later")
    (health,) = monitoring.get_live_health_table(reopened_lake).read().collect()
    rows_copied = health.last_rows_copied
    sales_count = reopened_lake.silver(SOURCE).read().count()
    assert_rows_equal(
        reopened_lake.bronze(SOURCE).read().groupBy("_batch_id").count(),
        [("007", rows_copied)],
    )
    assert (
        sales_count
        < ingest.get_deduplicated_table(reopened_lake, SOURCE).read().count()
        < rows_copied
    )
    assert_rows_equal(
        totals.get_live_monthly_table(reopened_lake)
        .read()
        .selectExpr("sum(order_count)"),
        [(sales_count,)],
    )
    assert_rows_equal(
        totals.get_live_quality_table(reopened_lake)
        .read()
        .selectExpr("sum(total_rows)"),
        [(rows_copied,)],
    )
    assert_rows_equal(monitoring.stall_alerts(reopened_lake).read(), [])


def test_measure_command_evaluates_measure_by_name(spark, odd_dir, tmp_path):
    filter_args = ["--where", "region=EAST,WEST", "--dates", "2023-01-01", "2024-12-31"]
    output_args = [
        "--by",
        "region",
        "--grain",
        "year",
        "--output",
        str(tmp_path / "cells"),
    ]
    main(["measure", odd_dir, "total_revenue", *filter_args, *output_args])
    expected_sql = f"""
        SELECT region, year(sale_date) AS year, sum(amount) FROM {FACTS}
        WHERE region IN ('EAST', 'WEST') AND year IN (2023, 2024) GROUP BY ALL"""
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "cells")), run_sql(odd_dir, expected_sql)
    )


def test_queries_are_listed_described_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "kpi_dashboard_title" in capsys.readouterr().out
    main(["describe", "kpi_dashboard_title"])
    assert "heading" in capsys.readouterr().out
    main(
        ["query", "kpi_dashboard_title", odd_dir, "--output", str(tmp_path / "titles")]
    )
    assert spark.read.parquet(str(tmp_path / "titles")).count() == 156
