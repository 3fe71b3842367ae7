"""Tests for full and incremental loads, load state tracking and Bronze ingestion."""

import uuid

import pytest
from pyspark.sql.functions import expr

from tests.builders import utc_timestamp
from tests.comparison import assert_rows_equal
from tierhouse import Run
from tierhouse.jobs.bronze import ingest_batch
from tierhouse.jobs.incremental_load import (
    LoadSpec,
    list_committed_batches,
    land_increment,
    load_source,
    plan_next_load,
)
from tierhouse.reports.loads import run_durations
from tierhouse.sources import files
from tierhouse.sources.frames import create_local_dataframe
from tierhouse.sources.parquet import read_landing

NOW = utc_timestamp("2024-02-01")
SOURCE = "dbo.sales"


def changed_at(spark, *times):
    rows = [(time and utc_timestamp(f"2024-01-01 {time}"),) for time in times]
    return create_local_dataframe(spark, rows, "changed timestamp")


def load(lake, source_df, batch_id=None):
    return load_source(
        lake, {SOURCE: source_df}.get, "nightly", SOURCE, "changed", NOW, batch_id
    )


def read_landed_rows(lake):
    return read_landing(lake.spark, lake.landing(SOURCE)).select("changed")


def test_successive_loads_copy_each_change_once(spark, lake):
    updated_source_df = changed_at(spark, "09:00", "10:00", "11:00", "11:00", None)
    assert load(lake, changed_at(spark, "10:00", None)).rows_copied == 1
    assert load(lake, updated_source_df).rows_copied == 2
    assert load(lake, updated_source_df).rows_copied == 0

    assert len(files.list_names(spark, lake.landing(SOURCE))) == 2
    assert_rows_equal(
        read_landed_rows(lake), changed_at(spark, "10:00", "11:00", "11:00")
    )
    assert_rows_equal(
        lake.control().read(),
        [
            (
                1,
                "nightly",
                SOURCE,
                "changed",
                utc_timestamp("2024-01-01 11:00"),
                0,
                "SUCCESS",
                NOW,
            )
        ],
    )
    log_df = lake.run_log().read().select("log_id", "status")
    assert_rows_equal(log_df, enumerate(["RUNNING", "SUCCESS"] * 3, 1))


def test_watermark_bounds_are_exact_for_min_and_max_timestamps(spark, lake):
    times = [
        utc_timestamp("0001-01-01"),
        utc_timestamp("0001-01-01 00:00:00.000001"),
        utc_timestamp("9999-12-31 23:59:59.999999"),
    ]
    source_df = create_local_dataframe(
        spark, [(time,) for time in times], "changed timestamp"
    )
    assert land_increment(
        lake, source_df, LoadSpec(1, SOURCE, "changed", times[0], "b"), NOW
    ) == (times[2], 2)


def test_crash_between_copy_and_commit_creates_no_duplicates(spark, lake):
    interrupted_load = plan_next_load(lake, "nightly", SOURCE, "changed", NOW)
    land_increment(lake, changed_at(spark, "10:00"), interrupted_load, NOW)
    assert list_committed_batches(lake, interrupted_load) == []

    load(lake, changed_at(spark, "10:00", "11:00"))
    assert_rows_equal(read_landed_rows(lake), changed_at(spark, "10:00", "11:00"))
    next_load = plan_next_load(lake, "nightly", SOURCE, "changed", NOW)
    assert list_committed_batches(lake, next_load) == [interrupted_load.batch_id]


def test_run_log_records_load_duration(spark, lake):
    load(lake, changed_at(spark, "10:00"))
    durations_df = run_durations(lake.run_log().read())
    assert_rows_equal(
        durations_df.selectExpr("started_at", "duration_seconds > 0"), [(NOW, True)]
    )


def test_reused_batch_id_does_not_overwrite_committed_batch(spark, lake):
    load(lake, changed_at(spark, "10:00"), "same")
    result = load(lake, changed_at(spark, "10:00", "11:00"), "same")
    assert result.status == "FAILED" and "earlier load" in result.error_message
    assert_rows_equal(read_landed_rows(lake), changed_at(spark, "10:00"))
    assert_rows_equal(
        lake.control().read().select("last_load_time"), changed_at(spark, "10:00")
    )


@pytest.fixture
def url(spark):
    """Return the JDBC URL for a new process-local, in-memory Derby database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex}"


def test_bronze_appends_new_batches_and_overwrites_replayed_batches(spark, lake):
    spark.range(0, 2).write.parquet(f"{lake.landing(SOURCE, '007')}/north")
    spark.range(2, 3).write.parquet(f"{lake.landing(SOURCE, '007')}/south/deep")
    spark.range(3, 43, numPartitions=20).write.parquet(lake.landing(SOURCE, "008"))
    counts = [
        ingest_batch(lake, SOURCE, Run(batch_id, NOW))
        for batch_id in ("007", "008", "007")
    ]
    assert counts == [3, 43, 43]

    bronze_df = spark.table(lake.bronze(SOURCE).name)
    assert len(bronze_df.inputFiles()) == 2
    path_matches_batch = expr(
        "contains(_source_file, '/landing/dbo_sales/batch=' || _batch_id)"
    )
    assert_rows_equal(
        bronze_df.select(
            "id", "_batch_id", "_ingested_at", "_source_table", path_matches_batch
        ),
        [(n, "007" if n < 3 else "008", NOW, SOURCE, True) for n in range(43)],
    )


def test_full_ingest_replaces_rows_and_schema(spark, lake):
    spark.range(3).write.parquet(lake.landing(SOURCE, "1"))
    spark.sql("SELECT 'new' AS name").write.parquet(lake.landing(SOURCE, "2"))
    ingest_batch(lake, SOURCE, Run("1", NOW))
    assert ingest_batch(lake, SOURCE, Run("2", NOW), "full") == 1

    bronze_df = spark.table(lake.bronze(SOURCE).name)
    assert "id" not in bronze_df.columns
    assert_rows_equal(bronze_df.select("name", "_load_type"), [("new", "full")])
    with pytest.raises(ValueError, match="load type"):
        ingest_batch(lake, SOURCE, Run("2", NOW), "partial")
