"""Stream restart tests. The last micro-batch is replayed after every write to the landing zone."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import utc_timestamp, landed
from tests.comparison import assert_rows_equal
from tierhouse.sales import SOURCE_COLUMNS
from tierhouse.sources import schemas
from tierhouse.sources.frames import create_local_dataframe
from tierhouse.streaming import ingest, monitoring, totals
from tierhouse.streaming.runner import read_bronze_stream, read_folder_stream

NOW = utc_timestamp("2024-06-01")
SOURCE = "dbo.sales"


@pytest.fixture
def deliver(lake, monkeypatch):
    """Return a helper that lands rows, fails the stream just before its commit, and restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, epoch_id):
            process_batch(batch_df, epoch_id)
            raise RuntimeError("stopped before the commit")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_replay(df, start_query):
        df.coalesce(1).write.parquet(lake.landing(SOURCE, uuid.uuid4().hex))
        stream_df = read_folder_stream(
            lake.spark, lake.landing(SOURCE), df.schema.toDDL()
        )
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run_with_replay


def make_run_log(spark, *entries):
    rows = [
        (n, source, status, n, utc_timestamp(time), None)
        for n, source, status, time in entries
    ]
    return create_local_dataframe(spark, rows, schemas.LOAD_RUN_LOG_SCHEMA)


def test_landing_to_silver_creates_one_version_per_change(spark, lake, deliver):
    def start_query(stream_df):
        ingest.start_bronze_ingest(lake, SOURCE, stream_df).awaitTermination()
        bronze = read_bronze_stream(lake, SOURCE, schemas.RAW_SALES)
        return ingest.start_silver_history(lake, SOURCE, bronze, now=NOW)

    def make_record(day, quantity):
        return {
            "quantity": quantity,
            "_batch_id": f"0{day}",
            "_ingested_at": utc_timestamp(f"2024-02-0{day}"),
        }

    deliver(landed(spark, make_record(1, "1"), make_record(1, "0")), start_query)
    deliver(
        landed(spark, make_record(2, "2"), make_record(3, "2"), make_record(4, "1")),
        start_query,
    )
    assert spark.table(lake.bronze(SOURCE).name).count() == 5
    assert lake.quarantine(SOURCE).read().count() == 1
    assert_rows_equal(
        lake.silver(SOURCE).read().select("_batch_id", "quantity", "_effective_to"),
        [
            ("01", 1, utc_timestamp("2024-02-02")),
            ("02", 2, utc_timestamp("2024-02-04")),
            ("04", 1, None),
        ],
    )


def test_deduplication_drops_duplicates_but_keeps_unseen_late_records(
    spark, lake, deliver
):
    def start_query(stream_df):
        dedup_columns = SOURCE_COLUMNS
        return ingest.start_deduplication(
            lake, SOURCE, stream_df, dedup_columns, "modified_date"
        )

    null_timestamp = {"modified_date": None}
    late = {"modified_date": utc_timestamp("1999-01-01")}
    min_timestamp = {"modified_date": utc_timestamp("0001-01-01")}
    deliver(landed(spark, {}, {}, null_timestamp, min_timestamp), start_query)
    deliver(landed(spark, null_timestamp), start_query)
    deliver(landed(spark, {"_batch_id": "002"}, late, min_timestamp), start_query)
    expected = landed(spark, {}, null_timestamp, late, min_timestamp).select(
        *SOURCE_COLUMNS
    )
    assert_rows_equal(ingest.get_deduplicated_table(lake, SOURCE).read(), expected)


def test_newer_version_retracts_previous_version_from_monthly_totals(
    spark, lake, deliver
):
    def start_query(stream_df):
        return totals.start_monthly_totals(lake, stream_df, NOW)

    deliver(
        landed(spark, {"sale_id": "s1"}, {"sale_id": "s2", "region": "west"}),
        start_query,
    )
    update = {
        "sale_date": "2024-03-01",
        "quantity": "4",
        "_ingested_at": utc_timestamp("2024-03-02"),
    }
    stale_update = {
        "sale_id": "s2",
        "quantity": "9",
        "_ingested_at": utc_timestamp("2023-01-01"),
    }
    deliver(landed(spark, update, stale_update), start_query)
    assert_rows_equal(
        totals.get_live_monthly_table(lake).read(),
        [("2024-01", "WEST", 1, 1, 10), ("2024-03", "EAST", 1, 4, 40)],
    )


def test_daily_quality_counts_late_rows_once(spark, lake, deliver):
    customers = create_local_dataframe(spark, [("c1",)], "customer_id string")

    def start_query(stream_df):
        return totals.start_daily_quality(lake, stream_df, customers, NOW)

    deliver(landed(spark, {}, {"modified_date": None, "sale_id": None}), start_query)
    deliver(landed(spark, {"unit_price": "-1", "customer_id": "c2"}), start_query)
    assert_rows_equal(
        totals.get_live_quality_table(lake).read(),
        [
            (None, 1, 1, 1, 0, 0, 0),
            (utc_timestamp("2024-01-15").date(), 2, 1, 0, 1, 0, 1),
        ],
    )


def test_late_log_entry_is_counted_without_replacing_latest_status(
    spark, lake, deliver
):
    def start_query(stream_df):
        return monitoring.start_load_health(lake, stream_df)

    deliver(
        make_run_log(
            spark, (1, "a", "FAILED", "2024-01-02"), (2, None, "FAILED", "2024-01-02")
        ),
        start_query,
    )
    deliver(make_run_log(spark, (3, "a", "SUCCESS", "2024-01-01")), start_query)
    health = monitoring.get_live_health_table(lake).read()
    assert_rows_equal(
        health, [("a", 2, 1, 1, "FAILED", utc_timestamp("2024-01-02"), 1)]
    )


def test_stall_alerts_fire_only_for_loads_unfinished_by_deadline(spark, lake, deliver):
    def start_query(stream_df):
        return monitoring.start_stall_alerts(lake, stream_df)

    started_at = "2024-01-01 08:00"
    deadline = "2024-01-01 20:00"
    past_deadline = "2024-01-01 20:00:00.000001"
    running_entries = [
        (1, "in time", "RUNNING", started_at),
        (2, "slow", "RUNNING", started_at),
    ]
    deliver(
        make_run_log(spark, *running_entries, (3, "tie", "FAILED", started_at)),
        start_query,
    )
    deliver(
        make_run_log(
            spark,
            (4, "tie", "RUNNING", started_at),
            (5, "in time", "SUCCEEDED", deadline),
        ),
        start_query,
    )
    assert_rows_equal(monitoring.stall_alerts(lake).read(), [])
    deliver(
        make_run_log(
            spark,
            (6, "slow", "SUCCESS", past_deadline),
            (7, "open", "RUNNING", past_deadline),
        ),
        start_query,
    )
    assert_rows_equal(
        monitoring.stall_alerts(lake).read(),
        [(2, "slow", utc_timestamp(started_at), utc_timestamp(deadline))],
    )
