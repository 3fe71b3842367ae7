"""Test that replayed, combined or interrupted jobs lose no data and rewrite only what changed."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import utc_timestamp, landed
from tests.comparison import assert_rows_equal
from tierhouse import Run
from tierhouse.jobs.bronze import (
    ingest_batch,
    ingest_batches_with_metadata,
    upsert_batch,
)
from tierhouse.jobs.incremental_load import land_increment, load_source, plan_next_load
from tierhouse.jobs.silver import run_silver
from tierhouse.operators.layout import compact
from tierhouse.sources import files, schemas
from tierhouse.sources.parquet import read_landing
from tierhouse.streaming import ingest
from tierhouse.streaming.runner import read_bronze_stream, read_folder_stream

NOW = utc_timestamp("2024-06-01")
SOURCE = "dbo.sales"


def make_change_record(day, quantity, **overrides):
    metadata = {
        "_batch_id": f"0{day}",
        "_ingested_at": utc_timestamp(f"2024-02-0{day}"),
    }
    return {"quantity": quantity, **metadata, **overrides}


def stream_bronze(lake):
    landing_stream = read_folder_stream(
        lake.spark, lake.landing(SOURCE), schemas.RAW_SALES
    )
    ingest.start_bronze_ingest(lake, SOURCE, landing_stream).awaitTermination()


def stream_silver(lake):
    bronze_stream = read_bronze_stream(lake, SOURCE, schemas.RAW_SALES)
    ingest.start_silver_history(lake, SOURCE, bronze_stream, now=NOW).awaitTermination()
    history_df = lake.silver(SOURCE).read()
    return history_df.selectExpr(
        "sale_id", "quantity", "day(_effective_from)", "day(_effective_to)"
    )


def test_merge_is_atomic_and_rewrites_only_affected_month(spark, lake, monkeypatch):
    silver_table = lake.silver(SOURCE)
    march_sale = {"sale_id": "s2", "sale_date": "2024-03-01"}
    run_silver(
        lake,
        SOURCE,
        Run("1", utc_timestamp("2024-04-01")),
        landed(spark, {}, march_sale),
    )
    run_silver(
        lake,
        SOURCE,
        Run("2", utc_timestamp("2024-04-02")),
        landed(spark, make_change_record(2, "2")),
    )
    files_before = set(silver_table.read().inputFiles())
    third_batch_df = landed(spark, make_change_record(3, "3"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        run_silver(lake, SOURCE, Run("3", NOW), third_batch_df)
    assert set(silver_table.read().inputFiles()) == files_before

    assert run_silver(lake, SOURCE, Run("3", NOW), third_batch_df).stored == 4
    (replaced_file,) = files_before - set(silver_table.read().inputFiles())
    assert "=2024-01/" in replaced_file and len(files_before) == 3
    assert_rows_equal(
        spark.table(silver_table.name).select("sale_id", "quantity", "_is_current"),
        [("s1", 1, False), ("s1", 2, False), ("s1", 3, True), ("s2", 1, True)],
    )
    assert [
        path[-7:] for path in silver_table.expired(utc_timestamp("9000-01-01"))
    ] == ["2024-01"] * 2


def test_upsert_does_not_rewrite_files_without_matching_keys(spark, lake):
    table = lake.bronze_by_key(SOURCE)

    def upsert(*changes):
        return upsert_batch(
            table, landed(spark, *changes), ["sale_id"], ["modified_date"]
        )

    untouched_files = set(
        upsert({"sale_id": "s0"}, {"sale_id": None}).rows.inputFiles()
    )
    upsert({})
    result = upsert({"quantity": "2"})
    assert result.row_count == 3 and untouched_files < set(result.rows.inputFiles())
    assert_rows_equal(
        table.read().select("sale_id", "quantity"),
        [("s0", "1"), (None, "1"), ("s1", "2")],
    )


def test_replayed_or_compacted_batch_is_not_merged_again(spark, lake):
    def ingest_day(day):
        ingest_batch(lake, SOURCE, Run(f"0{day}", utc_timestamp(f"2024-02-0{day}")))

    landed(spark, make_change_record(1, "1"), make_change_record(1, "0")).write.parquet(
        lake.landing(SOURCE, "01")
    )
    landed(spark, make_change_record(2, "2")).write.parquet(lake.landing(SOURCE, "02"))
    ingest_day(1)
    ingest_day(2)
    expected = [("s1", 1, 1, 2), ("s1", 2, 2, None)]
    assert_rows_equal(stream_silver(lake), expected)
    ingest_day(1)
    assert_rows_equal(stream_silver(lake), expected)
    assert compact(lake.bronze(SOURCE), rows_per_file=1).files_after == 3
    assert_rows_equal(stream_silver(lake), expected)
    assert lake.quarantine(SOURCE).read().count() == 1


def test_batch_split_across_micro_batches_is_fully_merged(spark, lake):
    later_update = {"modified_date": utc_timestamp("2024-01-20")}
    micro_batches = [
        [
            make_change_record(1, "1"),
            make_change_record(1, "1", sale_id="s2"),
            make_change_record(1, "0"),
            make_change_record(2, "2", sale_id="s2"),
        ],
        [
            make_change_record(1, "5", **later_update),
            make_change_record(1, "5", sale_id="s2", **later_update),
            make_change_record(1, "-1"),
        ],
    ]
    for index, records in enumerate(micro_batches):
        landed(spark, *records).write.parquet(lake.landing(SOURCE, str(index)))
        stream_bronze(lake)
        history_df = stream_silver(lake)
    assert_rows_equal(
        history_df, [("s1", 5, 1, None), ("s2", 1, 1, 2), ("s2", 2, 2, None)]
    )
    assert_rows_equal(lake.quarantine(SOURCE).read().select("quantity"), [(0,), (-1,)])


def test_retried_load_is_streamed_exactly_once_and_sink_rejects_other_writers(
    spark, lake
):
    rows = [{}, {"sale_id": "s2"}]
    load_spec = plan_next_load(lake, "nightly", SOURCE, "modified_date", NOW)
    land_increment(lake, landed(spark, *rows).coalesce(1), load_spec, NOW)
    stream_bronze(lake)
    updated_source_df = landed(
        spark, *rows, {"sale_id": "s3", "modified_date": utc_timestamp("2024-02-01")}
    )
    result = load_source(
        lake, {SOURCE: updated_source_df}.get, "nightly", SOURCE, "modified_date", NOW
    )
    stream_bronze(lake)
    with pytest.raises(ValueError, match="only it may write"):
        compact(lake.bronze(SOURCE), rows_per_file=1)
    assert result.rows_copied == 3
    assert_rows_equal(
        lake.bronze(SOURCE).read().select("sale_id"),
        updated_source_df.select("sale_id"),
    )


def test_bronze_schema_includes_column_added_in_later_batch(spark, lake):
    landed(spark, make_change_record(1, "1")).write.parquet(lake.landing(SOURCE, "01"))
    evolved_df = landed(spark, make_change_record(2, "1")).withColumn(
        "discount", lit(5)
    )
    evolved_df.write.parquet(lake.landing(SOURCE, "02"))
    ingest_batches_with_metadata(
        lake, SOURCE, read_landing(spark, lake.landing(SOURCE))
    )
    assert_rows_equal(lake.bronze(SOURCE).read().select("discount"), [(None,), (5,)])


def test_corrected_replay_clears_quarantine_and_empty_replay_clears_bronze_rows(
    spark, lake
):
    run = Run("001", NOW)
    for quantity, quarantined_count in (("0", 1), ("1", 0)):
        landed(spark, {"quantity": quantity}).write.parquet(
            lake.landing(SOURCE, "001"), "overwrite"
        )
        assert ingest_batch(lake, SOURCE, run) == 1
        run_silver(lake, SOURCE, run, lake.bronze(SOURCE).read())
        assert spark.table(lake.quarantine(SOURCE).name).count() == quarantined_count
    landed(spark).write.parquet(lake.landing(SOURCE, "001"), "overwrite")
    assert ingest_batch(lake, SOURCE, run) == 0


def test_date_range_filter_matches_only_dates_in_small_batch(spark):
    records = [
        {"modified_date": utc_timestamp(f"{year}-01-01")} for year in range(2000, 2010)
    ]
    date_filter = ingest.build_date_range_filter(
        landed(spark, records[0], records[-1]), "modified_date"
    )
    assert (
        landed(spark, *records, {"modified_date": None}).where(date_filter).count() == 2
    )
