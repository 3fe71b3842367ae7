"""Tests for SCD Type 2 merges, checked against a row-by-row reference, and the Silver job."""

from datetime import timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import utc_timestamp, landed, physical_plan
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tierhouse import Run
from tierhouse.jobs.silver import SilverCounts, run_silver
from tierhouse.operators.joins import prefilter_by_keys
from tierhouse.operators.scd2 import Scd2Policy
from tierhouse.sales import TRACK_MEASURES
from tierhouse.sources.frames import create_local_dataframe, materialize
from tierhouse.sources.parquet import read_table

HISTORY_SCHEMA = """
    key int, value int, _effective_from timestamp, _effective_to timestamp, _is_current boolean
"""
KEYS = st.integers(0, 5)
VALUES = st.none() | st.integers(0, 1)


def day(offset):
    return utc_timestamp("2024-01-01") + timedelta(days=offset)


def merge_row_by_row(history, incoming):
    for (batch_day, key), value in sorted(incoming.items()):
        history = [
            (
                (k, v, effective_from, day(batch_day), False)
                if is_current and k == key and v != value
                else row
            )
            for row in history
            for k, v, effective_from, _, is_current in [row]
        ]
        if not any(k == key and is_current for k, *_, is_current in history):
            history.append((key, value, day(batch_day), None, True))
    return history


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    stored=st.lists(st.tuples(KEYS, VALUES, st.booleans()), max_size=15),
    incoming=st.dictionaries(st.tuples(st.integers(1, 5), KEYS), VALUES, min_size=8),
)
@example(
    # Each key has three distinct current rows; incoming values fall below, within or above their range.
    stored=[(key, value, True) for key in range(7) for value in (1, 3, 5)],
    incoming={(1, key): key for key in range(7)} | {(2, 3): 0, (2, 4): 3},
)
def test_multi_batch_merge_matches_sequential_merges(spark, stored, incoming):
    history = [
        (key, value, day(-1 - age), None if is_current else day(0), is_current)
        for age, (key, value, is_current) in enumerate(stored)
    ]
    source_rows = [
        (key, value, day(batch_day)) for (batch_day, key), value in incoming.items()
    ]
    policy = Scd2Policy(("key",), ("value",))
    source_df = create_local_dataframe(
        spark, source_rows, "key int, value int, landed timestamp"
    )
    versions = policy.versions(source_df, col("landed"), sequence="landed")
    target_df = create_local_dataframe(spark, history, HISTORY_SCHEMA)
    merged_df = policy.merge(target_df, policy.changes(target_df, versions)).select(
        *target_df.columns
    )
    assert_rows_equal(merged_df, merge_row_by_row(history, incoming))


def test_merge_closes_version_effective_from_min_timestamp(spark):
    rows = [(1, 0, utc_timestamp("0001-01-01"), None, True)]
    history_df = create_local_dataframe(spark, rows, HISTORY_SCHEMA)
    policy = Scd2Policy(("key",), ("value",))
    versions = policy.versions(spark.sql("SELECT 1 AS key, 1 AS value"), lit(day(1)))
    merged_df = policy.merge(history_df, policy.changes(history_df, versions))
    assert_rows_equal(
        merged_df.select(*history_df.columns), merge_row_by_row(rows, {(1, 1): 1})
    )


def test_small_batch_merge_avoids_shuffling_history_and_joining_older_rows(
    spark, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    rows = [(key, 0, day(key), None, True) for key in range(10)]
    history_df = materialize(
        create_local_dataframe(spark, rows, HISTORY_SCHEMA), "history"
    )
    batch_df = create_local_dataframe(spark, [(8, 1)], "key int, value int")
    policy = Scd2Policy(("key",), ("value",))

    prefiltered_df = prefilter_by_keys(history_df, batch_df, ["key"])
    assert_rows_equal(prefiltered_df, [rows[8]])
    changes_df = policy.changes(prefiltered_df, policy.versions(batch_df, lit(day(20))))
    merged_df = policy.merge(history_df, materialize(changes_df, "changes"))
    assert "Exchange hashpartitioning" not in physical_plan(merged_df)
    assert "GreaterThanOrEqual(_effective_from,2024-01-09" in physical_plan(merged_df)
    assert_rows_equal(
        merged_df.select(*history_df.columns), merge_row_by_row(rows, {(20, 8): 1})
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_silver_versions_only_measure_changes_and_is_idempotent(
    spark, lake, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    first_batch_df = landed(
        spark, {"sale_id": "s1"}, {"sale_id": "s2"}, {"sale_id": "s3"}
    )
    changes = [
        {"sale_id": "s1", "quantity": "3"},
        {"sale_id": "s2", "region": "west"},
        {"sale_id": "s3", "quantity": "0"},
        {"sale_id": "s3", "quantity": "none"},
        {"sale_id": "s4"},
        {"sale_id": "s4"},
    ]
    second_batch_df = landed(
        spark, *(change | {"_batch_id": "002"} for change in changes)
    )

    run_silver(lake, "dbo.sales", Run("one", day(50)), first_batch_df)
    counts = run_silver(lake, "dbo.sales", Run("two", day(51)), second_batch_df)
    assert counts == SilverCounts(
        typed=6, valid=4, quarantined=1, deduplicated=3, stored=5
    )
    assert (
        run_silver(lake, "dbo.sales", Run("three", day(52)), second_batch_df) == counts
    )
    assert lake.silver("dbo.sales").is_at("two")

    columns = ["sale_id", "quantity", "region", "_silver_batch_id"]
    assert_rows_equal(
        spark.table(lake.silver("dbo.sales").name).select(
            *columns, "_effective_from", "_effective_to", "_is_current"
        ),
        [
            ("s1", 1, "EAST", "one", day(50), day(51), False),
            ("s1", 3, "EAST", "two", day(51), None, True),
            ("s2", 1, "EAST", "one", day(50), None, True),
            ("s3", 1, "EAST", "one", day(50), None, True),
            ("s4", 1, "EAST", "two", day(51), None, True),
        ],
    )
    quarantined_df = lake.quarantine("dbo.sales").read()
    assert_rows_equal(quarantined_df.select("sale_id", "_batch_id"), [("s3", "002")])


def test_history_repair_passes_audit_and_is_idempotent(spark, odd_dir):
    corrupt_df = read_table(spark, odd_dir, "sales_history")
    repaired_arrow = TRACK_MEASURES.repair(corrupt_df).toArrow()
    repaired_df = spark.createDataFrame(repaired_arrow)
    assert collect_sorted_rows(TRACK_MEASURES.audit(corrupt_df))
    assert not collect_sorted_rows(TRACK_MEASURES.audit(repaired_df))
    assert_rows_equal(TRACK_MEASURES.repair(repaired_df), repaired_arrow)
