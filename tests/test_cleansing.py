"""Tests for type casting, validation, deduplication and upserts."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import utc_timestamp, landed
from tests.comparison import assert_rows_equal
from tierhouse.operators.dedup import upsert
from tierhouse.operators.quality import run_checks
from tierhouse.sales import (
    build_sales_checks,
    build_sales_rules,
    cast_sales,
    get_latest_valid_sales,
)
from tierhouse.sources.frames import create_local_dataframe

TODAY = date(2024, 6, 30)

# The malformed values are synthetic test data.
TYPED_VALUES = {
    "quantity": {
        "3": 3,
        " +3\t": 3,
        "3.7": 3,
        "-3.7": -3,
        "25e-1": 2,
        "2147483647.9": 2147483647,
        "2147483648": 0,
        "1." + "9" * 40: 1,
        "9" * 40 + "e-39": 9,
        "1e-999999999": 0,
        "1,200": 0,
        "٣": 0,
        "": 0,
        None: 0,
    },
    "unit_price": {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.25E+1": Decimal("12.5"),
        ".5": Decimal("0.5"),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "99999999999999.99995": 0,
        "NaN": 0,
        "$4": 0,
        None: 0,
    },
    "sale_date": {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-1-5": None,
        "2024-01-05 10:00:00": None,
        "2024-01-05\n": None,
        "0000-01-01": None,
    },
    "region": {
        " east ": "EAST",
        "east\t": "EAST\t",
        "straße": "STRASSE",
        " ": "",
        None: "UNKNOWN",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", TYPED_VALUES)
def test_casts_values_without_raising(spark, configure, column, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    raw_df = landed(
        spark, *({column: text, "note": text} for text in TYPED_VALUES[column])
    )
    assert_rows_equal(
        cast_sales(raw_df).select("note", column), TYPED_VALUES[column].items()
    )


def test_revenue_rounds_half_up_and_does_not_overflow(spark):
    raw_df = landed(
        spark, {"unit_price": "1.005"}, {"quantity": "2000000000", "unit_price": "9e13"}
    )
    assert_rows_equal(
        cast_sales(raw_df).select("revenue"), [(Decimal("1.01"),), (Decimal("18e22"),)]
    )


def test_cast_sales_is_idempotent(spark):
    typed_df = cast_sales(landed(spark, {"quantity": "2", "unit_price": "1.2345"}))
    assert_rows_equal(cast_sales(typed_df), typed_df)


def test_rules_split_rows_into_valid_and_rejected_with_reasons(spark):
    rules = build_sales_rules(TODAY)
    typed_df = cast_sales(
        landed(
            spark,
            {"sale_id": "", "customer_id": None, "sale_date": "2024-06-30"},
            {"sale_id": None, "quantity": "0.5", "sale_date": None},
            {"unit_price": "-1", "sale_date": "2024-07-01"},
        )
    )
    assert_rows_equal(rules.valid(typed_df).select("sale_id"), [("",)])
    assert_rows_equal(
        rules.rejected(typed_df).select(rules.reasons()),
        [("missing_id,bad_quantity,bad_date",), ("bad_price,future_date",)],
    )


def test_deduplication_keeps_latest_valid_record(spark):
    raw_df = landed(
        spark,
        {"note": "changed later", "modified_date": utc_timestamp("2024-05-01")},
        {
            "note": "no time",
            "modified_date": None,
            "_ingested_at": utc_timestamp("2024-02-01"),
        },
        {"note": "landed later", "_ingested_at": utc_timestamp("2024-02-01")},
        {
            "note": "invalid",
            "quantity": "0",
            "_ingested_at": utc_timestamp("2024-03-01"),
        },
    )
    assert_rows_equal(
        get_latest_valid_sales(cast_sales(raw_df), TODAY).select("note"),
        [("landed later",)],
    )


def test_checks_count_failing_rows_and_pass_on_empty_table(spark):
    checks = build_sales_checks(
        create_local_dataframe(spark, [("c1",)], "customer_id string"), TODAY
    )
    raw_df = landed(
        spark,
        {"unit_price": "0", "customer_id": None},
        {"unit_price": "-1", "customer_id": "C1"},
        {"sale_id": None, "sale_date": "2024-07-01"},
    )
    assert_rows_equal(
        run_checks(cast_sales(raw_df), checks).select("check_name", "failed_rows"),
        [
            ("sale_id NULL count", 1),
            ("unit_price negative", 1),
            ("Duplicate sale_id", 2),
            ("Future sale_date", 1),
            ("Orphan customer_id", 2),
        ],
    )
    empty_input_results_df = run_checks(cast_sales(landed(spark)), checks)
    assert_rows_equal(
        empty_input_results_df.select("failed_rows", "result"), [(0, "PASS")] * 5
    )


def test_upsert_replaces_matches_and_keeps_null_keys(spark):
    schema = "key string, turn int, value string"
    target_df = create_local_dataframe(
        spark, [("a", 9, "old"), ("b", 1, "kept"), (None, 1, "x")], schema
    )
    source_df = create_local_dataframe(
        spark, [("a", 1, "z"), ("a", 2, "new"), (None, 1, "x")], schema
    )
    assert_rows_equal(
        upsert(target_df, source_df, ["key"], ["turn"]),
        [("a", 2, "new"), ("b", 1, "kept"), (None, 1, "x"), (None, 1, "x")],
    )
