"""Test that most history is filtered out before joining a batch too large to broadcast."""

from pyspark.sql.functions import lit

from tests.builders import utc_timestamp
from tests.comparison import assert_rows_equal
from tierhouse.operators import scd2
from tierhouse.operators.joins import lookup, prefilter_by_keys


def test_large_batch_merge_prefilters_history_by_key(spark, no_broadcast, monkeypatch):
    def spy_on_lookup(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return lookup(df, *args, **kwargs)

    join_input_counts = []
    monkeypatch.setattr(scd2, "lookup", spy_on_lookup)
    history_df = spark.range(12_000).selectExpr(
        "id % 10000 AS key",
        "0 AS value",
        "timestamp_seconds(if(id < 10000, 1, 0)) AS _effective_from",
        "timestamp_seconds(if(id < 10000, NULL, 1)) AS _effective_to",
        "id < 10000 AS _is_current",
    )
    batch_df = spark.range(0, 10_000, 20).selectExpr("id AS key", "1 AS value")
    policy = scd2.Scd2Policy(("key",), ("value",))

    prefiltered_df = prefilter_by_keys(history_df, batch_df, ["key"])
    changes_df = policy.changes(
        prefiltered_df, policy.versions(batch_df, lit(utc_timestamp("2024-01-01")))
    )
    merged_df = policy.merge(history_df, changes_df)
    assert 600 <= prefiltered_df.count() < 2000
    assert 500 <= sum(join_input_counts) < 2000
    assert_rows_equal(
        merged_df.groupBy("value", scd2.CURRENT, scd2.CHANGED).count(),
        [(0, True, False, 9500), (0, False, False, 2000), (0, False, True, 500)]
        + [(1, True, True, 500)],
    )
