"""Test that source mixing meets targets with whole documents in balanced, deterministic shards."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import physical_plan
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    empty_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
    split_words,
)
from tierhouse.llm import mixing, queries
from tierhouse.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    compute_shard_quota,
    allocate_budget,
)


def test_redistributes_budget_that_exceeds_source_capacity():
    assert allocate_budget([10, 100, 30, 60], [3, 1, 2, 1], 1.5, 2) == [
        20,
        110,
        60,
        110,
    ]
    assert allocate_budget([10, 90, 0], [1, 0, 5], 1.0, 3) == [30, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        allocate_budget([1], [-1], 1.0, 1)


def test_shard_ranges_are_disjoint_and_cover_every_quota():
    quotas = np.array([5000, 0, 1, 2002])
    allocated = np.zeros(4, np.int64)
    for shard in range(7):
        offsets, shard_quotas = compute_shard_quota(quotas, 7, shard, seed=1)
        assert offsets.tolist() == allocated.tolist() and shard_quotas.sum() in (
            1000,
            1001,
        )
        assert abs(shard_quotas[0] - 714) < 60
        allocated += shard_quotas
    assert allocated.tolist() == quotas.tolist()


def test_mixture_has_whole_documents_in_balanced_shuffled_shards(spark):
    docs = documents(spark, [prose(i, 10) for i in range(900)])
    config = MixtureConfig(
        {"s0": 5, "s1": 1},
        budget=1.0,
        max_epochs=3,
        block_words=20,
        blocks_per_shard=90,
    )
    mixed = mix_sources(docs, config)
    rows = mixed.collect()
    assert Counter(row.source for row in rows) == {"s0": 750, "s1": 150}
    assert Counter(Counter(row.doc_id for row in rows).values()) == {
        3: 150,
        2: 150,
        1: 150,
    }
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(i, 180) for i in range(900)
    ]
    assert all(
        10 <= count <= 50
        for count in Counter(row.shard for row in rows if row.source == "s1").values()
    )
    assert all(row.text == prose(row.doc_id, 10) for row in rows)
    assert_rows_equal(mix_sources(docs.repartition(3), config), rows)


def test_handles_edge_cases_and_empty_input(spark, no_broadcast):
    docs = edge_case_documents(spark)
    mixed = mix_sources(
        docs, MixtureConfig(mixing.repeating_weights(1), budget=2.0, max_epochs=2)
    )
    non_blank_docs = docs.where(r"text RLIKE '\\w'").select(
        "doc_id", "text", "source", "size"
    )
    assert_rows_equal(
        mixed.select(*non_blank_docs.columns), non_blank_docs.union(non_blank_docs)
    )
    assert mix_sources(empty_documents(spark), queries.MIXTURE).count() == 0
    blank_docs_plan = plan_mixture(documents(spark, [None, ""]), queries.MIXTURE)
    assert_rows_equal(
        blank_docs_plan.select("size", "source_size", "target", "shard"),
        [(0, 0, 0.0, None)] * 2,
    )


def test_salts_join_key_for_heavily_duplicated_row(spark, no_broadcast):
    docs = spark.range(4000).selectExpr(
        "id % 2 * id AS doc_id", "'a b' AS text", "'s' AS source"
    )
    mixed = mix_sources(docs, MixtureConfig({"s": 1}))
    assert "_salt" in physical_plan(mixed)
    assert_rows_equal(mixed.select(*docs.columns), docs)


def test_meets_targets_when_source_count_exceeds_collect_limit(spark, no_broadcast):
    docs = spark.range(100_002).selectExpr(
        "id AS doc_id", "'a b' AS text", "format_string('s%06d', id) AS source"
    )
    weights = mixing.repeating_weights(3, 1, 2)
    plan = plan_mixture(
        docs, MixtureConfig(weights, 2.0, 3, blocks_per_shard=50_001)
    ).toArrow()
    assert np.bincount(plan["doc_id"]).tolist() == [3, 1, 2] * 33_334
    shards = plan.group_by("shard").aggregate([("source", "count_distinct")])
    assert shards["source_count_distinct"].to_pylist() == [50_001] * 2


@pytest.mark.parametrize(
    "weights",
    [
        {None: 9, "": 1, "ss": 2, "ssss": 0.5},
        lambda names: dict(zip(names, [9, 0, 1, 2, 3, 1])),
    ],
    ids=["mapping", "function"],
)
def test_pooled_and_collected_sources_are_sampled_identically(
    spark, monkeypatch, weights
):
    docs = documents(spark, [prose(i, i % 11) for i in range(120)]).selectExpr(
        "doc_id", "text", "repeat('s', nullif(doc_id % 6, 5)) AS source"
    )
    config = MixtureConfig(
        weights, budget=1.0, max_epochs=2, block_words=20, blocks_per_shard=8
    )
    expected = plan_mixture(docs, config).drop("key", "shard", "slot").collect()
    monkeypatch.setattr(mixing, "_FETCHED_SOURCES", 2)
    assert_rows_equal(plan_mixture(docs, config).drop("key", "shard", "slot"), expected)


def test_query_meets_every_target_within_half_a_document(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_sample_rows(sample_dir, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mixture(spark, sample_dir).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert row.size == len(split_words(doc["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[doc["source"]].append(row)
    assert not docs_by_id
    target_weight_ratios = []
    for (_, rows), weight in zip(
        sorted(rows_by_source.items()), [3, 1, 2] * len(rows_by_source)
    ):
        source_size = rows[0].source_size
        target = rows[0].target
        assert (
            source_size == sum(row.size for row in rows) and target <= 2 * source_size
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        target_weight_ratios += [target / weight] if target < 2 * source_size else []
    assert min(target_weight_ratios) == pytest.approx(max(target_weight_ratios))
    first_row_per_source = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_row_per_source) == pytest.approx(
        1.5 * sum(row.source_size for row in first_row_per_source)
    )
