"""Tests that suffix-array deduplication matches a brute-force reference byte for byte."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import physical_plan
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
)
from tierhouse.llm import queries, suffix_dedup
from tierhouse.llm.multikey import multikey_sort
from tierhouse.llm.suffix_dedup import remove_duplicate_spans
from tierhouse.llm.suffix_runs import Runs, SuffixOrder


def duplicate_byte_masks(texts: list[bytes], length: int) -> list[bytearray]:
    seen, masks = set(), []
    for text in texts:
        masks.append(bytearray(len(text)))
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                masks[-1][start : start + length] = b"\1" * length
            seen.add(window)
    return masks


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    return [
        (
            doc_id,
            len(text),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            bytes(byte for byte, is_duplicate in zip(text, mask) if not is_duplicate),
        )
        for doc_id, (text, mask) in enumerate(
            zip(encoded, duplicate_byte_masks(encoded, length))
        )
    ]


def summary(result_df):
    return result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
    )


@given(st.lists(st.lists(st.integers(0, 2), min_size=4, max_size=4), max_size=60))
@settings(deadline=None)
def test_multikey_quicksort_sorts_stably_and_finds_common_prefixes(rows):
    order, prefix_lengths = multikey_sort(np.array(rows, np.uint64).reshape(-1, 4))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    for i in range(1, len(rows)):
        matches = [a == b for a, b in zip(rows[order[i - 1]], rows[order[i]])]
        assert prefix_lengths[i] == [*matches, False].index(False)


@given(
    st.lists(st.text("ab\0", max_size=120), min_size=1, max_size=6), st.integers(8, 13)
)
@settings(deadline=None)
def test_single_bucket_finds_all_duplicates_in_repetitive_texts(texts, length):
    suffix_order = SuffixOrder(length)
    doc_ids = np.arange(len(texts))
    masks = [bytearray(len(text)) for text in texts]
    if chunks := list(suffix_order.cut(doc_ids, doc_ids * 0, pa.array(texts))):
        for doc_id, _, offset, first, last in np.concatenate(
            list(suffix_order.repeats(Runs.joined(chunks)))
        ):
            masks[doc_id][offset + first : offset + last + length] = b"\1" * (
                last - first + length
            )
    assert masks == duplicate_byte_masks([text.encode() for text in texts], length)


@pytest.mark.parametrize("length, max_ranges", [(100, 8192), (33, 5)])
def test_finds_frequent_passages_across_bucket_boundaries(
    spark, monkeypatch, length, max_ranges
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", max_ranges)
    passage = prose(0, 25)
    letters = "".join(random.Random(0).choices("abcdefgh", k=100))
    texts = [f"{prose(i, 15)} {passage} {prose(-i, 15)}" for i in range(1, 120)]
    texts += [replace_random_words(prose(500, 150), i, 3) for i in range(10)] + [
        prose(501, 80)
    ] * 5
    texts += [
        letters,
        f"<{letters[:99]}>",
        f"[{letters}]",
        "x" * 3000,
        "é語" * 90,
        None,
        "",
    ]
    texts += [letters[::-1][:50], letters[::-1][50:], letters[::-1]]
    result_df = remove_duplicate_spans(
        documents(spark, texts), length, bucket_bytes=1 << 17
    )
    assert_rows_equal(summary(result_df), brute_force(texts, length))


def test_span_splitting_multibyte_character_leaves_valid_text(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=120))
    _, row = sorted(
        remove_duplicate_spans(
            documents(spark, [f"é{passage}é", f"x©{passage}èy"])
        ).collect()
    )
    assert (row.kept_bytes, row.kept_text) == (b"x\xc2\xa8y", "xy")
    assert [tuple(span) for span in row.removed] == [(2, 124)]


def test_deduplication_handles_edge_case_rows(spark, no_broadcast):
    docs_df = edge_case_documents(spark)
    result_df = remove_duplicate_spans(docs_df)
    assert set(docs_df.columns) < set(result_df.columns)
    actual_df = result_df.selectExpr(
        "doc_id", "n_removed > 0", "n_removed IN (0, n_bytes)", "key"
    )
    fully_removed = [(2, True), (None, True)]
    unchanged = [
        (doc_id, False) for doc_id in (1, 1, 1, None, None, -5, 6, 7, 8, 9, 2**63 - 1)
    ]
    assert_rows_equal(
        actual_df, [(*row, True, "mine") for row in fully_removed + unchanged]
    )
    assert_rows_equal(
        result_df.where("doc_id = 7").select("n_bytes", "kept_bytes", "kept_text"),
        [(0, b"", None)],
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_duplicate_spans(empty_documents(spark)).count() == 0
    assert_rows_equal(
        summary(remove_duplicate_spans(documents(spark, ["short"] * 30))),
        brute_force(["short"] * 30, 100),
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (row["doc_id"], *counts, hashlib.sha256(kept_bytes).hexdigest())
        for row, (_, *counts, kept_bytes) in zip(
            rows, brute_force([row["text"] for row in rows], 100)
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_filtering_result_does_not_duplicate_udf_evaluation(spark):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "repeat('made up ', 40) AS text"
    )
    filtered_df = (
        remove_duplicate_spans(docs_df)
        .where("kept_text <> ''")
        .select("doc_id", "kept_text")
    )
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows_equal(filtered_df, [(0, "made up ")])
