"""Tests for quality rule signal counts and the risk bounds of calibrated cutoffs."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    empty_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
    split_words,
)
from tierhouse.llm import queries
from tierhouse.llm.quality_rules import (
    apply_rules,
    binomial_upper_bound,
    calibrate_cutoffs,
)
from tierhouse.llm.text_signals import SIGNALS, text_signals
from tierhouse.sources.frames import create_local_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def spam(seed: int) -> str:
    """Generate synthetic spam by inserting symbols between words."""
    return prose(seed, 40).replace(" ", "### ")


@given(
    st.lists(
        st.lists(st.sampled_from([*"ab \n\r\x1c#é", "a ", "a b ", "longerword"])).map(
            "".join
        ),
        min_size=60,
    )
)
@settings(deadline=None, max_examples=4, derandomize=True)
def test_signal_counts_match_brute_force(spark, texts):
    texts += [
        "a b c d e\na b c d e\n a b c d e\n\n \n \nx",
        "a a a a a a",
        "a b c",
        "d e a b c",
        "d e",
    ]
    docs_df = documents(spark, texts)
    signals_df = docs_df.select("doc_id", text_signals(docs_df.text).alias("s")).select(
        "doc_id", "s.*"
    )
    assert_rows_equal(
        signals_df.select("doc_id", *SIGNALS[:5]),
        [(doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 200), (40, 50)])
def test_upper_bound_inverts_binomial_cdf(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert sum(terms) == pytest.approx(0.05)
    assert binomial_upper_bound(0, 0, 0.05) == 1


def test_calibrates_cutoffs_only_for_strata_with_enough_labels(spark):
    doc_specs = [
        ("en", prose, 1, 300),
        ("en", spam, 0, 200),
        (None, prose, 1, 300),
        (None, spam, 0, 50),
    ]
    doc_specs += [
        ("rare", prose, 1, 20),
        ("rare", spam, 0, 20),
        ("code", prose, 1, 170),
        ("code", spam, 1, 30),
    ]
    rows, labels = [], []
    for lang, text_fn, quality, count in doc_specs:
        for doc_id in range(len(rows), len(rows) + count):
            rows.append(
                (
                    doc_id,
                    spam(doc_id) if text_fn is spam else prose(doc_id, 40),
                    lang,
                    text_fn.__name__,
                    0,
                )
            )
            labels.append((doc_id, quality))
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    cutoffs_df = calibrate_cutoffs(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        row.bound <= 0.05 and row.stratum != "rare" for row in cutoffs_df.collect()
    )
    rejected_df = (
        apply_rules(docs_df, cutoffs_df)
        .where("NOT kept")
        .groupBy("lang", "source")
        .count()
    )
    assert_rows_equal(
        rejected_df.where("source = 'spam'"), [("en", "spam", 200), (None, "spam", 50)]
    )
    assert all(
        row["count"] <= 8 for row in rejected_df.where("source = 'prose'").collect()
    )


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark, no_broadcast):
    docs_df = edge_case_documents(spark)
    labels_df = create_local_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (9, None), (None, 1), (77, 0)],
        LABELS_SCHEMA,
    )
    result_df = apply_rules(docs_df, calibrate_cutoffs(docs_df, labels_df)).select(
        *SIGNALS[:5], "kept", "stratum"
    )
    assert_rows_equal(
        result_df,
        [
            (*brute_force(row[1]), len(split_words(row[1])) > 9, "mine")
            for row in EDGE_CASE_ROWS
        ],
    )
    empty_df = empty_documents(spark)
    assert (
        apply_rules(empty_df, calibrate_cutoffs(empty_df, labels_df.limit(0))).count()
        == 0
    )


def test_query_returns_exact_counts_and_keeps_high_quality_documents(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        row, counts = verdicts[doc["doc_id"]], brute_force(doc["text"])
        assert row[1:7] == (*counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert row.kept == (not row.base_failed and not row.failed_rules)
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if not verdicts[row["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (row["quality"], verdicts[row["doc_id"]].kept) for row in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0
    )
