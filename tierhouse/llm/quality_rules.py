"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two fixed base rules reject very short and very repetitive texts. The cutoffs of the other rules
are calibrated on the labelled documents that pass them, following "Learn then Test" (Angelopoulos
et al., 2021):

1. A tuning split of the labels is used to propose candidate cutoff sets, from lenient to strict.
2. The remaining holdout split tests the candidates in that order within each stratum. A candidate
   is certified if the exact binomial (Clopper-Pearson) upper bound on its false rejection rate is
   within the limit, and testing stops at the first failure. The significance level is divided
   among the strata (Bonferroni correction).
3. Each stratum gets the certified candidate that performs best on its holdout. A stratum with too
   few labels to certify any candidate gets no cutoffs, so only the base rules apply to it.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tierhouse.llm.rows import unwrap_columns, wrap_columns
from tierhouse.llm.runtime import configure_workers, stored, workspace
from tierhouse.llm.text_signals import SIGNALS, text_signals
from tierhouse.operators.joins import lookup

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Each rule computes a metric between 0 and 1, and rejects texts whose metric exceeds its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "punctuation": "try_divide(n_punctuation, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "bare_words": "try_divide(n_bare_words, n_words)",
    "doubled_words": "try_divide(n_doubled_words, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

# Cutoffs are multiples of 1 / _CUTOFF_STEPS. A power of two keeps floating-point comparisons exact.
_CUTOFF_STEPS = 512
# Bad documents a candidate must reject to offset one false rejection, from lenient to strict.
_FALSE_REJECTION_COSTS = (1000, 100, 10, 2)


@dataclass(frozen=True)
class RiskConfig:
    """Risk control settings for cutoff calibration.

    With probability at least ``confidence``, the rejection rate among good documents that pass the
    base rules is at most ``false_rejection``, simultaneously for all values of the ``stratum``
    column. ``tuning_share`` is the fraction of labels used to propose candidate cutoffs.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    tuning_share: float = 0.3


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Calibrate cutoffs on ``labels`` (``doc_id``, and ``quality``: 1 for good, 0 for bad).

    Returns one row per certified stratum: ``stratum``, ``cutoffs`` (a map from rule to cutoff),
    the holdout counts ``n_good`` and ``n_good_rejected``, and the resulting upper ``bound``.

    Null labels, ids with conflicting labels and labels with no matching document are dropped.
    Texts are deduplicated, since duplicates are not independent samples. Null stratum values form
    their own stratum.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    signals_df = _compute_signals(docs, config).where(f"NOT ({BASE_FAILED})")
    metric_bins = array(*(ceil(expr(rule) * _CUTOFF_STEPS) for rule in RULES.values()))
    examples = (
        signals_df.select(
            "row.doc_id",
            "stratum",
            xxhash64("row.text").alias("draw"),
            metric_bins.alias("steps"),
        )
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .select("stratum", "draw", "steps", (col("label") == 1).alias("good"))
        .distinct()
    )
    with workspace(spark, "calibration") as materialize:
        examples = materialize(examples, "examples")
        is_tuning = pmod("draw", lit(1000)) < 1000 * config.tuning_share
        candidates = _propose_cutoffs(examples.where(is_tuning))
        holdout_stats = materialize(
            _evaluate_on_holdout(examples.where(~is_tuning), candidates), "outcomes"
        )
        alpha = (1 - config.confidence) / max(
            holdout_stats.select("stratum").distinct().count(), 1
        )

        def certify_stratum(stratum_stats: pa.Table) -> pa.Table:
            return _certify_cutoffs(stratum_stats, config.false_rejection, alpha)

        schema = "stratum string, proposal int, n_good long, n_good_rejected long, bound double"
        selected_df = holdout_stats.groupBy("stratum").applyInArrow(
            certify_stratum, schema
        )
        cutoff_values = array(
            *(lit((candidate / _CUTOFF_STEPS).tolist()) for candidate in candidates)
        )
        cutoffs = map_from_arrays(lit(list(RULES)), cutoff_values[col("proposal")])
        return stored(
            selected_df.withColumn("cutoffs", cutoffs).drop("proposal"), "cutoffs"
        )


def apply_rules(
    docs: DataFrame, cutoffs: DataFrame, config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Check each row's full ``text`` against the base rules and its stratum's ``cutoffs``.

    Adds the ``text_signals`` counts, ``base_failed``, ``failed_rules`` (rule names) and ``kept``,
    overwriting existing columns with those names. Null and empty texts fail the base rules. A
    metric equal to its cutoff passes. Ids are ignored, so duplicate rows get the same result.
    Empty input produces empty output.
    """
    configure_workers(docs.sparkSession)
    join_key = struct(col(config.stratum).cast("string").alias("stratum")).alias(
        "group"
    )
    joined_df = lookup(
        _compute_signals(docs, config).withColumn("group", struct("stratum")),
        cutoffs.select(struct("stratum").alias("group"), "cutoffs"),
        ["group"],
        sample_from=docs.select(join_key),
    )
    violations = (
        when(expr(rule) > col("cutoffs")[name], name) for name, rule in RULES.items()
    )
    failed_rules = array_compact(array(*violations))
    return unwrap_columns(
        joined_df,
        **{name: col(name) for name in SIGNALS},
        base_failed=expr(BASE_FAILED),
        failed_rules=failed_rules,
        kept=~expr(BASE_FAILED) & (size(failed_rules) == 0),
    )


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id whose 0/1 labels in ``label_col`` all agree."""
    return (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at level ``alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log(trials - counts[:-1]) - np.log(counts[1:]))
    )
    low, high = failures / trials, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (
            (rate, high)
            if np.logaddexp.reduce(log_pmf) > math.log(alpha)
            else (low, rate)
        )
    return high


def _compute_signals(docs: DataFrame, config: RiskConfig) -> DataFrame:
    stratum = col(config.stratum).cast("string")
    wrapped_df = wrap_columns(docs, stratum=stratum, signals=text_signals(col("text")))
    return wrapped_df.select("row", "stratum", "signals.*")


def _propose_cutoffs(examples: DataFrame) -> np.ndarray:
    """Return a candidate cutoff, as a bin index, for each false rejection cost and rule.

    Picks the median of the bins with the highest gain, or disables the rule if no gain is positive.
    """
    counts = np.zeros((2, len(RULES), _CUTOFF_STEPS + 1), np.int64)
    histogram = (
        examples.select("good", posexplode("steps"))
        .groupBy("good", "pos", "col")
        .count()
    )
    for is_good, rule_index, bin_index, count in histogram.collect():
        counts[int(is_good), rule_index, bin_index] = count
    bad_rejected, good_rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(
        axis=2
    )

    candidates = np.full((len(_FALSE_REJECTION_COSTS), len(RULES)), _CUTOFF_STEPS)
    for candidate, cost in zip(candidates, _FALSE_REJECTION_COSTS):
        for rule_index, gains in enumerate(bad_rejected - cost * good_rejected):
            if gains.max() > 0:
                best_bins = np.flatnonzero(gains == gains.max())
                candidate[rule_index] = best_bins[len(best_bins) // 2]
    return np.minimum.accumulate(candidates)


def _evaluate_on_holdout(holdout: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Compute holdout false rejection counts and net gain per stratum and candidate."""

    def is_rejected(candidate: np.ndarray) -> Column:
        return reduce(
            or_,
            (
                col("steps")[rule_index] > int(cutoff)
                for rule_index, cutoff in enumerate(candidate)
            ),
        )

    rejections = posexplode(array(*map(is_rejected, candidates))).alias(
        "proposal", "rejected"
    )
    return (
        holdout.select("stratum", "good", rejections)
        .groupBy("stratum", "proposal")
        .agg(
            expr("count_if(good) AS n_good"),
            expr("count_if(good AND rejected) AS n_good_rejected"),
            expr(
                "count_if(rejected AND NOT good) - count_if(rejected AND good) AS gain"
            ),
        )
    )


def _certify_cutoffs(
    stats: pa.Table, max_false_rejection: float, alpha: float
) -> pa.Table:
    """Select a stratum's best candidate by fixed-sequence testing. Ties go to the most lenient."""
    stats = stats.sort_by("proposal")
    counts = zip(stats["n_good_rejected"].to_pylist(), stats["n_good"].to_pylist())
    bounds = np.array(
        [binomial_upper_bound(failures, trials, alpha) for failures, trials in counts]
    )
    certified = stats.append_column("bound", [bounds]).filter(
        np.maximum.accumulate(bounds) <= max_false_rejection
    )
    return certified.sort_by([("gain", "descending")]).slice(0, 1).drop_columns("gain")
