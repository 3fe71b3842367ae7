"""A fastText-style quality classifier using subword embeddings (Joulin et al., 2016).

Each text is represented by the mean embedding of its hashed words, word bigrams and character
n-grams. A softmax layer maps this to label probabilities. The model is trained with stochastic
gradient descent on a bounded sample of labelled texts, and then scores a corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from tierhouse.llm import arrays
from tierhouse.llm.quality_rules import get_consistent_labels
from tierhouse.llm.rows import unwrap_columns, wrap_columns
from tierhouse.llm.runtime import configure_workers
from tierhouse.llm.words import Words, hash_trailing_ngrams

CHAR_NGRAM_SIZES = (2, 3, 4)

# An odd 32-bit multiplier near 2**32 over the golden ratio, as usual in multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sentinel hashes for two special features: end of text and a consecutively repeated word.
_END_OF_TEXT = np.uint32(0)
_DOUBLED_WORD = np.uint64(0xFFFFFFFF)

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training examples are sampled uniformly from the distinct labelled texts, up to ``max_examples``
    texts or ``max_bytes`` bytes. The embedding matrix has shape ``(2 ** hash_bits, dimensions)``.
    """

    max_examples: int = 8000
    max_bytes: int = 24_000_000
    hash_bits: int = 18
    dimensions: int = 8
    epochs: int = 8
    min_steps: int = 10_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """An embedding per hashed feature, and softmax weights with a column per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a binary classifier to predict ``label_col`` from ``text``, joining on ``doc_id``.

    Null labels, ids with conflicting labels and labels with no matching document are dropped.
    Examples are deduplicated by text and label, and null text is treated as empty. With no
    training examples, the model scores every document 0.5.
    """
    spark = docs.sparkSession
    text = coalesce(col("text").cast("string"), lit(""))
    texts = docs.select(
        "doc_id", text.alias("text"), xxhash64(lit(training.seed), text).alias("draw")
    )
    sample_keys = (
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .where(col("bytes") <= training.max_bytes)
        .join(get_consistent_labels(labels, label_col), "doc_id")
        .select("draw", "label", "bytes")
        .distinct()
        .orderBy("draw", "label")
        .limit(training.max_examples)
        .toArrow()
    )
    sample_keys = sample_keys.filter(
        np.cumsum(sample_keys["bytes"].to_numpy()) <= training.max_bytes
    )
    sample_df = broadcast(
        spark.createDataFrame(sample_keys, "draw long, label int, bytes int")
    )
    examples = (
        texts.join(sample_df, "draw")
        .select("draw", "label", "text")
        .distinct()
        .toArrow()
    )
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    bags = list(
        _build_feature_bags(examples["text"].combine_chunks(), training.hash_bits)
    )
    return _fit_sgd(bags, examples["label"].to_numpy(), training)


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed only from each row's full ``text``.

    An existing ``score`` column is overwritten. Null text is treated as empty, and both are scored
    normally. Identical texts get the same score, and empty input produces empty output.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    # Mean pooling and the output layer are linear, so they reduce to a log-odds weight per feature.
    log_odds = spark.sparkContext.broadcast(
        model.embeddings @ np.diff(model.output)[:, 0]
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = [
            _scores(texts[batch], log_odds.value)
            for batch in arrays.iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return unwrap_columns(
        wrap_columns(docs), score=score(col("row.text").cast("string"))
    )


def _hash_features(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed feature indices of the texts, as one ragged array per feature type."""
    shift = np.uint32(32 - hash_bits)
    yield np.full(len(texts), _END_OF_TEXT), np.arange(len(texts) + 1)

    words = Words.of(texts)
    word_hashes = words.hashes()
    bigram_hashes = hash_trailing_ngrams(word_hashes, words.offsets, 2)
    bigram_hashes = np.where(
        bigram_hashes == arrays.mix64(word_hashes) + word_hashes,
        _DOUBLED_WORD,
        bigram_hashes,
    )
    yield word_hashes.astype(np.uint32) >> shift, words.offsets
    yield bigram_hashes.astype(np.uint32) >> shift, words.offsets

    # Pad with spaces so an n-gram can end at any character without overlapping the previous text.
    padding = " " * (max(CHAR_NGRAM_SIZES) - 1)
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f"{text.decode(errors='replace')}{padding}" for text in raw_texts]
    offsets = arrays.sizes_to_offsets(
        np.array([len(text) for text in padded], np.int64)
    )
    code_points = np.frombuffer(
        (padding + "".join(padded)).encode("utf-32-le"), np.uint32
    )
    ngram_hashes = np.zeros(offsets[-1], np.uint32)
    for size in range(1, max(CHAR_NGRAM_SIZES) + 1):
        lagged_chars = code_points[len(padding) + 1 - size :][: len(ngram_hashes)]
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> np.uint32(15) ^ lagged_chars
        ) * _HASH_MULTIPLIER
        if size in CHAR_NGRAM_SIZES:
            yield ngram_hashes >> shift, offsets


def _scores(texts: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    sums, counts = 0.0, 0
    for features, offsets in _hash_features(texts, len(log_odds).bit_length() - 1):
        sums += arrays.row_sums(log_odds.take(features), offsets, np.float64)
        counts += np.diff(offsets)
    return 0.5 + 0.5 * np.tanh(0.5 * sums / counts)


def _build_feature_bags(texts: pa.Array, hash_bits: int) -> Iterator[FeatureBag]:
    """Yield the distinct features of each text, with their counts."""
    for batch in arrays.iter_text_slices(texts):
        feature_groups = list(_hash_features(texts[batch], hash_bits))
        for row in range(batch.stop - batch.start):
            row_features = np.concatenate(
                [
                    values[offsets[row] : offsets[row + 1]]
                    for values, offsets in feature_groups
                ]
            )
            features, counts = np.unique(row_features, return_counts=True)
            yield features, counts.astype(np.min_scalar_type(counts.max()))


def _fit_sgd(
    bags: list[FeatureBag], labels: np.ndarray, training: TrainingConfig
) -> SubwordModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.hash_bits, training.dimensions), np.float32)
    init_std = training.dimensions**-0.5
    output_weights = rng.normal(0, init_std, (training.dimensions, 2)).astype(
        np.float32
    )
    epochs = max(training.epochs, -(-training.min_steps // len(bags))) if bags else 0
    example_order = [
        index for _ in range(epochs) for index in rng.permutation(len(bags))
    ]
    for step, index in enumerate(example_order):
        features, counts = bags[index]
        frequencies = counts.astype(np.float32) / int(counts.sum())
        vectors = embeddings.take(features, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ output_weights
        exp_logits = np.exp(logits - logits.max())
        gradient = exp_logits / exp_logits.sum()
        gradient[labels[index]] -= 1
        gradient *= training.learning_rate * (1 - step / len(example_order))
        # Normalize the update so the change in the mean embedding is independent of text length.
        vectors -= np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ gradient
        )
        embeddings[features] = vectors
        output_weights -= np.outer(mean_embedding, gradient) / (
            1 + mean_embedding @ mean_embedding
        )
    return SubwordModel(embeddings, output_weights)
