"""Join-based n-gram language model scoring with Stupid Backoff (Brants et al., 2007).

A word scores ``count(context, word) / count(context)`` for the longest context observed with it,
multiplied by a fixed factor for each backoff step. Unigrams use add-one smoothing,
``(count + 1) / (words + 1)``, so out-of-vocabulary words get a non-zero score.

For each order, the n-grams are exploded, hash-partitioned, aggregated into a count table and joined
to it. The counts are then joined back to the documents, and log scores are summed per document.

Documents are processed in chunks. Each chunk pre-aggregates its n-gram counts to limit skew: even
the most frequent word is emitted only once per chunk. The output is packed into one row per chunk
and partition, which keeps the shuffle size near nine bytes per n-gram.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from tierhouse.llm import arrays
from tierhouse.llm.runtime import configure_workers, stored, workspace
from tierhouse.llm.words import Words, hash_trailing_ngrams
from tierhouse.operators.joins import union_all
from tierhouse.session import get_shuffle_partitions

_CHUNK_SCHEMA = (
    "doc_ids array<long>, n_words long, sizes binary, vocabulary binary, words binary"
)
_SCORE_SCHEMA = "doc_id long, n_words long, n_backoffs long, log_score double"


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff_factor: float = 0.4,
    chunk_bytes: int = 1 << 22,
    partition_grams: int = 1 << 20,
) -> DataFrame:
    """Score each row's full ``text`` using the n-gram counts of all other rows.

    Leave-one-out counts prevent a document from inflating its own score. Words are ASCII-lowercased
    and contexts never cross document boundaries. A task holds about ``chunk_bytes`` of text or
    ``partition_grams`` n-grams at a time. Returns one row per input row:

    - ``doc_id``, ``n_words``
    - ``n_backoffs``: the total number of backoff steps (context words dropped)
    - ``log_score``: the sum of the natural logs of the word scores
    - ``perplexity``: ``exp(-log_score / n_words)``; lower means closer to the rest of the corpus

    Null and empty texts score 0 and have a null perplexity. Ids may be null or duplicated: every
    row is a separate document, so duplicates contribute to each other's counts. Other columns are
    ignored, and empty input returns an empty result.
    """
    if order < 1 or not 0 < backoff_factor <= 1:
        raise ValueError(
            "The order must be positive, and the backoff factor within (0, 1]"
        )
    spark = docs.sparkSession
    configure_workers(spark)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    with workspace(spark, "backoff") as materialize:
        chunks = texts.mapInArrow(partial(_build_chunks, chunk_bytes), _CHUNK_SCHEMA)
        chunks = materialize(
            chunks.withColumn("chunk", monotonically_increasing_id()), "chunks"
        )
        total_words, num_chunks = chunks.agg(F.sum("n_words"), count("*")).first()
        partitions = max(
            (total_words or 0) // partition_grams + 1, get_shuffle_partitions(spark)
        )
        counts = union_all(
            materialize(
                _count_cross_chunk_ngrams(chunks, size, partitions), f"counts-{size}"
            )
            for size in range(1, order + 1)
        )

        def score_group(chunk_table: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            return _score_chunk(
                chunk_table, ngram_counts, order, backoff_factor, total_words
            )

        num_tasks = max(num_chunks // 4, get_shuffle_partitions(spark))
        by_chunk = [
            df.repartition(num_tasks, "chunk").groupBy("chunk")
            for df in (chunks, counts)
        ]
        scores = stored(
            by_chunk[0].cogroup(by_chunk[1]).applyInArrow(score_group, _SCORE_SCHEMA),
            "lm-scores",
        )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _count_cross_chunk_ngrams(
    chunks: DataFrame, size: int, partitions: int
) -> DataFrame:
    """Per chunk and partition, count how often its n-grams of ``size`` occur in other chunks."""
    words = chunks.select("chunk", "sizes", "vocabulary", "words")
    schema = "partition int, chunk long, grams binary, counts binary"
    ngrams = words.mapInArrow(partial(_explode_ngrams, size, partitions), schema)
    exploded = ngrams.repartitionById(partitions, "partition").groupBy("partition")
    count_table = exploded.applyInArrow(
        _count_ngrams, "partition int, grams binary, counts binary"
    )
    return (
        exploded.cogroup(
            count_table.repartitionById(partitions, "partition").groupBy("partition")
        )
        .applyInArrow(_join_ngram_counts, "partition int, chunk long, elsewhere binary")
        .withColumn("size", lit(size))
    )


def _build_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, with word hashes dictionary-encoded using a per-chunk vocabulary."""
    for batch in batches:
        for row_slice in arrays.iter_text_slices(batch["text"], chunk_bytes):
            words = Words.of(batch["text"][row_slice], lower=True)
            encoded = pa.array(words.hashes()).dictionary_encode()
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [batch["doc_id"][row_slice].to_pylist()], pa.list_(pa.int64())
                    ),
                    "n_words": [len(encoded)],
                    "sizes": [np.diff(words.offsets).tobytes()],
                    "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                    "words": [encoded.indices.to_numpy().tobytes()],
                }
            )


def _unpack_word_hashes(chunk: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's word hashes as a ragged array with one row per document."""
    hashes = np.frombuffer(chunk["vocabulary"], np.uint64)[
        np.frombuffer(chunk["words"], np.int32)
    ]
    return hashes, arrays.sizes_to_offsets(np.frombuffer(chunk["sizes"], np.int64))


def _explode_ngrams(
    size: int, partitions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct n-grams and their counts, partitioned by hash range."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (chunk,) = batch.slice(row_idx, 1).to_pylist()
            occurrences = hash_trailing_ngrams(*_unpack_word_hashes(chunk), size)
            ngrams, counts = np.unique(occurrences, return_counts=True)
            partition_ids = (ngrams >> np.uint64(32)) * np.uint64(
                partitions
            ) >> np.uint64(32)
            offsets = arrays.run_offsets(arrays.run_starts(partition_ids))
            yield pa.record_batch(
                {
                    "partition": partition_ids[offsets[:-1]].astype(np.int32),
                    "chunk": np.full(len(offsets) - 1, chunk["chunk"]),
                    "grams": arrays.pack_ragged(ngrams, offsets),
                    "counts": arrays.pack_ragged(counts.astype(np.uint32), offsets),
                }
            )


def _count_ngrams(exploded: pa.Table) -> pa.Table:
    """Build one partition of the count table. N-grams found in only one chunk need no entry."""
    ngrams = pa.array(
        arrays.unpack_ragged(exploded["grams"], np.uint64)[0]
    ).dictionary_encode()
    ngram_ids = ngrams.indices.to_numpy()
    counts = np.bincount(
        ngram_ids, arrays.unpack_ragged(exploded["counts"], np.uint32)[0]
    )
    is_shared = np.bincount(ngram_ids) > 1
    return pa.table(
        {
            "partition": exploded["partition"][:1],
            "grams": [ngrams.dictionary.to_numpy()[is_shared].tobytes()],
            "counts": [counts[is_shared].astype(np.int64).tobytes()],
        }
    )


def _join_ngram_counts(exploded: pa.Table, count_table: pa.Table) -> pa.Table:
    """Hash-join one partition of n-grams to its count table partition, preserving their order."""
    ngrams, offsets = arrays.unpack_ragged(exploded["grams"], np.uint64)
    chunk_counts, _ = arrays.unpack_ragged(exploded["counts"], np.uint32)
    indices = pc.index_in(
        ngrams, pa.array(arrays.unpack_ragged(count_table["grams"], np.uint64)[0])
    )
    totals = pa.array(arrays.unpack_ragged(count_table["counts"], np.int64)[0]).take(
        indices
    )
    other_chunk_counts = np.maximum(totals.fill_null(0).to_numpy() - chunk_counts, 0)
    return exploded.select(["partition", "chunk"]).append_column(
        "elsewhere", arrays.pack_ragged(other_chunk_counts, offsets)
    )


def _score_chunk(
    chunk_table: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    backoff_factor: float,
    total_words: int,
) -> pa.Table:
    (chunk,) = chunk_table.to_pylist()
    hashes, offsets = _unpack_word_hashes(chunk)
    doc_lengths = np.diff(offsets)
    doc_indices = arrays.offsets_to_row_indices(offsets)
    positions = arrays.concat_ranges(0, doc_lengths)
    ngram_counts = ngram_counts.sort_by("partition")

    def count_in_other_docs(size: int) -> np.ndarray:
        packed_counts = ngram_counts["elsewhere"].filter(
            ngram_counts["size"].to_numpy() == size
        )
        ngrams = hash_trailing_ngrams(hashes, offsets, size)
        return _leave_one_out_counts(
            ngrams, doc_indices, arrays.unpack_ragged(packed_counts, np.int64)[0]
        )

    counts = count_in_other_docs(1)
    scores = (counts + 1) / (total_words - doc_lengths[doc_indices] + 1)
    backoff_steps = np.zeros(len(hashes), np.int64)
    for size in range(2, order + 1):
        context_counts = np.roll(counts, 1)
        counts = count_in_other_docs(size)
        has_full_context = positions >= size - 1
        is_observed = has_full_context & (counts > 0)
        np.divide(counts, context_counts, out=scores, where=is_observed)
        backoff_steps = np.where(is_observed, 0, backoff_steps + has_full_context)
    log_scores = np.log(scores) + backoff_steps * math.log(backoff_factor)
    return pa.table(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "n_words": doc_lengths,
            "n_backoffs": arrays.row_sums(backoff_steps, offsets),
            "log_score": arrays.row_sums(log_scores, offsets, np.float64),
        }
    )


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, other_chunk_counts: np.ndarray
) -> np.ndarray:
    """Return the corpus count of each n-gram in a chunk, excluding its own document."""
    _, ngram_ids, chunk_counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    counts = (other_chunk_counts + chunk_counts - 1)[ngram_ids]
    repeated = np.flatnonzero(chunk_counts[ngram_ids] > 1)
    pair_ids = (
        pa.array(doc_indices[repeated] << 32 | ngram_ids[repeated])
        .dictionary_encode()
        .indices
    )
    counts[repeated] -= np.bincount(pair_ids)[pair_ids] - 1
    return counts
