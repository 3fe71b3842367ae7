"""Exact substring deduplication using a distributed suffix array.

1. Texts are split into runs of suffixes (see ``suffix_runs``). Each task deduplicates its runs on
   the map side, so a text with a million copies is shuffled only a few times.
2. Splitters sampled from the suffixes range-partition them into similar workloads. Splitters
   include the document and offset, so even a single frequent passage is spread across buckets.
3. Each bucket is sorted with multikey quicksort. A suffix is a duplicate if its window equals that
   of the preceding suffix. The first suffix in a bucket is compared with the last suffix of the
   previous range, which is the splitter between them.
4. Each document's duplicate windows are merged into spans and removed from its text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tierhouse.llm import arrays
from tierhouse.llm.rows import unwrap_columns, wrap_columns
from tierhouse.llm.runtime import configure_workers, stored, workspace
from tierhouse.llm.suffix_runs import LOCATION_DTYPE, Runs, Splitters, SuffixOrder
from tierhouse.operators.joins import lookup
from tierhouse.session import get_shuffle_partitions

# Limit the size of the collected sample (32 runs per range) and of the broadcast splitters. If a
# corpus needs more buckets, each range is further hash-partitioned by minimizer (leading token).
MAX_RANGES = 8192
_SAMPLES_PER_RANGE = 32
_CHUNK_BYTES = 1 << 24

_SPANS = "array<struct<start: long, end: long>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_spans(
    docs_df: DataFrame, min_bytes: int = 100, bucket_bytes: int = 1 << 24
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that also occurs earlier.

    An occurrence is earlier if it has a smaller integer ``doc_id``, or a smaller start offset in
    the same document. Texts are compared as unmodified UTF-8 bytes; matches may overlap but never
    cross document boundaries. Each task sorts about ``bucket_bytes`` at a time. Returns all input
    rows with the following columns added, overwriting existing columns with the same names:

    - ``n_bytes``, ``n_removed``: the text's size in bytes, and the number of bytes removed
    - ``removed``: the merged, sorted spans removed, as byte offsets ``start`` and exclusive ``end``
    - ``kept_bytes``: the remaining bytes, concatenated
    - ``kept_text``: the remaining text, dropping characters split by a span boundary

    A null text is treated as empty and yields a null ``kept_text``. Null IDs sort last. Different
    texts with the same ID are ordered by hash. Rows with the same ID and text are treated as one
    document and get the same result. Empty input produces empty output.
    """
    spark = docs_df.sparkSession
    configure_workers(spark)
    keyed_df = wrap_columns(
        docs_df,
        doc=coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)),
        version=xxhash64(col("doc_id").isNull(), "text"),
    )
    text = col("row.text").cast("string")
    texts_df = keyed_df.select("doc", "version", text.cast("binary").alias("text"))
    spans_df = stored(
        _find_duplicate_spans(texts_df, SuffixOrder(min_bytes), bucket_bytes),
        "repeated-spans",
    )

    joined_df = lookup(keyed_df, spans_df, ["doc", "version"])
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, f"removed {_SPANS}, bytes binary, text string"
    )
    affected_text = when(col("spans").isNotNull(), text.cast("binary"))
    removed_spans = coalesce("cut.removed", array().cast(_SPANS))
    # Mark the UDF as nondeterministic. Otherwise a downstream filter evaluates it again for each
    # text, in a second Python worker per task.
    return unwrap_columns(
        joined_df.withColumn(
            "cut", remove_spans_udf.asNondeterministic()(affected_text, "spans")
        ),
        n_bytes=coalesce(octet_length(text), lit(0)).cast("long"),
        n_removed=_total_length(removed_spans),
        removed=removed_spans,
        kept_bytes=coalesce("cut.bytes", text.cast("binary"), lit(b"")),
        kept_text=coalesce("cut.text", text),
    )


def _find_duplicate_spans(
    texts: DataFrame, order: SuffixOrder, bucket_bytes: int
) -> DataFrame:
    """Return unsorted, possibly overlapping duplicate ``spans`` for each document that has any."""
    spark = texts.sparkSession
    splitters, buckets_per_range = _plan_buckets(
        texts, order, max(bucket_bytes // order.width, 1)
    )
    broadcast_splitters = spark.sparkContext.broadcast(splitters)
    blocks_df = texts.mapInArrow(
        partial(_partition_runs, order, broadcast_splitters, buckets_per_range),
        "bucket int, places binary, text binary",
    )

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        spans = _find_bucket_duplicates(
            order, broadcast_splitters.value, buckets_per_range, blocks
        )
        arrays.release_memory()
        return spans

    return (
        blocks_df.repartitionById(
            (len(splitters.keys) + 1) * buckets_per_range, "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(sort_bucket, "doc long, version long, start long, end long")
        .groupBy("doc", "version")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


def _plan_buckets(
    texts: DataFrame, order: SuffixOrder, runs_per_bucket: int
) -> tuple[Splitters, int]:
    """Sample the runs to choose the range splitters and the number of hash buckets per range."""
    spark = texts.sparkSession
    num_tasks = min(get_shuffle_partitions(spark), MAX_RANGES)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    expected_runs = 2 * total_bytes // (order.reach + 2)
    downsample_factor = max(
        min(runs_per_bucket, expected_runs // num_tasks) // _SAMPLES_PER_RANGE, 1
    )
    with workspace(spark, "suffix-sample") as materialize:
        schema = "draw long, places binary, text binary"
        sample_df = materialize(
            texts.mapInArrow(partial(_sample_runs, order, downsample_factor), schema),
            "runs",
        )
        num_sampled = sample_df.count()
        sample_table = (
            sample_df.orderBy("draw").limit(MAX_RANGES * _SAMPLES_PER_RANGE).toArrow()
        )
    sample = Runs(
        arrays.unpack_ragged(sample_table["places"], LOCATION_DTYPE)[0],
        arrays.unpack_ragged(sample_table["text"], np.uint8)[0].reshape(
            -1, order.width
        ),
    )

    # A run costs one unit of work, or one unit per suffix if its minimizer is frequent.
    _, minimizer_ids, counts = np.unique(
        order.tokens(sample), return_inverse=True, return_counts=True
    )
    costs = np.where(counts[minimizer_ids] >= _SAMPLES_PER_RANGE // 4, sample.sizes, 1)
    total_cost = (
        int(costs.sum()) * num_sampled * downsample_factor // max(len(sample), 1)
    )
    num_buckets = max(-(-total_cost // runs_per_bucket), num_tasks)
    num_ranges = min(num_buckets, MAX_RANGES)

    sample_points = np.linspace(
        0, costs.sum(), num_ranges * _SAMPLES_PER_RANGE if len(sample) else 0, False
    )
    run_idx = np.searchsorted(np.cumsum(costs), sample_points, "right")
    col_idx = sample.places["first"][run_idx] + np.random.default_rng(0).integers(
        sample.sizes[run_idx]
    )
    keys = order.keys(sample, run_idx, col_idx)
    splitter_idx = np.argsort(keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    splitter_runs = order.narrowed(
        sample[run_idx[splitter_idx]], col_idx[splitter_idx], col_idx[splitter_idx]
    )
    return Splitters(splitter_runs, order.tokens(splitter_runs), keys[splitter_idx]), -(
        -num_buckets // num_ranges
    )


def _iter_run_chunks(
    order: SuffixOrder, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[Runs, np.ndarray]]:
    """Yield the deduplicated runs and duplicate locations for each size-bounded chunk of input."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for runs in order.cut(
            batch["doc"].to_numpy(), batch["version"].to_numpy(), batch["text"]
        ):
            buffer.append(runs)
            buffered_bytes += runs.text.nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield order.collapse(_concat_and_release(buffer))
                buffered_bytes = 0
    if buffer:
        yield order.collapse(_concat_and_release(buffer))
    arrays.release_memory()


def _concat_and_release(buffer: list[Runs]) -> Runs:
    """Concatenate the buffered runs, clear the buffer in place and release its memory."""
    runs = Runs.joined(buffer)
    buffer.clear()
    arrays.release_memory()
    return runs


def _sample_runs(
    order: SuffixOrder, one_in: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for runs, _ in _iter_run_chunks(order, batches):
        hashes = _hash_locations(runs.places)
        is_sampled = hashes % np.uint64(one_in) == 0
        offsets = np.arange(is_sampled.sum() + 1)
        yield pa.record_batch(
            {
                "draw": hashes[is_sampled].view(np.int64),
                "places": arrays.pack_ragged(runs.places[is_sampled], offsets),
                "text": arrays.pack_ragged(
                    runs.text[is_sampled].reshape(-1), offsets * order.width
                ),
            }
        )


def _partition_runs(
    order: SuffixOrder,
    splitters: Broadcast,
    folds: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition runs into compressed blocks by bucket, with ``folds`` hash buckets per range.

    Known duplicates are emitted without their text.
    """
    num_buckets = (len(splitters.value.keys) + 1) * folds
    for runs, duplicates in _iter_run_chunks(order, batches):
        if len(duplicates):
            duplicates_bucket = _hash_locations(duplicates[:1])[0] % np.uint64(
                num_buckets
            )
            yield _serialize_blocks(
                np.full(len(duplicates), duplicates_bucket), duplicates, None
            )
        for routed_runs, range_ids in order.route(runs, splitters.value):
            minimizers = routed_runs.text[:, order.reach : order.window]
            hash_buckets = arrays.mix64(
                np.ascontiguousarray(minimizers).view(np.uint64).sum(1)
            ) % np.uint64(folds)
            yield _serialize_blocks(
                range_ids * folds + hash_buckets.astype(np.int64),
                routed_runs.places,
                routed_runs.text,
            )


def _serialize_blocks(
    bucket_ids: np.ndarray, places: np.ndarray, text: np.ndarray | None
) -> pa.RecordBatch:
    sort_idx = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(arrays.run_starts(bucket_ids[sort_idx]))
    rows_by_bucket = np.split(sort_idx, bucket_starts)[1:]
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": bucket_ids[sort_idx[bucket_starts]].astype(np.int32),
            "places": pa.array(
                [compress(places[rows].tobytes()) for rows in rows_by_bucket], "binary"
            ),
            "text": pa.array(
                [
                    None if text is None else compress(text[rows].tobytes())
                    for rows in rows_by_bucket
                ],
                "binary",
            ),
        }
    )


def _find_bucket_duplicates(
    order: SuffixOrder, splitters: Splitters, folds: int, blocks: pa.Table
) -> pa.Table:
    """Return the byte spans covered by the duplicate windows in one bucket."""
    has_text = blocks["text"].is_valid().to_numpy()
    candidate_blocks = blocks.filter(has_text)
    duplicate_blocks = blocks.filter(~has_text)
    runs = Runs(
        _deserialize_blocks(candidate_blocks["places"], LOCATION_DTYPE),
        _deserialize_blocks(candidate_blocks["text"], np.uint8).reshape(
            -1, order.width
        ),
    )
    range_id = blocks["bucket"][0].as_py() // folds
    runs = Runs.joined([splitters.runs[max(range_id - 1, 0) : range_id], runs])
    duplicates = np.concatenate(
        [
            _deserialize_blocks(duplicate_blocks["places"], LOCATION_DTYPE),
            *order.repeats(runs),
        ]
    )

    starts = duplicates["origin"].astype(np.int64) + duplicates["first"]
    sort_idx = np.lexsort((starts, duplicates["version"], duplicates["doc"]))
    duplicates = duplicates[sort_idx]
    starts = starts[sort_idx]
    last_starts = starts + duplicates["last"] - duplicates["first"]
    is_span_start = arrays.run_starts(duplicates["doc"], duplicates["version"])
    is_span_start[1:] |= starts[1:] != last_starts[:-1] + 1
    bounds = arrays.run_offsets(is_span_start)
    return pa.table(
        {
            "doc": duplicates["doc"][is_span_start],
            "version": duplicates["version"][is_span_start],
            "start": starts[is_span_start],
            "end": last_starts[bounds[1:] - 1] + order.window,
        }
    )


def _deserialize_blocks(blocks: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, blocks.to_pylist())), dtype)


def _hash_locations(places: np.ndarray) -> np.ndarray:
    doc_hashes = arrays.mix64(places["doc"]) ^ places["version"].astype(np.uint64)
    return arrays.mix64(doc_hashes + places["origin"].astype(np.uint64))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _remove_spans(text.as_py(), doc_spans.values) if doc_spans.is_valid else None
        for text, doc_spans in zip(texts, spans)
    ]
    fields = [("removed", _SPAN_TYPE), ("bytes", pa.binary()), ("text", pa.string())]
    return pa.array(results, pa.struct(fields))


def _remove_spans(text: bytes, spans: pa.StructArray) -> tuple[list[tuple], bytes, str]:
    starts, ends = (np.sort(bound.to_numpy()) for bound in spans.flatten())
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.r_[True, has_gap]].tolist(),
        ends[np.r_[has_gap, True]].tolist(),
    )
    kept_segments = [
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    ]
    decoded_text = "".join(segment.decode(errors="ignore") for segment in kept_segments)
    return list(zip(starts, ends)), b"".join(kept_segments), decoded_text


def _total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
