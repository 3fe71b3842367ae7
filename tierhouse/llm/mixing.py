"""Weighted mixing of data sources into shuffled, equal-sized shards.

1. The word budget is allocated by weight, subject to a cap on epochs per source.
2. Each source's documents are shuffled, and that order is repeated until the source's target is
   met. The resulting stream is split into blocks; the block count is the source's quota.
3. A binary tree over the shards splits the quotas, with one multivariate hypergeometric draw per
   node. This matches the distribution of a uniform shuffle of all blocks, and lets each shard
   compute its own quota from its root-to-leaf path.
4. Each shard takes a disjoint range of each source's permuted blocks and shuffles their documents.

Planning uses only narrow metadata rows. Text is not shuffled until ``mix_sources`` joins it back.
When there are too many sources to collect to the driver, they stay on the executors, and adjacent
sources pool their blocks for steps 3 and 4.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tierhouse.llm import arrays, hypergeometric
from tierhouse.llm.rows import (
    hot_key_salt,
    row_fingerprint,
    unwrap_columns,
    wrap_columns,
)
from tierhouse.llm.runtime import configure_workers, stored, workspace
from tierhouse.llm.source_shares import CyclicWeights, Weights, with_targets
from tierhouse.llm.words import WORD_PATTERN
from tierhouse.operators.joins import lookup
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.frames import create_local_dataframe

# Maximum number of sources collected to the driver, and of pool quotas held by a task.
_FETCHED_SOURCES = 100_000
_ROWS_PER_BAND = 100_000


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights, word budget and shard layout for a mixture.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a
    callable that builds one from the sources, sorted by code point with null last. The mixture has
    ``budget`` times the corpus word count, unless that would use a source more than ``max_epochs``
    times.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    blocks_per_shard: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and all counts must be positive"
            )


def repeating_weights(*weights: float) -> Weights:
    """Assign the given weights to sources in round-robin order."""
    return CyclicWeights(weights)


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[float]:
    """Return each source's target word count, redistributing any shortfall by weight."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [0.0] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        target = min(
            remaining_words * weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - weights[source]
        targets[source] = float(target)
    return targets


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Plan how many times, and where, each row of ``docs`` appears in the mixture.

    Returns one row per occurrence, with zero-based ``epoch``, ``shard`` and ``slot``. Unsampled
    rows appear once with nulls in those columns. The other columns are ``row_id`` (unique), ``key``
    (row fingerprint), ``doc_id``, ``source``, ``size`` (word count), and the source's
    ``source_size`` and ``target``.

    Documents are never split, so a source misses its target by at most half its longest document.
    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Ids may be null or duplicated, and each duplicate row counts as a separate document. Empty input
    produces empty output. Sampling depends only on the seed and row content, so it is deterministic.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    word_count = regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row_id"),
        row_fingerprint(docs).alias("key"),
        "doc_id",
        col("source").cast("string").alias("source"),
        coalesce(word_count, lit(0)).cast("long").alias("size"),
    )
    doc_sizes = stored(doc_sizes, "mixture-sizes")
    sources, quotas = _source_table(doc_sizes, config)
    # Null-safe join key: the prefix reserves "" for the null source, which the join would drop.
    join_key = coalesce(concat(lit(":"), "source"), lit(""))
    keyed_docs = doc_sizes.withColumns(
        {"name": join_key, "salt": hot_key_salt(doc_sizes, "key")}
    )
    rows = lookup(
        keyed_docs,
        sources.withColumn("name", join_key).drop("source"),
        ["name"],
        "inner",
    )

    # A document's midpoint determines whether it is sampled and which block it belongs to.
    midpoint = col("offset") + col("size") / 2
    num_copies = ceil(try_divide(col("target") - midpoint, "source_size"))
    epochs = when(
        (col("size") > 0) & (num_copies > 0),
        sequence(lit(0), num_copies.cast("int") - 1),
    )
    block = floor((col("epoch") * col("source_size") + midpoint) / config.block_words)
    block += col("first_block")
    doc_offsets = stored(_with_offsets(rows, config.seed), "mixture-order")
    sampled = doc_offsets.withColumn("epoch", explode(epochs)).withColumn(
        "block", block
    )

    num_shards = max(-(-int(quotas.sum()) // config.blocks_per_shard), 1)
    shard_ids = spark.range(
        num_shards, numPartitions=min(num_shards, get_shuffle_partitions(spark))
    )
    assign_blocks = partial(_assign_blocks_to_shards, quotas, num_shards, config.seed)
    blocks = shard_ids.mapInArrow(assign_blocks, "pool int, block long, shard int")
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), "number", "offset", "epoch"),
        "number",
        "offset",
        "epoch",
    )
    # Force a sort-merge join: Spark estimates the size of blocks from the small shard_ids input
    # and would otherwise broadcast it.
    assignments = sampled.join(blocks.hint("merge"), ["pool", "block"]).withColumn(
        "slot", row_number().over(shard_window).cast("long") - 1
    )
    metadata_cols = [
        "row_id",
        "key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
    ]
    unsampled = doc_offsets.where(epochs.isNull()).select(*metadata_cols)
    return assignments.select(*metadata_cols, "epoch", "shard", "slot").unionByName(
        unsampled, True
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the rows of ``docs`` as assigned by ``plan_mixture``, sorted within each shard.

    Adds ``epoch``, ``shard`` and ``slot``, replacing existing columns with these names. The join
    for a heavily repeated row is spread across multiple tasks to handle skew.
    """
    assignments = plan_mixture(docs, config).where("shard IS NOT NULL")
    assignments = stored(
        assignments.select("key", "epoch", "shard", "slot"), "mixture-places"
    )
    distinct_docs = wrap_columns(docs, key=row_fingerprint(docs)).dropDuplicates(
        ["key"]
    )
    mixed_docs = lookup(assignments, distinct_docs, ["key"], "inner")
    sorted_docs = mixed_docs.repartition("shard").sortWithinPartitions("shard", "slot")
    return unwrap_columns(
        sorted_docs, epoch=col("epoch"), shard=col("shard"), slot=col("slot")
    )


def compute_shard_quota(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the split tree and return per-pool block counts for earlier shards and ``shard``."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        mid = (low + high) // 2
        left_size = total_blocks * mid // shards - total_blocks * low // shards
        left_quotas = hypergeometric.draw(
            np.random.default_rng([seed, low, high]), quotas, left_size
        )
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def _source_table(
    doc_sizes: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return a table with one row per source, and the block quota of each pool.

    Each source gets its own pool if there are few enough to collect to the driver.
    """
    spark = doc_sizes.sparkSession
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    source_rows = source_totals.limit(_FETCHED_SOURCES + 1).collect()
    if len(source_rows) > _FETCHED_SOURCES:
        return _build_pooled_source_table(
            source_totals, config, _choose_band_size(spark, doc_sizes.count())
        )
    source_rows.sort(key=lambda row: (row[0] is None, row[0]))
    names, sizes, row_counts = ([row[i] for row in source_rows] for i in range(3))
    weights = config.weights(names) if callable(config.weights) else config.weights
    targets = allocate_budget(
        sizes,
        [weights.get(name, 0) for name in names],
        config.budget,
        config.max_epochs,
    )
    rows_per_band = _choose_band_size(spark, sum(row_counts))
    band_counts = [-(-count // rows_per_band) for count in row_counts]
    schema = "number int, source string, source_size long, target double, bands long"
    table = create_local_dataframe(
        spark, zip(range(len(names)), names, sizes, targets, band_counts), schema
    )
    table = table.withColumns({"pool": col("number"), "first_block": lit(0)})
    return table, np.ceil(np.array(targets) / config.block_words).astype(np.int64)


def _build_pooled_source_table(
    source_totals: DataFrame, config: MixtureConfig, rows_per_band: int
) -> tuple[DataFrame, np.ndarray]:
    """Build the source table and pool quotas on the executors, for any number of sources.

    Sources in the same pool occupy consecutive block ranges.
    """
    with workspace(source_totals.sparkSession, "mixture-shares") as materialize:
        sources = with_targets(
            source_totals, config.weights, config.budget, config.max_epochs, materialize
        )
        sources_per_pool = -(-sources.count() // _FETCHED_SOURCES)
        quota = ceil(col("target") / config.block_words)
        block_offset = (
            F.sum(quota).over(Window.partitionBy("pool").orderBy("number")) - quota
        )
        table = (
            sources.withColumn(
                "pool", floor(col("number") / sources_per_pool).cast("int")
            )
            .withColumns(
                {
                    "bands": ceil(col("rows") / rows_per_band),
                    "first_block": block_offset,
                }
            )
            .drop("rows", "weight")
        )
        table = stored(table, "mixture-sources")
    pool_quotas = table.groupBy("pool").agg(F.sum(quota).alias("quota")).toArrow()
    return table, pool_quotas.sort_by("pool")["quota"].to_numpy()


def _choose_band_size(spark: SparkSession, rows: int) -> int:
    return min(_ROWS_PER_BAND, rows // (8 * get_shuffle_partitions(spark)) + 1)


def _with_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the cumulative word count before each row in a random order of its source.

    The order is partitioned into bounded-size bands so that no single task sums an entire source.
    """
    random_value = shiftrightunsigned(xxhash64(lit(seed), "key", "salt"), 11) / float(
        1 << 53
    )
    banded = rows.withColumn("draw", random_value).withColumn(
        "band", expr("floor(draw * bands)")
    )

    def sum_preceding_words(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - col("size")

    band_sizes = banded.groupBy("number", "band").agg(F.sum("size").alias("size"))
    band_offset = sum_preceding_words(Window.partitionBy("number").orderBy("band"))
    band_window = Window.partitionBy("number", "band").orderBy("draw", "key", "row_id")
    return (
        banded.join(
            band_sizes.select("number", "band", band_offset.alias("start")),
            ["number", "band"],
        )
        .withColumn("offset", col("start") + sum_preceding_words(band_window))
        .drop("name", "salt", "bands", "draw", "band", "start")
    )


def _assign_blocks_to_shards(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(seed)
    permutations = [_random_affine_permutation(rng, int(quota)) for quota in quotas]
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, shard_quotas = compute_shard_quota(quotas, shards, shard, seed)
            pools = np.repeat(np.arange(len(quotas), dtype=np.int32), shard_quotas)
            indices = arrays.concat_ranges(offsets, shard_quotas).tolist()
            blocks = [permutations[pool](index) for pool, index in zip(pools, indices)]
            yield pa.record_batch(
                {
                    "pool": pools,
                    "block": pa.array(blocks, pa.int64()),
                    "shard": np.full(len(blocks), shard, np.int32),
                }
            )


def _random_affine_permutation(
    rng: np.random.Generator, size: int
) -> Callable[[int], int]:
    """Return a random affine permutation of ``range(size)``, which needs no lookup table."""
    multiplier, shift = (int(value) for value in rng.integers(max(size, 1), size=2))
    while math.gcd(multiplier, size) != 1:
        multiplier += 1
    return lambda index: (multiplier * index + shift) % size
