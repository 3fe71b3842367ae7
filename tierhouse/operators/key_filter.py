"""Bloom-filter rows, without shuffling them, against a table that is too large to broadcast."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

# The filter is a table of 64-bit words. Once it hits this cap, the false positive rate rises.
MAX_WORDS = 1 << 20
_KEYS_PER_WORD, _USELESS_KEYS_PER_WORD = 8, 64
# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = {
    "string",
    "binary",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
    "timestamp",
}


def split_by_bloom_filter(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    among: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the keys in ``other_df``.

    Uses a bounded-size Bloom filter, so the first DataFrame contains every match plus some false
    positives. If a filter cannot help, all rows are possible matches. ``other_df`` is evaluated
    more than once. Rows where ``among`` is false always go to the second DataFrame.
    """
    among = lit(True) if among is None else among
    dtypes = rows.select(*keys).dtypes
    if dtypes != other_df.select(*keys).dtypes or not _HASHED_TYPES.issuperset(
        dict(dtypes).values()
    ):
        return rows.where(among), rows.where(~among)
    key_count = other_df.count()
    if key_count > MAX_WORDS * _USELESS_KEYS_PER_WORD:
        return rows.where(among), rows.where(~among)

    num_words = min(max(math.ceil(key_count / _KEYS_PER_WORD), 1), MAX_WORDS)
    key_hash = xxhash64(*keys).alias("_key_hash")
    word_index = expr(f"pmod(_key_hash >> 12, {num_words}) AS _word")
    mask = "(shiftleft(1L, int(_key_hash & 63)) | shiftleft(1L, int((_key_hash >> 6) & 63)))"
    bloom_df = (
        other_df.select(key_hash)
        .groupBy(word_index)
        .agg(expr(f"bit_or({mask}) AS _bits"))
    )
    joined_df = (
        rows.select("*", key_hash)
        .select("*", word_index)
        .join(broadcast(bloom_df), "_word", "left")
    )
    might_match = expr(f"(zeroifnull(_bits) & {mask}) = {mask}")
    temp_cols = ("_key_hash", "_word", "_bits")
    candidates_df = joined_df.where(among & might_match)
    unmatched_df = joined_df.where(~among | among & ~might_match)
    return candidates_df.drop(*temp_cols), unmatched_df.drop(*temp_cols)
