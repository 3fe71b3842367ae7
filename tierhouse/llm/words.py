"""Vectorized tokenization and 64-bit hashing of words and word n-grams.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. A null text has no words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierhouse.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts on whitespace, lowercasing ASCII letters first if ``lower`` is set."""
        data, byte_offsets = arrays.to_ragged_bytes(texts)
        if lower:
            data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << np.uint8(5)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span. A hash depends only on the span's contents."""
    lengths = ends - starts
    windows = arrays.sliding_uint64(data)
    hashes = arrays.mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    offsets = 8 * arrays.concat_ranges(1, tail_counts)
    chunk_sizes = np.minimum(np.repeat(lengths[long_idx], tail_counts) - offsets, 8)
    chunks = (
        windows[np.repeat(starts[long_idx], tail_counts) + offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    chunks = arrays.mix64(chunks ^ arrays.mix64(offsets))
    hashes[long_idx] += arrays.row_sums(
        chunks, arrays.sizes_to_offsets(tail_counts), np.uint64
    )
    return hashes + lengths.astype(np.uint64) * arrays.GOLDEN_RATIO_64


def hash_trailing_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Hash the n-gram of ``size`` words ending at each word, truncated at the start of a text."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngram_hashes = hashes
    for _ in range(size - 1):
        prefix_hashes = np.roll(arrays.mix64(ngram_hashes), 1)
        prefix_hashes[text_starts] = 0
        ngram_hashes = prefix_hashes + hashes
    return ngram_hashes
