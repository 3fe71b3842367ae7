"""Text statistics used by the quality filtering rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tierhouse.llm import arrays
from tierhouse.llm.words import Words, hash_spans, hash_trailing_ngrams

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_bare_words",
    "n_doubled_words",
)

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals counted over the full text. All are 0 for a null text.

    - ``n_words``, ``word_chars``: words, and the total code points in them
    - ``n_symbols``, ``n_capitals``, ``n_punctuation``: ``SYMBOLS``, A-Z and ASCII punctuation
    - ``n_bare_words``: punctuation-only words
    - ``n_doubled_words``: words identical to the previous word
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    # Mark the UDF as nondeterministic. Otherwise a downstream filter evaluates it again for each
    # text, in a second Python worker.
    return arrow_udf(_compute_signals_batch, schema).asNondeterministic()(
        text.cast("string")
    )


def _compute_signals_batch(texts: pa.Array) -> pa.Array:
    chunk_signals = [
        _compute_signals(Words.of(texts[chunk]))
        for chunk in arrays.iter_text_slices(texts)
    ]
    columns = [
        np.concatenate([signals[name] for signals in chunk_signals]) for name in SIGNALS
    ]
    return pa.StructArray.from_arrays(columns, SIGNALS)


def _compute_signals(words: Words) -> dict[str, np.ndarray]:
    data = words.data

    def count_per_text(byte_positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(byte_positions, words.byte_offsets))

    word_lengths = words.ends - words.starts
    continuation_byte_counts = count_per_text(np.flatnonzero(data & 0xC0 == 0x80))
    punct_positions = np.flatnonzero(_is_one_of(data, string.punctuation))
    punct_word_idx = np.searchsorted(words.starts, punct_positions, "right") - 1
    is_punct_only = (
        np.bincount(punct_word_idx, minlength=len(word_lengths)) == word_lengths
    )
    line_starts, is_duplicate_line = _find_lines_and_duplicates(words)
    word_hashes = words.hashes()
    word_positions = arrays.concat_ranges(0, np.diff(words.offsets))
    matches_previous_word = (word_hashes == np.roll(word_hashes, 1)) & (
        word_positions > 0
    )
    in_repeated_ngram = _in_repeated_window(word_hashes, word_positions, words.offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": arrays.row_sums(word_lengths, words.offsets)
        - continuation_byte_counts,
        "n_symbols": count_per_text(
            punct_positions[_is_one_of(data[punct_positions], SYMBOLS)]
        ),
        "n_dup_lines": count_per_text(line_starts[is_duplicate_line]),
        "n_repeat_words": arrays.row_sums(in_repeated_ngram, words.offsets),
        "n_lines": count_per_text(line_starts),
        "n_capitals": count_per_text(np.flatnonzero(data - np.uint8(ord("A")) < 26)),
        "n_punctuation": count_per_text(punct_positions),
        "n_bare_words": arrays.row_sums(is_punct_only, words.offsets),
        "n_doubled_words": arrays.row_sums(matches_previous_word, words.offsets),
    }


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(value) in characters for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _find_lines_and_duplicates(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of non-blank lines and a mask of those seen earlier in their text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.byte_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.byte_offsets[1:], newlines]))
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    text_ids = np.searchsorted(words.byte_offsets, starts, "right")
    line_hashes = hash_spans(words.data, starts, ends) ^ arrays.mix64(text_ids)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False
    return starts, is_duplicate


def _in_repeated_window(
    word_hashes: np.ndarray, word_positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    text_salts = np.repeat(arrays.mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    ngram_hashes = (
        hash_trailing_ngrams(word_hashes, offsets, REPEAT_WINDOW) ^ text_salts
    )
    last_word_idx = np.flatnonzero(word_positions >= REPEAT_WINDOW - 1)
    _, inverse, counts = np.unique(
        ngram_hashes[last_word_idx], return_inverse=True, return_counts=True
    )
    last_word_idx = last_word_idx[counts[inverse] > 1]
    is_covered = np.zeros(len(ngram_hashes), bool)
    for lag in range(REPEAT_WINDOW):
        is_covered[last_word_idx - lag] = True
    return is_covered
