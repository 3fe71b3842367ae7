"""Suffix sort order and compact shuffle representation used by ``suffix_dedup``.

Only the first ``min_bytes`` bytes of a suffix, its *window*, are compared. Its *minimizer*
(``token`` in the API) is the substring of the window, 24 bytes long by default, with the smallest
hash. Suffixes are sorted by minimizer, minimizer offset within the window, window contents,
document and position. Equal windows have equal minimizers, so they are adjacent in this order,
earliest first, just as in a lexicographic suffix array.

Unlike in a lexicographic suffix array, about 40 consecutive suffixes share a minimizer and
therefore a bucket. They are shuffled as a single *run* that stores their bytes once, which reduces
the shuffle size from 100x the input text to under 4x.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tierhouse.llm import arrays
from tierhouse.llm.multikey import multikey_sort

# Each run's text row is aligned so that its minimizer starts at a fixed column. ``origin`` is the
# document offset of column 0, and the run's suffixes start in columns ``first`` through ``last``.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("version", "<i8"),
        ("origin", "<i4"),
        ("first", "<i2"),
        ("last", "<i2"),
    ]
)

_BLOCK_BYTES = 1 << 16
_SUFFIXES_PER_SORT = 100_000
_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class Runs:
    """A batch of suffix runs, each with a ``LOCATION_DTYPE`` record and a row of text bytes.

    Bytes outside a run's windows are zeroed.
    """

    places: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray | slice) -> "Runs":
        return Runs(self.places[index], self.text[index])

    @classmethod
    def joined(cls, batches: Sequence["Runs"]) -> "Runs":
        """Concatenate batches of runs."""
        return cls(
            np.concatenate([batch.places for batch in batches]),
            np.concatenate([batch.text for batch in batches]),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of suffixes in each run."""
        return self.places["last"].astype(np.int64) - self.places["first"] + 1

    def suffixes(
        self, offset: int = 0, stride: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the run and column indices of suffixes starting in every ``stride``-th column."""
        first = self.places["first"].astype(np.int64)
        first += (offset - first) % stride
        sizes = (self.places["last"] - first) // stride + 1
        run_idx = np.repeat(np.arange(len(self)), sizes)
        return run_idx, first[run_idx] + stride * arrays.concat_ranges(0, sizes)


class SuffixOrder:
    """Builds, sorts, partitions and compares suffix runs for a given window length."""

    def __init__(self, min_bytes: int):
        if not 8 <= min_bytes <= 2048:
            raise ValueError("min_bytes must be between 8 and 2048")
        self.window = min_bytes
        self.token = 8 * min(max(min_bytes // 32, 1), 3)
        self.reach = self.window - self.token
        self.width = _align_to_word_size(self.reach + _align_to_word_size(self.window))

    def cut(
        self, doc_ids: np.ndarray, versions: np.ndarray, texts: pa.Array
    ) -> Iterator[Runs]:
        """Split texts into runs covering every suffix with a full window, one block at a time."""
        data, offsets = arrays.to_ragged_bytes(texts)
        for block_start in range(0, len(data) - self.window + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + self.window - 1]
            minimizer_offsets = self._leading_tokens(block)
            is_run_start = arrays.run_starts(minimizer_offsets)
            doc_starts = offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + len(minimizer_offsets)]
                    )
                )
            ]
            is_run_start[doc_starts - block_start] = True
            bounds = arrays.run_offsets(is_run_start)

            doc_idx = np.searchsorted(offsets, block_start + bounds[:-1], "right") - 1
            last = np.minimum(
                bounds[1:] - 1, offsets[doc_idx + 1] - block_start - self.window
            )
            has_full_window = bounds[:-1] <= last
            doc_idx = doc_idx[has_full_window]
            first = bounds[:-1][has_full_window]
            last = last[has_full_window]
            origin = minimizer_offsets[first] - self.reach

            locations = np.empty(len(doc_idx), LOCATION_DTYPE)
            locations["doc"], locations["version"] = doc_ids[doc_idx], versions[doc_idx]
            locations["origin"] = block_start + origin - offsets[doc_idx]
            padded = np.pad(block, (self.reach, self.width))
            text = sliding_window_view(padded, self.width)[minimizer_offsets[first]]
            yield self.narrowed(Runs(locations, text), first - origin, last - origin)

    def narrowed(self, runs: Runs, first: np.ndarray, last: np.ndarray) -> Runs:
        """Return the runs trimmed to suffixes starting in columns ``first`` through ``last``."""
        locations = runs.places.copy()
        locations["first"], locations["last"] = first, last
        # Row ``width - column`` of this view is a mask of the bytes from that column onward.
        suffix_masks = sliding_window_view(
            np.repeat(np.uint8([0, 0xFF]), self.width), self.width
        )
        mask = (
            suffix_masks[self.width - first]
            & ~suffix_masks[self.width - last - self.window]
        )
        return Runs(locations, runs.text & mask)

    def tokens(self, runs: Runs) -> np.ndarray:
        """Return each run's minimizer as a byte string."""
        return _to_byte_strings(self._token_words(runs))

    def keys(self, runs: Runs, run_idx: np.ndarray, col_idx: np.ndarray) -> np.ndarray:
        """Return byte-string sort keys for the given suffixes."""
        minimizers = self._token_words(runs)[run_idx]
        return _to_byte_strings(
            np.column_stack([minimizers, self._suffix_words(runs, run_idx, col_idx)])
        )

    def route(
        self, runs: Runs, splitters: "Splitters"
    ) -> Iterator[tuple[Runs, np.ndarray]]:
        """Yield runs with their range partition IDs. Splitters are inclusive upper bounds.

        A run can span multiple ranges only if it shares a minimizer with a splitter. Such runs are
        split at the range boundaries.
        """
        minimizers = self.tokens(runs)
        lower_bounds = np.searchsorted(splitters.tokens, minimizers)
        is_interior = lower_bounds == np.searchsorted(
            splitters.tokens, minimizers, "right"
        )
        yield runs[is_interior], lower_bounds[is_interior]

        boundary_runs = runs[~is_interior]
        batch_size = _SUFFIXES_PER_SORT // self.window
        for start in range(0, len(boundary_runs), batch_size):
            batch = boundary_runs[start : start + batch_size]
            run_idx, col_idx = batch.suffixes()
            range_ids = np.searchsorted(
                splitters.keys, self.keys(batch, run_idx, col_idx)
            )
            bounds = arrays.run_offsets(arrays.run_starts(run_idx, range_ids))
            first_idx, last_idx = bounds[:-1], bounds[1:] - 1
            yield self.narrowed(
                batch[run_idx[first_idx]], col_idx[first_idx], col_idx[last_idx]
            ), range_ids[first_idx]

    def collapse(self, runs: Runs) -> tuple[Runs, np.ndarray]:
        """Deduplicate runs, keeping the earliest of each. Also return the duplicates' locations."""
        hashes = runs.text.view(np.uint64) @ arrays.mix64(np.arange(self.width // 8))
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_unique = counts[inverse] == 1
        earliest_runs, _, duplicates = self._sort_runs(runs[~is_unique])
        return Runs.joined([runs[is_unique], earliest_runs]), duplicates

    def repeats(self, runs: Runs) -> Iterator[np.ndarray]:
        """Yield the locations of all suffixes whose window duplicates an earlier one in ``runs``.

        Whole runs are sorted first. Individual suffixes only need sorting when distinct runs share
        a minimizer.
        """
        runs, is_group_start, duplicates = self._sort_runs(runs)
        yield duplicates
        group_ids = np.cumsum(is_group_start)
        shares_minimizer = np.bincount(group_ids)[group_ids] > 1
        runs = runs[shares_minimizer]
        group_ids = group_ids[shares_minimizer].astype(np.uint64)

        stride = min(-(-int(runs.sizes.sum()) // _SUFFIXES_PER_SORT), self.reach + 1)
        is_duplicate = np.zeros((len(runs), self.reach + 3), bool)
        for offset in range(stride):
            run_idx, col_idx = runs.suffixes(offset, stride)
            keys = np.column_stack(
                [group_ids[run_idx], self._suffix_words(runs, run_idx, col_idx)]
            )
            sort_idx, lcp = multikey_sort(keys)
            duplicate_idx = sort_idx[_duplicate_mask(lcp, keys.shape[1])]
            is_duplicate[run_idx[duplicate_idx], col_idx[duplicate_idx] + 1] = True
        run_idx, edges = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
        locations = runs.places[run_idx[::2]]
        locations["first"], locations["last"] = edges[::2], edges[1::2] - 1
        yield locations

    def _sort_runs(self, runs: Runs) -> tuple[Runs, np.ndarray, np.ndarray]:
        """Return sorted distinct runs, a mask of minimizer group starts, and duplicate locations."""
        locations = runs.places
        extent = locations["first"].astype(np.uint64) << np.uint64(16) | locations[
            "last"
        ].astype("u8")
        content_keys = [self._token_words(runs), extent, runs.text.view(np.uint64)]
        keys = np.column_stack(
            [*content_keys, *_location_sort_keys(locations, locations["first"])]
        )
        sort_idx, lcp = multikey_sort(keys)
        is_distinct = lcp < keys.shape[1] - 3
        duplicate_idx = sort_idx[_duplicate_mask(lcp, keys.shape[1])]
        return (
            runs[sort_idx[is_distinct]],
            lcp[is_distinct] < self.token // 8,
            locations[duplicate_idx],
        )

    def _token_words(self, runs: Runs) -> np.ndarray:
        return _to_uint64_words(runs.text[:, self.reach : self.window])

    def _suffix_words(
        self, runs: Runs, run_idx: np.ndarray, col_idx: np.ndarray
    ) -> np.ndarray:
        """Return sort keys for suffixes that share a minimizer: start column, window and location."""
        windows = sliding_window_view(
            runs.text, _align_to_word_size(self.window), axis=1
        )[run_idx, col_idx]
        windows[:, self.window :] = 0
        location_keys = _location_sort_keys(runs.places[run_idx], col_idx)
        return np.column_stack(
            [col_idx.astype(np.uint64), _to_uint64_words(windows), *location_keys]
        )

    def _leading_tokens(self, block: np.ndarray) -> np.ndarray:
        """Return the block offset of each window's minimizer, choosing the leftmost on ties."""
        word_hashes = arrays.sliding_uint64(block) * arrays.GOLDEN_RATIO_64
        num_candidates = len(block) - self.token + 1
        hashes = np.zeros(num_candidates, np.uint64)
        for offset in range(0, self.token, 8):
            hashes = (hashes >> np.uint64(7)) + word_hashes[
                offset : offset + num_candidates
            ]
        hashes = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            num_candidates, dtype=np.uint64
        )
        num_covered = 1
        while num_covered <= self.reach:
            step = min(num_covered, self.reach + 1 - num_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered += step
        return (hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


@dataclass(frozen=True)
class Splitters:
    """Sorted, inclusive upper bounds of every range but the last, stored as single-suffix runs."""

    runs: Runs
    tokens: np.ndarray
    keys: np.ndarray


def _duplicate_mask(lcp: np.ndarray, key_width: int) -> np.ndarray:
    """Flag sorted rows whose content matches an earlier row at a different location.

    ``lcp`` is the length of each row's longest common prefix with the previous row. The last three
    key columns hold the location.
    """
    row_idx = np.arange(len(lcp))
    content_group_start = np.maximum.accumulate(
        np.where(lcp < key_width - 3, row_idx, 0)
    )
    location_group_start = np.maximum.accumulate(np.where(lcp < key_width, row_idx, 0))
    return location_group_start > content_group_start


def _location_sort_keys(locations: np.ndarray, col_idx: np.ndarray) -> list[np.ndarray]:
    signed_keys = (
        locations["doc"],
        locations["version"],
        locations["origin"].astype(np.int64) + col_idx,
    )
    return [key.astype(np.uint64) ^ _SIGN_BIT for key in signed_keys]


def _to_uint64_words(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(">u8").astype(np.uint64)


def _to_byte_strings(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words, ">u8").view(f"S{8 * words.shape[1]}").reshape(-1)


def _align_to_word_size(size: int) -> int:
    return -(-size // 8) * 8
