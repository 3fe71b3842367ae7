"""Shingle sets, MinHash signatures, and the per-task inverted index join used by ``minhash``."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tierhouse.llm import arrays
from tierhouse.llm.words import Words, hash_trailing_ngrams

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. The false negative probability is at most ``miss_chance`` for a pair
    exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_collisions < 1
        ):
            raise ValueError(
                "This similarity needs words in a shingle, and more coordinates"
            )

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for two shingle sets to be compared."""
        num_hashes = self.coordinates
        threshold = self.percent / 100
        miss_prob = 0.0
        for hits in range(num_hashes):
            miss_prob += (
                math.comb(num_hashes, hits)
                * threshold**hits
                * (1 - threshold) ** (num_hashes - hits)
            )
            if miss_prob > self.miss_chance:
                return hits
        return num_hashes

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes after lowercasing ASCII letters.

        A text with fewer than ``shingle_words`` words yields a single shingle containing all of
        them. A text with no words yields no shingles.
        """
        shingle_sets = []
        for chunk in arrays.iter_text_slices(texts):
            words = Words.of(texts[chunk], lower=True)
            ngram_hashes = hash_trailing_ngrams(
                words.hashes(), words.offsets, self.shingle_words
            )
            for start, end in zip(
                words.offsets[:-1].tolist(), words.offsets[1:].tolist()
            ):
                first_index = max(min(start + self.shingle_words, end) - 1, start)
                shingles = np.sort(ngram_hashes[first_index:end])
                shingle_sets.append(shingles[arrays.run_starts(shingles)])
        return shingle_sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one token per coordinate, encoding the coordinate and its minimum-hash shingle."""
        chunk_minima = [
            self._firsts(shingles[start : start + _SHINGLES_PER_STEP])
            for start in range(0, len(shingles), _SHINGLES_PER_STEP)
        ]
        minima = chunk_minima[0]
        for next_minima in chunk_minima[1:]:
            minima = self._firsts(np.union1d(minima, next_minima))
        return (minima + self._keys).view(np.int64)

    def _firsts(self, shingles: np.ndarray) -> np.ndarray:
        hashes = self._multipliers * shingles.astype(np.uint32)
        return shingles[hashes.argmin(axis=1)]

    @cached_property
    def _keys(self) -> np.ndarray:
        return arrays.mix64(np.arange(self.coordinates) + (self.seed << 32))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (self._keys.astype(np.uint32) | np.uint32(1))[:, None]


class _BidirectionalIndex:
    """Forward and inverted index over lists of 64-bit values, dictionary-encoded from 0."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        distinct, self.items = np.unique(values, return_inverse=True)
        self.kinds = len(distinct)
        self.sizes = sizes
        self.offsets = arrays.sizes_to_offsets(sizes)

    def of(self, row: int) -> np.ndarray:
        return self.items[self.offsets[row] : self.offsets[row + 1]]

    def overlaps(
        self, row: int, other_rows: np.ndarray, scratch_mask: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size of ``row`` with each of ``other_rows``.

        ``scratch_mask`` must be all false on entry and is reset before returning.
        """
        scratch_mask[self.of(row)] = True
        hits = scratch_mask[
            np.concatenate([self.of(other) for other in other_rows.tolist()])
        ]
        scratch_mask[self.of(row)] = False
        return arrays.row_sums(hits, arrays.sizes_to_offsets(self.sizes[other_rows]))

    def inverted(self, row_mask: np.ndarray) -> list[np.ndarray]:
        """Build each item's posting list from the rows selected by ``row_mask``."""
        rows = arrays.offsets_to_row_indices(self.offsets)
        items, rows = self.items[row_mask[rows]], rows[row_mask[rows]]
        bounds = arrays.sizes_to_offsets(
            np.bincount(items, minlength=self.kinds)
        ).tolist()
        rows = rows[np.argsort(items, kind="stable")]
        return [rows[start:end] for start, end in zip(bounds, bounds[1:])]


def find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return edges ``(a, b)`` connecting the components that have near duplicates in a tile.

    Each probe-side row (``probes``) merges the posting lists of its ``prefix`` over the build-side
    rows (``posted``). The longer lists of its other tokens are skipped; those collisions are counted
    from the candidates' signatures instead. Candidates already in its ``component`` are also
    skipped, so a cluster of near duplicates costs one comparison per member, not one per pair.
    """
    shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
    signatures = np.array(
        [similarity.signature(shingles) for shingles in shingle_sets]
    ).astype(np.uint16)
    shingle_index = _BidirectionalIndex(
        np.concatenate(shingle_sets),
        np.array([len(shingles) for shingles in shingle_sets]),
    )
    tokens = tile["prefix"].combine_chunks()
    prefix_index = _BidirectionalIndex(
        tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy()
    )
    components = tile["component"].to_numpy().copy()
    is_pending = tile["posted"].to_numpy().copy()
    postings = prefix_index.inverted(is_pending)
    scratch_mask = np.zeros(shingle_index.kinds, bool)

    for row in np.flatnonzero(tile["probes"].to_numpy()).tolist():
        is_pending[row] = False
        is_eligible = is_pending & (components != components[row])
        if not is_eligible.any():
            continue
        shares_token = np.zeros(len(shingle_sets), bool)
        shares_token[
            np.concatenate([postings[token] for token in prefix_index.of(row).tolist()])
        ] = True
        candidates = np.flatnonzero(shares_token & is_eligible)
        collisions = (signatures[candidates] == signatures[row]).sum(
            axis=1, dtype=np.int16
        )
        ranked_indices = np.argsort(-collisions)[
            : (collisions >= similarity.min_collisions).sum()
        ]
        candidates = candidates[ranked_indices]
        batch_size = 4
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            intersection_sizes = shingle_index.overlaps(row, batch, scratch_mask)
            union_sizes = (
                shingle_index.sizes[row]
                + shingle_index.sizes[batch]
                - intersection_sizes
            )
            for other in batch[
                100 * intersection_sizes >= similarity.percent * union_sizes
            ].tolist():
                components[components == components[other]] = components[row]
            candidates = candidates[components[candidates] != components[row]]
    return _to_star_edges(tile["component"].to_numpy(), components)


def _to_star_edges(old_ids: np.ndarray, new_ids: np.ndarray) -> pa.Table:
    """Return an edge from each original component to the smallest component id it merged with."""
    order = np.lexsort((old_ids, new_ids))
    old_ids, new_ids = old_ids[order], new_ids[order]
    is_group_start = arrays.run_starts(new_ids)
    min_ids = old_ids[is_group_start][np.cumsum(is_group_start) - 1]
    is_merged = arrays.run_starts(old_ids) & ~is_group_start
    return pa.table({"a": old_ids[is_merged], "b": min_ids[is_merged]})
