"""SentencePiece model parsing and tokenization with a streaming Viterbi search."""

import math
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tierhouse.llm import arrays

# Constants from the model file format: model types, piece types and the whitespace marker.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_SPACE_MARK = "▁"
# An unknown character's score penalty relative to the rarest piece, and its decoded text.
_UNKNOWN_PENALTY, _UNKNOWN_TEXT = 10.0, " ⁇ "

_REMEMBERED, _REMEMBERED_BYTES = 700_000, 48
_CACHE_SCHEMA = pa.schema({"stretch": pa.binary(), "ids": pa.binary()})


@dataclass(slots=True)
class _Boundary:
    """A Viterbi node: the last piece on the best path to a position, with a backpointer."""

    position: int
    piece: str
    score: float
    previous: "_Boundary | None"


class PieceModel:
    """Tokenizer for unigram and BPE models, using the token ids defined by the model.

    For a unigram model, the best path maximizes the sum of piece scores. BPE scores only rank
    merges, so summing them would produce tokenizations never seen in training. For BPE, a piece
    may instead follow another only if running the merges on their concatenated text yields exactly
    those two pieces. Only one path to each position meets this constraint: the BPE encoding.

    U+2581 represents a space in pieces, so a literal U+2581 in the input is encoded as bytes. A
    model with byte fallback and no normalization therefore round-trips any text.
    """

    def __init__(self, model_bytes: bytes):
        fields = list(_iter_protobuf_fields(model_bytes))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        piece_types = [entry.get(3, _NORMAL) for entry in entries]
        if trainer_spec.get(3, _UNIGRAM) > _BPE or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are supported"
            )
        self._is_bpe = trainer_spec.get(3) == _BPE
        self._unknown = piece_types.index(_UNKNOWN)
        self._prefix = " " if normalizer_spec.get(3, True) else ""
        needs_normalization = normalizer_spec.get(2) or normalizer_spec.get(4, True)
        self._normalizer = needs_normalization and sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        )

        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = [
            _UNKNOWN_TEXT.encode() if piece_type == _UNKNOWN else b""
            for piece_type in piece_types
        ]
        for piece_id, (entry, piece_type) in enumerate(zip(entries, piece_types)):
            piece = entry[1].decode().replace(_SPACE_MARK, " ")
            if piece_type == _NORMAL:
                self._ids[piece], surfaces[piece_id] = (piece_id,), piece.encode()
                (self._scores[piece],) = struct.unpack("<f", entry.get(2, bytes(4)))
            elif piece_type == _BYTE:
                byte_value = int(piece[3:5], 16)
                self._byte_ids[byte_value], surfaces[piece_id] = piece_id, bytes(
                    [byte_value]
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())

        self.max_piece_length = max(map(len, self._ids))
        self._trie = _trie(
            dict.fromkeys(self._scores, 0.0) if self._is_bpe else self._scores
        )
        self._unknown_score = (
            0.0 if self._is_bpe else min(self._scores.values()) - _UNKNOWN_PENALTY
        )
        self._unspanned = _splittable_byte_pairs(self._ids)
        self._recent = pa.record_batch([[], []], schema=_CACHE_SCHEMA)
        self._known_pairs = defaultdict(dict)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a ragged array of token ids.

        All paths converge between two characters that no piece spans, such as the end of a word
        and the next space. Texts are split at these points and ``stream`` encodes each segment
        independently, so the ids of repeated segments can be reused.
        """
        normalized = pa.array(map(self._normalized, texts), pa.large_string())
        data, offsets = arrays.to_ragged_bytes(normalized)
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = self._unspanned.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        segments = arrays.pack_ragged(data, splits).dictionary_encode()
        encoded_segments = self._encode_distinct(segments.dictionary).take(
            segments.indices
        )
        ids, id_offsets = arrays.unpack_ragged(encoded_segments, np.int32)
        return ids, id_offsets[np.searchsorted(splits, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to text. Control ids are dropped and invalid UTF-8 becomes U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = arrays.to_ragged_bytes(self._surfaces.take(ids))
        return [
            data[start:end]
            .tobytes()
            .decode(errors="replace")
            .removeprefix(self._prefix)
            for start, end in pairwise(byte_offsets[offsets].tolist())
        ]

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield token ids incrementally from a stream of normalized characters.

        The window holds the boundaries with a partial piece match, so its size is bounded by the
        longest piece. Once all their backpointers pass through a common boundary, the path up to
        it is final: its ids are emitted and its nodes released.
        """
        may_follow = self._is_bpe and self._may_follow
        commit_interval = self.max_piece_length
        window, latest = [], _Boundary(0, "", 0.0, None)
        for position, character in enumerate(characters, 1):
            next_window = []
            best_score = -math.inf
            best_piece = None
            best_previous = None
            for boundary, children in window:
                if character in children:
                    piece, score, children = children[character]
                    if children:
                        next_window.append((boundary, children))
                    score += boundary.score
                    if score > best_score and (
                        not may_follow or may_follow(boundary.piece, piece)
                    ):
                        best_score = score
                        best_piece = piece
                        best_previous = boundary

            _, score, children = self._trie.get(character, (None, -math.inf, None))
            if children:
                next_window.append((latest, children))
            score = latest.score + (
                self._unknown_score if score == -math.inf else score
            )
            if score > best_score:
                best_score = score
                best_piece = character
                best_previous = latest
            window, latest = next_window, _Boundary(
                position, best_piece, best_score, best_previous
            )
            if position % commit_interval == 0:
                yield from self._commit(
                    _latest_common_boundary([latest, *(node for node, _ in window)])
                )
        yield from self._commit(latest)

    def _commit(self, boundary: _Boundary) -> list[int]:
        """Return the pending ids up to ``boundary`` and make it the new start of the path."""
        reversed_ids, node = [], boundary
        while node.previous is not None:
            reversed_ids += self._ids.get(node.piece) or reversed(
                self._spelled_out(node.piece)
            )
            node = node.previous
        boundary.previous = None
        return reversed_ids[::-1]

    def _spelled_out(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._unknown]
        return [self._byte_ids[byte] for byte in character.encode()]

    def _normalized(self, text: str) -> str:
        if self._normalizer:
            return self._normalizer.normalize(text).replace(_SPACE_MARK, " ")
        return text and self._prefix + text

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        """Return the packed ids of each distinct segment, using an LRU cache for short ones."""
        match_indices = pc.index_in(self._recent["stretch"], segments)
        cache_hits = self._recent.filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        ids = [
            np.fromiter(self.stream(segment.decode()), np.int32).tobytes()
            for segment in segments.take(miss_indices).to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.record_batch(
            [segments.take(miss_indices), ids], schema=_CACHE_SCHEMA
        )
        cacheable = new_entries.filter(
            pc.binary_length(new_entries["stretch"]).to_numpy() <= _REMEMBERED_BYTES
        )
        older_entries = self._recent.filter(match_indices.is_null())
        self._recent = pa.concat_batches([cache_hits, cacheable, older_entries])[
            :_REMEMBERED
        ]
        if sum(map(len, self._known_pairs.values())) > _REMEMBERED:
            self._known_pairs.clear()
        encoded = pa.concat_arrays([cache_hits["ids"], new_entries["ids"]])
        return encoded.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _may_follow(self, left: str, right: str) -> bool:
        pair_cache = self._known_pairs[right]
        if left not in pair_cache:
            pair_cache[left] = self._merges_into(left, right)
        return pair_cache[left]

    def _merges_into(self, left: str, right: str) -> bool:
        """Check that BPE encodes ``left + right`` as exactly these pieces. ``left`` may be empty."""
        symbols, scores = list(left + right), self._scores
        while merges := [
            (-scores[first + second], index)
            for index, (first, second) in enumerate(pairwise(symbols))
            if first + second in scores
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _trie(scores: dict[str, float]) -> dict:
    """Build a trie of ``character -> (prefix, score, children)``. Non-piece prefixes score -inf."""
    root = {}
    for piece in scores:
        children = root
        for length, character in enumerate(piece, 1):
            if character not in children:
                children[character] = (
                    piece[:length],
                    scores.get(piece[:length], -math.inf),
                    {},
                )
            children = children[character][2]
    return root


def _splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by byte pair as a 16-bit integer.

    A pair is splittable if its second byte starts a character and no piece contains the pair.
    """
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        splittable[pair] = False
    return splittable.reshape(-1)


def _latest_common_boundary(boundaries: Iterable[_Boundary]) -> _Boundary:
    """Follow backpointers to find the lowest common ancestor of the given boundaries."""
    heads = {boundary.position: boundary for boundary in boundaries}
    while len(heads) > 1:
        parent = heads.pop(max(heads)).previous
        heads[parent.position] = parent
    return heads.popitem()[1]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an int for varints, otherwise raw bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
