"""Unigram tokenizer (Kudo, 2018): finds the most likely segmentation of a text into pieces."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockwright.llm.batches import to_list_array
from stockwright.llm.trie import DoubleArrayTrie, build_trie

# The whitespace marker used in pieces, and the decoded text of the unknown piece.
SPACE_MARKER, UNKNOWN_TEXT = "▁", " ⁇ "
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

_BYTE_FALLBACK = -1
# Longer segments are too rare to benefit from vectorisation.
_MAX_SHORT_SEGMENT = 48


class Piece(NamedTuple):
    """A vocabulary entry. ``kind`` is text, byte (written as ``<0x0A>``), unknown or control."""

    text: str
    log_score: float
    kind: str = "text"


class UnigramTokenizer:
    """Encodes and decodes text, using each piece's index in the vocabulary as its token id.

    Text is not normalised, and out-of-vocabulary characters fall back to one token per byte, so
    encoding round-trips losslessly. This includes the space marker itself and text that looks
    like a control piece.
    """

    def __init__(self, pieces: Sequence[Piece], leading_space: bool = True) -> None:
        self._prefix = b" " * leading_space
        surfaces = [_piece_to_bytes(piece) for piece in pieces]
        kinds = np.array([piece.kind for piece in pieces])
        byte_ids = {surfaces[id_][0]: id_ for id_ in np.flatnonzero(kinds == "byte")}
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._surfaces = pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.large_binary())
        self._is_unknown = np.append(kinds == "unknown", True)

        text_ids = {
            surfaces[id_]: id_ for id_ in np.flatnonzero(kinds == "text").tolist()
        }
        self._trie = build_trie(text_ids)
        scores = np.array([piece.log_score for piece in pieces], np.float64)
        # Append the fallback score last, so that ``_BYTE_FALLBACK`` (-1) indexes it.
        self._scores = np.append(
            scores, scores[kinds == "text"].min(initial=0) - UNKNOWN_PENALTY
        )
        # Text can safely be split between two bytes that are never adjacent in any piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for first, second in {
            pair for surface in text_ids for pair in pairwise(surface)
        }:
            self._may_cut[first, second] = False

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text's best segmentation. Ties favour longer last pieces."""
        encoded = [self._prefix + text.encode() if text else b"" for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.intp) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        # Segments (mostly words) are independent, so deduplicate them and tokenize each once.
        segments = _to_binary_array(data, boundaries).dictionary_encode()
        tokens = self._solve(*_unpack_binary_array(segments.dictionary)).take(
            segments.indices
        )
        offsets = tokens.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, tokens.values)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list. Invalid UTF-8 becomes U+FFFD, and invalid ids decode as unknown."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        valid_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, starts = _unpack_binary_array(self._surfaces.take(valid_ids))
        offsets = starts[
            np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        ]
        # Keep the leading space of an unknown piece: it is not the prefix added by encoding.
        unknown_starts = set(starts[:-1][self._is_unknown[valid_ids]].tolist())
        return [
            data[start:end]
            .tobytes()
            .removeprefix(b"" if start in unknown_starts else self._prefix)
            .decode(errors="replace")
            for start, end in pairwise(offsets.tolist())
        ]

    def _solve(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        lattice = _Lattice(self._trie, self._scores, data)
        starts, ends = offsets[:-1], offsets[1:]
        is_short = ends - starts <= _MAX_SHORT_SEGMENT
        lattice.fill_together(starts[is_short], ends[is_short])
        for start, end in zip(starts[~is_short].tolist(), ends[~is_short].tolist()):
            lattice.fill_alone(start, end)

        # Backtrack from every segment end, storing each token id at the last byte it covers.
        ids = np.full(len(data), -1, np.int32)
        while len(ends):
            pieces = lattice.last_piece[ends]
            previous = lattice.previous[ends]
            ids[ends - 1] = pieces
            indices = previous[pieces == _BYTE_FALLBACK]
            limits = ends[pieces == _BYTE_FALLBACK]
            while len(indices):
                ids[indices] = self._byte_ids[data[indices]]
                indices, limits = (
                    indices[indices + 1 < limits] + 1,
                    limits[indices + 1 < limits],
                )
            starts, ends = starts[previous > starts], previous[previous > starts]
        indices = np.flatnonzero(ids >= 0)
        return to_list_array(ids[indices], np.diff(np.searchsorted(indices, offsets)))


class _Lattice:
    """Viterbi lattice holding the best path to each byte position from its segment's start."""

    def __init__(
        self, trie: DoubleArrayTrie, scores: np.ndarray, data: np.ndarray
    ) -> None:
        self._trie = trie
        self._scores = scores
        self._data = data
        # Length of the UTF-8 character starting at each byte; 0 for continuation bytes.
        self._widths = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10]).take(
            data
        )
        self._best = np.full(len(data) + 1, -np.inf)
        self.last_piece = np.zeros(len(data) + 1, np.int64)
        self.previous = np.zeros(len(data) + 1, np.int64)

    def fill_together(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Run a vectorised forward pass over many segments, traversing the trie in lockstep."""
        base, check, value = self._trie
        for offset in range((ends - starts).max(initial=0)):
            starts, ends = starts[starts + offset < ends], ends[starts + offset < ends]
            at_char_start = np.flatnonzero(self._widths[starts + offset])
            origins = starts[at_char_start] + offset
            limits = ends[at_char_start]
            path_scores = self._best[origins] if offset else np.zeros(len(origins))
            # Byte fallback covers any character. A matching piece, if there is one, scores higher.
            self._extend(
                origins,
                self._widths[origins],
                np.full(len(origins), _BYTE_FALLBACK),
                path_scores,
            )
            nodes, depth = np.zeros(len(origins), np.int64), 0
            while len(nodes):
                children = base[nodes] + self._data.take(origins + depth, mode="clip")
                active = np.flatnonzero(
                    (check[children] == nodes) & (origins + depth < limits)
                )
                nodes = children[active]
                origins = origins[active]
                limits = limits[active]
                path_scores = path_scores[active]
                pieces = value[nodes]
                depth = depth + 1
                matched = np.flatnonzero(pieces >= 0)
                self._extend(
                    origins[matched], depth, pieces[matched], path_scores[matched]
                )

    def fill_alone(self, start: int, end: int) -> None:
        """Run the same forward pass over one long segment, one position at a time."""
        base, check, value = map(memoryview, self._trie)
        data, widths, scores, best = map(
            memoryview, (self._data, self._widths, self._scores, self._best)
        )
        for origin in filter(widths.__getitem__, range(start, end)):
            path_score = best[origin] if origin > start else 0.0
            node = 0
            edges = [(origin + widths[origin], _BYTE_FALLBACK)]
            for position in range(origin, end):
                node, parent = base[node] + data[position], node
                if check[node] != parent:
                    break
                if value[node] >= 0:
                    edges.append((position + 1, value[node]))
            for target, piece in edges:
                if path_score + scores[piece] > best[target]:
                    best[target] = path_score + scores[piece]
                    self.last_piece[target], self.previous[target] = piece, origin

    def _extend(
        self,
        origins: np.ndarray,
        length: np.ndarray | int,
        pieces: np.ndarray,
        path_scores: np.ndarray,
    ) -> None:
        targets = origins + length
        new_scores = path_scores + self._scores[pieces]
        improved = np.flatnonzero(new_scores > self._best[targets])
        targets = targets[improved]
        self._best[targets] = new_scores[improved]
        self.last_piece[targets], self.previous[targets] = (
            pieces[improved],
            origins[improved],
        )


def _piece_to_bytes(piece: Piece) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.kind == "byte":
        return bytes([int(piece.text.strip("<>"), 16)])
    if piece.kind == "text":
        return piece.text.replace(SPACE_MARKER, " ").encode()
    return UNKNOWN_TEXT.encode() if piece.kind == "unknown" else b""


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an unsliced large binary array."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets
