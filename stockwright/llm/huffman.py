"""Canonical, length-limited Huffman codes for token ids.

A canonical code is fully determined by its code lengths, so it can be stored in one byte per id.
Limiting the lengths allows any id to be decoded with a single table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The decoding table uses 4 * 2**bits bytes, and each entry can hold an id of this many bits.
MAX_CODE_BITS = 24


@dataclass(frozen=True)
class HuffmanCode:
    """Huffman code where id ``i`` uses ``lengths[i]`` bits. Length 0 means the id has no code."""

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> HuffmanCode:
        """Build the optimal code for the given id frequencies, with lengths up to ``max_bits``.

        Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the ids with pairs
        from the previous level by weight. An id's code length is the number of levels selecting it.
        """
        ids = np.flatnonzero(counts)
        if not 0 < max_bits <= MAX_CODE_BITS or len(ids) > 1 << max_bits:
            raise ValueError(
                f"cannot code {len(ids)} distinct ids in at most {max_bits} bits"
            )
        ids = ids[np.argsort(counts[ids], kind="stable")]
        levels, packages = [], counts[:0]
        for _ in range(max_bits):
            weights = np.concatenate([counts[ids], packages])
            order = np.argsort(weights, kind="stable")
            levels.append(order < len(ids))
            packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(ids) - 2, len(ids))
        for is_leaf in reversed(levels):
            num_leaves = np.count_nonzero(is_leaf[:num_selected])
            lengths[ids[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded ids (MSB first) and the bit offset of every ``interval``-th id."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code, as it was not among those counted")
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        ends = np.cumsum(lengths, dtype=np.int64)
        offsets = ends - lengths
        # Shift each code into a 64-bit window aligned to the 32-bit word in which it starts.
        shifted_codes = self._codes.take(ids) >> (offsets & 31).view(np.uint64)
        windows = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(offsets >> 5, prepend=-1))
        )
        words = np.zeros(len(windows) + 1, np.uint32)
        words[:-1] = windows >> 32
        words[1:] |= windows.astype(np.uint32)
        return words.astype(">u4").tobytes()[: (ends[-1] + 7) // 8], offsets[::interval]

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, interval: int
    ) -> np.ndarray:
        """Decode ``interval`` ids from each checkpoint. Ids past the payload's end are undefined.

        Decoding is vectorised across checkpoints, so the loop runs only ``interval`` times.
        """
        padding = bytes(-len(payload) % 4 + 4 * interval + 4)
        words = np.frombuffer(bytes(payload) + padding, ">u4").astype(np.uint64)
        windows = words[:-1] << 32 | words[1:]
        offsets = checkpoints.astype(np.int64)
        entries = np.empty((interval, len(offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(offsets >> 5) << (offsets & 31).view(np.uint64)
            step_entries[:] = self._table.take(
                (lookahead >> (64 - self._longest)).view(np.int64)
            )
            offsets += step_entries & 0xFF
        return entries.T.ravel() >> 8

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _ranking(self) -> tuple[np.ndarray, np.ndarray]:
        """The coded ids in canonical (length, id) order, and their decoding table slot counts."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        ids, slot_counts = self._ranking
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = np.cumsum(slot_counts) - slot_counts
        return codes << (64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping lookahead bits to the next id and its code length."""
        ids, slot_counts = self._ranking
        entries = np.repeat(
            (ids << 8 | self.lengths[ids]).astype(np.uint32), slot_counts
        )
        # With only one id, its one-bit code fills just half of the table.
        return np.resize(entries, 1 << self._longest)
