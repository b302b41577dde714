"""Batch text normalisation into one code point array, with offsets into the original texts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SPACE, TEXT_END = ord(" "), ord("\n")
_WINDOW = 1 << 18
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NormalizedTexts:
    """Concatenated texts, each with single spaces around its words and a terminating newline."""

    codes: np.ndarray
    # Start offset of each text in ``codes``, followed by the end offset of the last text.
    bounds: np.ndarray
    # Position of each code point before consecutive spaces were collapsed.
    sources: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __str__(self) -> str:
        return self.codes.tobytes().decode("utf-32-le")

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def original_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to a code point offset in its original text."""
        return (
            self.sources[positions]
            - self.sources[self.bounds[self.rows_at(positions)]]
            - 1
        )

    def word_limits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) positions of all words."""
        boundaries = np.flatnonzero(np.diff(self.codes > SPACE)) + 1
        return boundaries[::2], boundaries[1::2]

    def character_ngrams(
        self, sizes: Collection[int], bits: int, within_words: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and ``bits``-bit hash of every n-gram, in chunks of bounded size.

        With ``within_words``, an n-gram may begin or end with a space but not span one.
        """
        padded = np.append(self.codes, np.full(max(sizes), TEXT_END, np.uint32))
        for start in range(0, len(self.codes), _WINDOW):
            end = min(start + _WINDOW, len(self.codes))
            lengths = np.diff(self.bounds.clip(start, end))
            rows = np.repeat(np.arange(len(self), dtype=np.int32), lengths)
            hashes = np.zeros(len(rows), np.uint32)
            is_valid = np.ones(len(rows), bool)
            for size in range(1, max(sizes) + 1):
                last_codes = padded[start + size - 1 : end + size - 1]
                hashes = (hashes ^ (hashes >> 15) ^ last_codes) * _MULTIPLIER
                is_valid &= last_codes != TEXT_END
                if size in sizes:
                    yield rows[is_valid], hashes[is_valid] >> (32 - bits)
                if within_words and size > 1:
                    is_valid &= last_codes != SPACE


def fold(texts: Sequence[str], normalize_char: Callable[[str], str]) -> NormalizedTexts:
    """Normalise texts with a per-character mapping, which returns a space for word separators."""
    joined = "".join(f" {text}  " for text in texts)
    raw_codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lookup_table = np.bincount(raw_codes).astype(bool).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        ord(normalize_char(chr(code))) for code in distinct_codes
    ]
    codes = lookup_table.take(raw_codes)
    text_offsets = np.cumsum([0, *(len(text) + 3 for text in texts)])
    codes[text_offsets[1:] - 1] = TEXT_END
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    keep_mask[:1] = True
    source_positions = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes[source_positions],
        np.searchsorted(source_positions, text_offsets),
        source_positions,
    )


def letters_and_digits(character: str) -> str:
    """Lowercase letters and keep digits of any script; map all other characters to a space."""
    return character.lower()[0] if character.isalnum() else " "
