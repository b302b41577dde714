"""Tokenize text with a ``tokenizers`` model, caching token ids so each word is encoded once."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stockwright.llm.batches import to_list_array, as_strings, to_byte_buffer

_LETTERS = list(string.ascii_letters.encode())
_DIGITS_AND_PUNCTUATION = list((string.digits + string.punctuation).encode())
_WHITESPACE = list(b" \t\r\n")
_WORD_BATCH_SIZE = 512


class TextEncoder:
    """Encode texts to the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    A byte-level model never merges a word with the following space or punctuation, so texts are
    split at those points and the ids of each segment are cached. Other models encode whole texts.
    If given, ``end_id`` is appended to every text. Null texts are treated as empty, and invalid
    UTF-8 as U+FFFD. The model's truncation and padding settings are ignored. Each worker caches up
    to half of ``2**memory_bits`` words, using 200 MB by default.
    """

    def __init__(
        self, model_file: str, end_id: int | None = None, memory_bits: int = 22
    ) -> None:
        config = json.loads(Path(model_file).read_text("utf-8"))
        self._definition = json.dumps({**config, "truncation": None, "padding": None})
        self._is_safe_cut = _build_safe_split_table(config)
        self._end_id = end_id
        self._memory_bits = memory_bits

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        is_split = self._word_starts(data)
        is_split[1:-1] |= self._is_safe_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)

        encoded = self._memory.recall(data, splits, self._encode)
        ids = encoded.values.to_numpy()
        id_offsets = encoded.offsets.to_numpy()[splits.searchsorted(offsets)]
        if self._end_id is None:
            return to_list_array(ids, np.diff(id_offsets))
        return to_list_array(
            np.insert(ids, id_offsets[1:], self._end_id), np.diff(id_offsets) + 1
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of spaces before a visible ASCII character, which always start a word."""
        is_start = np.zeros(len(data) + 1, bool)
        if self._is_safe_cut.any():
            is_visible = data[1:] - np.uint8(ord("!")) <= ord("~") - ord("!")
            is_start[:-2] = (data[:-1] == ord(" ")) & is_visible
        return is_start

    def _encode(self, segments: pa.Array) -> pa.ListArray:
        """Tokenize the segments, concatenating words into batches because that is twice as fast."""
        data, offsets = to_byte_buffer(segments)
        is_word = self._word_starts(data)[offsets[:-1]]
        order = np.argsort(~is_word, kind="stable")
        words = segments.filter(is_word)
        batches = (
            words[i:][:_WORD_BATCH_SIZE] for i in range(0, len(words), _WORD_BATCH_SIZE)
        )
        encoded = [
            *map(self._encode_together, batches),
            self._encode_each(segments.filter(~is_word)),
        ]
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        ids = self._encode_each(pa.array([data.tobytes()])).values
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        if token_offsets[-1] != len(data) or "\ufffd" in data.tobytes().decode(
            errors="replace"
        ):
            return self._encode_each(words)
        return to_list_array(ids, np.diff(token_offsets.searchsorted(offsets)))

    def _encode_each(self, segments: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [
            encode(segment, add_special_tokens=False).ids
            for segment in as_strings(segments)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for id_, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[id_] = len(token.content.encode())
        return lengths

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._memory_bits)


class WordCache:
    """Cache of token ids for short words, backed by a hash table with vectorized lookups.

    The cache uses 48 bytes for each of its ``2**bits`` slots and is cleared when half full. Keys
    contain the word's bytes and length, so a hash collision never returns another word's ids.
    """

    _KEY_BYTES = 24
    _FACTORS = np.array(
        [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
    )

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._forget()

    def recall(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of each segment of ``data``, calling ``encode`` on cache misses."""
        if self._word_count >= len(self._slots) / 2 or self._id_count >= 3 * len(
            self._slots
        ):
            self._forget()
        keys = self._keys(data, offsets)
        spans = self._find(keys)[1]
        misses = np.flatnonzero(spans == 0)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(keys), buffers)
        uncached = segments.take(misses).dictionary_encode()
        dict_indices = uncached.indices.to_numpy()
        spans[misses] = self._store(encode(uncached.dictionary))[dict_indices]
        unique_misses = misses[np.unique(dict_indices, return_index=True)[1]]
        cacheable = unique_misses[
            offsets[unique_misses + 1] - offsets[unique_misses] < self._KEY_BYTES
        ]
        self._enter(keys[cacheable], spans[cacheable])

        starts = (spans >> 32).view(np.int64) - 1
        lengths = spans.astype(np.uint32).astype(np.int64)
        ends = np.cumsum(lengths)
        positions = np.repeat(starts - (ends - lengths), lengths)
        positions += np.arange(len(positions))
        return to_list_array(self._ids.take(positions), lengths)

    def _forget(self) -> None:
        # Each slot holds a key and a span, which packs the 1-based offset and count of its ids.
        self._slots = np.zeros((1 << self._bits, 4), np.uint64)
        self._ids = np.zeros(4 << self._bits, np.int32)
        self._word_count = self._id_count = 0

    def _keys(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build each segment's key: a zero-padded prefix, then its length capped at the key size."""
        width = self._KEY_BYTES
        lengths = np.minimum(np.diff(offsets), self._KEY_BYTES)
        padded = np.append(data, np.zeros(width, np.uint8))
        windows = np.ndarray(len(data), f"V{width}", padded, strides=1)[offsets[:-1]]
        masks = (np.tri(width + 1, width, -1, np.uint8) * 255).view(np.uint64)
        keys = windows.view(np.uint64).reshape(-1, 3) & masks.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's slot and span by linear probing. A miss returns a free slot and 0."""
        hashes = np.zeros(len(keys), np.uint64)
        for column, factor in zip(keys.T, self._FACTORS):
            hashes = (hashes ^ (hashes >> 29) ^ column) * factor
        slots = (hashes >> (64 - self._bits)).view(np.int64)
        spans = np.zeros(len(keys), np.uint64)
        pending = np.arange(len(keys))
        while len(pending):
            entries = self._slots.take(slots[pending], axis=0)
            spans[pending] = entries[:, 3]
            is_mismatch = np.any(
                [entries[:, column] != keys[:, column] for column in range(3)], axis=0
            )
            collisions = np.flatnonzero(is_mismatch & (entries[:, 3] != 0))
            pending, keys = pending[collisions], keys.take(collisions, axis=0)
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots, spans

    def _store(self, id_lists: pa.ListArray) -> np.ndarray:
        """Append the lists to the id buffer and return their spans, which are always nonzero."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy().astype(np.uint64)
        start, self._id_count = self._id_count, self._id_count + len(ids)
        if self._id_count > len(self._ids):
            self._ids = np.resize(self._ids, self._id_count)
        self._ids[start : self._id_count] = ids
        return ((offsets[:-1] + start + 1) << 32) | np.diff(offsets)

    def _enter(self, keys: np.ndarray, spans: np.ndarray) -> None:
        """Insert new, distinct keys, skipping any that would push the load factor above 75%."""
        entries = np.column_stack([keys, spans])[
            : 3 * len(self._slots) // 4 - self._word_count
        ]
        self._word_count += len(entries)
        while len(entries):
            slots, first_indices = np.unique(
                self._find(entries[:, :3])[0], return_index=True
            )
            self._slots[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Return a lookup table of the byte pairs where splitting a text does not change its ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    has_context_sensitive_tokens = any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in added_tokens
    )
    is_safe = np.zeros((256, 256), bool)
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        return is_safe
    if (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_context_sensitive_tokens
    ):
        return is_safe
    is_safe[np.ix_(_LETTERS, _DIGITS_AND_PUNCTUATION)] = is_safe[
        np.ix_(_LETTERS + _DIGITS_AND_PUNCTUATION, _WHITESPACE)
    ] = True
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            is_safe[pair] = False
    return is_safe
