"""Detect benchmark contamination in documents using a single Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import (
    with_arrow_columns,
    to_list_array,
    as_strings,
    broadcast_model,
    iter_slices,
)
from stockwright.llm.folding import fold
from stockwright.llm.word_automaton import BYTES_PER_STATE, WordAutomaton

_RESULT_SCHEMA = """
    n_words long, n_hit long, spans array<struct<start: long, end: long>>, item_ids array<string>"""
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Per-window overhead on top of the automaton states: its end state and its item index.
_BYTES_PER_WINDOW = 12
_SLICE_SIZE = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_fields: Sequence[str] = ("question", "answer"),
    window: int = 10,
    max_automaton_bytes: int = 1 << 30,
) -> DataFrame:
    """Annotate each document with the passages that overlap a benchmark.

    A word is a sequence of digits, ASCII letters (case-insensitive) and non-ASCII characters.
    Every ``window`` consecutive words of an item's field form a search pattern; shorter fields are
    matched in full. Adds these columns, replacing existing ones with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match
    - ``spans``: each run of matched words, as end-exclusive code point offsets in the original text
    - ``item_ids``: the distinct ids of the matched items, as sorted strings
    - ``contaminated``: whether any word matched

    Null and empty texts and fields have no words. Items with a null id still match but are omitted
    from ``item_ids``. All documents are kept, including duplicates, and an empty benchmark matches
    nothing.

    The automaton is broadcast, so each text is scanned once without a shuffle. With ``window=10``
    it uses at most 172 bytes per benchmark word. This upper bound is computed first, and
    ``ValueError`` is raised if it exceeds ``max_automaton_bytes``.
    """
    field_text = F.explode(F.array(*item_fields)).alias("text")
    items = benchmark.select(
        field_text, F.col(item_key).cast("string").alias("item_id")
    )
    items = items.filter("text IS NOT NULL").distinct()
    bytes_per_word = window * BYTES_PER_STATE + _BYTES_PER_WINDOW
    field_bytes = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast(
        "long"
    ) * bytes_per_word + F.octet_length("text")
    if (
        estimated_bytes := items.agg(F.sum(field_bytes)).first()[0] or 0
    ) > max_automaton_bytes:
        raise ValueError(
            f"the benchmark needs up to {estimated_bytes} bytes; raise max_automaton_bytes"
        )

    index_bc = broadcast_model(docs.sparkSession, WindowIndex(items.toArrow(), window))
    scanned_df = with_arrow_columns(
        docs,
        [F.col(text)],
        lambda texts: index_bc.value.scan(texts),
        _RESULT_SCHEMA,
        _SLICE_SIZE,
    )
    return scanned_df.withColumn("contaminated", F.col("n_hit") > 0)


class WindowIndex:
    """Index mapping word windows to the items (``text``, ``item_id``) that contain them."""

    def __init__(self, items: pa.Table, window: int) -> None:
        # Word id 0 is shared by the newline terminating each text and out-of-vocabulary words.
        self._numbers = {"\n": 0}
        chunks = [np.zeros(1, np.int32)]
        for (texts,) in iter_slices([items["text"].combine_chunks()], _SLICE_SIZE):
            tokens = str(fold(as_strings(texts), _normalize_char)).split(" ")[1:]
            chunk_ids = (
                self._numbers.setdefault(token, len(self._numbers)) for token in tokens
            )
            chunks.append(np.fromiter(chunk_ids, np.int32))
        word_ids = np.concatenate(chunks)
        separators = np.flatnonzero(word_ids == 0)
        starts = np.flatnonzero(word_ids)
        item_indices = np.searchsorted(separators, starts) - 1
        lengths = np.minimum(np.diff(separators) - 1, window)[item_indices]
        in_bounds = starts + lengths <= separators[item_indices + 1]
        self._automaton = WordAutomaton(word_ids, starts[in_bounds], lengths[in_bounds])

        end_order = np.argsort(self._automaton.ends)
        self._ends = self._automaton.ends[end_order]
        self._holders = item_indices[in_bounds][end_order].astype(np.int32)
        self._item_ids = items["item_id"].to_numpy()

    def scan(self, texts: pa.Array) -> tuple:
        """Return the word count, matched word count, spans and matched item ids of each text."""
        normalized = fold(as_strings(texts), _normalize_char)
        starts, ends = normalized.word_limits()
        word_offsets = np.searchsorted(starts, normalized.bounds)
        word_rows = np.repeat(np.arange(len(normalized)), np.diff(word_offsets))

        tokens = str(normalized).split(" ")[1:]
        word_ids = np.fromiter(
            map(self._numbers.get, tokens, repeat(0)), np.int32, len(tokens)
        )
        last_tokens, lengths, windows = self._automaton.matches(word_ids)
        match_rows = np.searchsorted(
            word_offsets[1:] + np.arange(len(normalized)), last_tokens
        )
        match_ends = last_tokens - match_rows + 1
        start_counts = np.bincount(match_ends - lengths, minlength=len(starts) + 1)
        is_hit = (
            np.cumsum(
                start_counts - np.bincount(match_ends, minlength=len(start_counts))
            )[:-1]
            > 0
        )

        matched_items = [set() for _ in range(len(normalized))]
        item_bounds = (
            np.searchsorted(self._ends, windows, side).tolist()
            for side in ("left", "right")
        )
        for row, start, stop in set(zip(match_rows.tolist(), *item_bounds)):
            matched_items[row].update(self._item_ids[self._holders[start:stop]])

        hits = np.flatnonzero(is_hit)
        # Add the row index so that positions are consecutive only for adjacent hits in one text.
        positions = hits + word_rows[hits]
        first_words = hits[np.diff(positions, prepend=-2) != 1]
        last_words = hits[np.diff(positions, append=-2) != 1]
        span_offsets = [
            normalized.original_offsets(starts[first_words]),
            normalized.original_offsets(ends[last_words]),
        ]
        spans = pa.StructArray.from_arrays(span_offsets, ["start", "end"])
        return (
            np.diff(word_offsets),
            np.bincount(word_rows[hits], minlength=len(normalized)),
            to_list_array(
                spans, np.bincount(word_rows[first_words], minlength=len(normalized))
            ),
            [sorted(item_ids - {None}) for item_ids in matched_items],
        )


def _normalize_char(character: str) -> str:
    if not character.isascii():
        return character
    return character.lower() if character.isalnum() else " "
