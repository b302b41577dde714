"""Exact counts of all short phrases (n-grams) in a corpus, by an external merge of sorted runs.

Most phrases occur once, so one row per phrase would shuffle many times the size of the text.
Instead, each task sorts and pre-aggregates a few megabytes of text at a time, and sends each reducer
its partition as one compressed run. Even a very common phrase takes only one entry per run.

Only long runs compress well, so each task writes to a bounded number of reducers. A corpus with
more shards than that is merged in several passes, each of which splits the shards further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import limit_arrow_batch_size, to_byte_buffer, iter_slices

# Phrases never span a phrase delimiter. Word delimiters only separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_RUN_SCHEMA = "lang string, shard long, phrases binary, counts binary"
_RUN_TEXT_BYTES = 1 << 22
# A reducer aggregates its buffer once it exceeds twice the last aggregate by this many entries.
_MERGE_ENTRIES = 1 << 20
_PHRASE_TERMINATOR = b"\n"
# Partial sums over many runs are shuffled again, and those of common words overflow 32 bits.
_COUNT_DTYPE = "<i8"


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    shard_bytes: int = 1 << 22,
    max_fan_out: int = 1 << 13,
) -> DataFrame:
    """Return ``words`` and ``count`` per ``lang`` for phrases seen at least ``min_count`` times.

    ``texts`` must have a non-null ``lang`` column and a ``text`` column. Phrases have up to
    ``max_words`` words, and the empty phrase holds the total word count. There is one reducer shard
    per ``shard_bytes`` of text, and each pass splits a shard into at most ``max_fan_out`` shards.
    Neither setting affects the counts.
    """
    limit_arrow_batch_size(texts.sparkSession)
    shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    valid_texts = texts.select(F.make_valid_utf8("text").alias("text"), "lang")
    passes, fan_out = plan_merge_passes(shards, max_fan_out)
    runs = valid_texts.mapInArrow(partial(_make_runs, max_words, fan_out), _RUN_SCHEMA)
    # A retried task may produce different run boundaries, so routing depends only on the phrase
    # and the source partition.
    runs = runs.withColumn("source", F.spark_partition_id().cast("long"))
    for passes_left in range(passes - 1, 0, -1):
        runs = _split_shards(runs, fan_out, passes_left)

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = _merge_runs(batches)
        frequent = totals.filter(pc.field("count") >= min_count)
        yield from frequent.append_column(
            "lang", pa.repeat(key[0], len(frequent))
        ).to_batches()

    schema = "phrase binary, count long, lang string"
    counts = (
        runs.drop("source").groupBy("lang", "shard").applyInArrow(merge_shard, schema)
    )
    words = F.array_remove(F.split(F.col("phrase").cast("string"), "[ \n]"), "")
    return counts.select("lang", words.alias("words"), "count")


def plan_merge_passes(shards: int, max_fan_out: int) -> tuple[int, int]:
    """Return the fewest passes that reach ``shards`` shards, and the smallest fan-out they need."""
    if max_fan_out < 2:
        raise ValueError("a pass must cut a shard into at least two")
    passes = next(n for n in count(1) if max_fan_out**n >= shards)
    lower_bound = math.floor(shards ** (1 / passes))
    return passes, next(
        fan_out for fan_out in count(lower_bound) if fan_out**passes >= shards
    )


def _split_shards(runs: DataFrame, fan_out: int, passes_left: int) -> DataFrame:
    """Aggregate each shard's runs in bounded chunks and repartition into ``fan_out`` sub-shards.

    Each coarse shard is salted by the ``source`` of its runs, which spreads it over as many tasks
    as it will have final shards.
    """

    def split_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lang, shard, source = key
        for sums in _iter_partial_sums(batches):
            lines = sums["phrase"].combine_chunks().cast(pa.large_binary())
            phrases = pc.binary_slice(lines, 0, -1)
            hashes = _hash_phrases(lines, seed=passes_left)
            sub_runs = _partition_by_shard(
                lang, fan_out, [phrases], [sums["count"].to_numpy()], [hashes]
            )
            sub_runs = sub_runs.set_column(
                1, "shard", pc.add(sub_runs["shard"], shard.as_py() * fan_out)
            )
            yield sub_runs.append_column("source", pa.repeat(source, len(sub_runs)))

    salted = runs.withColumn("source", F.col("source") % fan_out**passes_left)
    return salted.groupBy("lang", "shard", "source").applyInArrow(
        split_shard, f"{_RUN_SCHEMA}, source long"
    )


def _hash_phrases(phrases: pa.Array, seed: int) -> np.ndarray:
    hash_fn = partial(xxhash.xxh3_64_intdigest, seed=seed)
    return np.fromiter(map(hash_fn, phrases.to_numpy(zero_copy_only=False)), np.uint64)


def _make_runs(
    max_words: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for (texts,) in iter_slices([lang_texts], _RUN_TEXT_BYTES):
                yield _partition_by_shard(
                    lang, shards, *zip(*_count_phrases_by_length(texts, max_words))
                )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, ASCII-lowercased, and the id of each word's delimited segment."""
    content, bounds = to_byte_buffer(pc.ascii_lower(texts))
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(WORD_DELIMITERS)], class_lookup[list(PHRASE_DELIMITERS)] = 1, 2
    delimited = np.insert(content, bounds, PHRASE_DELIMITERS[0])
    byte_classes = class_lookup.take(delimited)
    is_word_byte = byte_classes == 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(delimited[is_word_byte])]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(byte_classes == 2), starts
    )


def _count_phrases_by_length(
    texts: pa.Array, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each length from 0, yield the distinct phrases (grouped by prefix), counts and hashes."""
    words, segment_ids = _tokenize(texts)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    space = pa.scalar(b" ", vocabulary.type)

    phrases = pa.array([b""], vocabulary.type)
    hashes = np.zeros(1, np.uint64)
    starts = np.arange(len(words))
    phrase_ids = np.zeros(len(words), np.int64)
    yield phrases, np.array([len(words)]), hashes
    segment_ids = np.append(segment_ids, -1)
    for offset in range(max_words if len(words) else 0):
        in_segment = segment_ids[starts + offset] == segment_ids[starts]
        starts = starts[in_segment]
        keys = phrase_ids[in_segment] * len(vocabulary) + word_ids[starts + offset]
        unique_keys, phrase_ids, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        prefix_ids, last_word_ids = np.divmod(unique_keys, len(vocabulary))
        phrases = pc.binary_join_element_wise(
            phrases.take(prefix_ids), vocabulary.take(last_word_ids), space
        )
        hashes = (
            hashes[prefix_ids] * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[last_word_ids]
        )
        yield phrases, counts, hashes


def _partition_by_shard(
    lang: pa.Scalar, shards: int, phrases: Sequence, counts: Sequence, hashes: Sequence
) -> pa.RecordBatch:
    """Hash-partition the phrases and return one compressed run per non-empty shard."""
    shard_ids = ((np.concatenate(hashes) >> 16) % shards).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    empty, terminator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", _PHRASE_TERMINATOR)
    )
    lines = pc.binary_join_element_wise(
        pa.concat_arrays(phrases).take(order), empty, terminator
    )
    (text, bounds), ordered_counts = to_byte_buffer(lines), np.concatenate(counts)[
        order
    ].astype(_COUNT_DTYPE)
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    spans = list(pairwise([*starts, len(order)]))
    compress = zstandard.ZstdCompressor(1).compress
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(unique_shards)),
            "shard": unique_shards.astype(np.int64),
            "phrases": [
                compress(text[bounds[start] : bounds[stop]]) for start, stop in spans
            ],
            "counts": [compress(ordered_counts[start:stop]) for start, stop in spans],
        }
    )


def _decode_runs(runs: pa.RecordBatch) -> pa.Table:
    """Decompress runs into a table of ``phrase`` (including its terminator) and ``count``."""
    decompress = zstandard.ZstdDecompressor().decompress
    text, counts = (
        b"".join(map(decompress, runs[name].to_pylist()))
        for name in ("phrases", "counts")
    )
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(_PHRASE_TERMINATOR)) + 1
    buffers = [
        None,
        pa.array(np.append(0, ends), pa.int32()).buffers()[1],
        pa.py_buffer(text),
    ]
    phrases = pa.Array.from_buffers(pa.binary(), len(ends), buffers)
    return pa.table({"phrase": phrases, "count": np.frombuffer(counts, _COUNT_DTYPE)})


def _iter_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield sums over chunks of about ``_MERGE_ENTRIES`` entries. A phrase may appear in several."""
    buffered = []
    for batch in batches:
        buffered.append(_decode_runs(batch))
        if sum(map(len, buffered)) > _MERGE_ENTRIES:
            yield _sum_counts(buffered)
            buffered = []
    if buffered:
        yield _sum_counts(buffered)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Merge one shard's runs into a total count per phrase."""
    buffered, limit = [], _MERGE_ENTRIES
    for batch in batches:
        buffered.append(_decode_runs(batch))
        if sum(map(len, buffered)) > limit:
            buffered = [_sum_counts(buffered)]
            limit = 2 * len(buffered[0]) + _MERGE_ENTRIES
    return _sum_counts(buffered)


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    per_phrase = pa.concat_tables(tables).group_by("phrase", use_threads=False)
    return per_phrase.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
