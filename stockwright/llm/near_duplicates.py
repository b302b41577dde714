"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.llm.batches import with_arrow_columns, as_bytes, to_list_array
from stockwright.llm.components import cluster_within_groups, with_roots
from stockwright.llm.odd_sketches import Sketcher, shingle_set
from stockwright.operators.relational import filter_by_keys, first_per_key, skew_join

# A text occupies one block slot per this many bytes, rounded up.
_BYTES_PER_BLOCK_SLOT = 1 << 15
_SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 256,
) -> DataFrame:
    """Return each document's integer key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents match if the Jaccard similarity of their word shingle sets is at least the
    threshold. ``component_id`` is the smallest key in the connected component of matches, and the
    document with that key is kept.

    1. Compute signatures over the full texts in one pass, and deduplicate identical shingle sets.
    2. Form candidate groups from sets that share a MinHash band and have similar odd sketches.
    3. Fetch only the candidates' texts and verify each match on the full shingle sets. Pages that
       share only boilerplate are pruned by counting their unique shingles, which avoids pairwise
       comparison.

    Each task holds at most two blocks of about ``block_size`` members of a band or a group. The
    result does not depend on the block size. See ``Sketcher`` for the false negative rate.

    A null or blank text has no shingles and no matches. A row with a null key has no matches and no
    component, and is kept. Duplicate rows are all returned, with the same result. Different texts
    should not share a key; if they do, the matches of either may apply to both. Other columns are
    ignored, and empty input returns no rows.
    """
    sketcher = Sketcher(threshold)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = with_arrow_columns(
        texts,
        [F.col("text")],
        partial(_compute_signatures, sketcher, shingle_words),
        _SIGNATURE_SCHEMA,
    )
    slots = F.ceil(F.octet_length("text") / _BYTES_PER_BLOCK_SLOT)
    signatures = materialize(sketched.withColumn("places", slots).drop("text"))
    deduplicated = materialize(first_per_key(signatures.dropna(), ["digest"], ["id"]))

    candidates = cluster_within_groups(
        deduplicated.select(
            F.explode("bands").alias("group"), "id", F.lit(1).alias("load")
        ),
        deduplicated.select("id", "sketch"),
        partial(_make_sketch_matcher, sketcher),
        block_size,
    )
    members = deduplicated.join(candidates, "id")
    # Blocks are assigned by id, so without distinct() all duplicates of a row would skew one block.
    candidate_texts = filter_by_keys(texts, candidates.select("id")).distinct()
    load = F.least("places", F.lit(block_size)).alias("load")
    components = cluster_within_groups(
        members.select(F.col("root").alias("group"), "id", load, "sketch"),
        candidate_texts,
        partial(_make_exact_matcher, sketcher, shingle_words),
        block_size,
        partial(_find_prunable_members, sketcher, shingle_words),
    )

    roots = with_roots(deduplicated.select("id", "digest"), components).drop("id")
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return skew_join(signatures, roots, "digest", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", **options: object
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share a kept key are deduplicated to one. All rows with a null key are preserved.
    """
    results = find_near_duplicates(docs, key, **options).filter(F.col(key).isNotNull())
    per_key = results.groupBy(key).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_keys = materialize(per_key.filter("NOT kept OR n > 1"))
    packed = docs.select(key, F.struct("*").alias("row"))
    retained = filter_by_keys(packed, flagged_keys.select(key), "left_anti")
    duplicate_keys = flagged_keys.filter("kept").select(key)
    if not duplicate_keys.isEmpty():
        duplicate_rows = filter_by_keys(packed, duplicate_keys)
        retained = retained.union(
            first_per_key(duplicate_rows, [key], [F.to_json("row")])
        )
    return retained.select("row.*")


def _compute_signatures(
    sketcher: Sketcher, shingle_words: int, texts: pa.Array
) -> list:
    shingle_sets = [shingle_set(text, shingle_words) for text in as_bytes(texts)]
    digests = [
        xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in shingle_sets
    ]
    list_columns = [
        to_list_array(m.ravel(), np.full(len(m), m.shape[1]))
        for m in sketcher.sketch(shingle_sets)
    ]
    return [list(map(len, shingle_sets)), digests, *list_columns]


def _make_sketch_matcher(sketcher: Sketcher, rows: pa.RecordBatch) -> Callable:
    """Build a predicate for pairs whose odd sketches indicate they may reach the threshold."""
    sketches = rows["sketch"].flatten().to_numpy().reshape(len(rows), -1)
    min_estimate = sketcher.least_estimate()
    return (
        lambda left, right: sketcher.estimate(sketches[left], sketches[right])
        >= min_estimate
    )


def _make_exact_matcher(
    sketcher: Sketcher, shingle_words: int, rows: pa.RecordBatch
) -> Callable:
    """Build a predicate for pairs that pass both the sketch filter and the exact Jaccard check."""
    sketch_matcher = _make_sketch_matcher(sketcher, rows)
    threshold = Fraction(str(sketcher.threshold))
    texts = rows["text"].cast(pa.large_binary()).fill_null(b"").dictionary_encode()
    shingle_sets = [
        shingle_set(text, shingle_words) for text in as_bytes(texts.dictionary)
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    set_ids = texts.indices.to_numpy()
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    n_shared = np.bincount(
        np.repeat(np.arange(len(shingle_sets)), sizes),
        doc_freq[shingle_ids] > 1,
        len(shingle_sets),
    )

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        union = sizes[left] + sizes[right] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask, left, right = sketch_matcher(left, right), set_ids[left], set_ids[right]
        # Upper bound: a pair's overlap cannot exceed what either set shares with the rest of the batch.
        mask &= meets_threshold(
            np.minimum(n_shared[left], n_shared[right]), left, right
        ) | (left == right)
        left, right = left[mask], right[mask]
        overlap = [
            _intersection_size(shingle_sets[a], shingle_sets[b])
            for a, b in zip(left.tolist(), right.tolist())
        ]
        mask[mask] = meets_threshold(np.array(overlap, float), left, right)
        return mask

    return is_match


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate([left, right])
    merged.sort()
    return np.count_nonzero(merged[1:] == merged[:-1])


def _find_prunable_members(
    sketcher: Sketcher, shingle_words: int, members: DataFrame
) -> DataFrame:
    """Return the members with too many unique shingles to be the smaller set in a new match.

    At Jaccard similarity t, the smaller of two sets shares at least 2t / (1 + t) of its shingles
    with the other. A shingle counts as unique if no other component in the group contains it.
    """

    def compute_shingles(texts: pa.Array) -> list:
        sets = [
            shingle_set(text, shingle_words).view(np.int64) for text in as_bytes(texts)
        ]
        return [to_list_array(np.concatenate(sets), list(map(len, sets)))]

    shingled = with_arrow_columns(
        members, [F.col("text")], compute_shingles, "shingles array<long>"
    )
    key_columns = ["group", "id", "root", F.xxhash64("shingles").alias("digest")]
    shingle_sets = materialize(shingled.select(*key_columns, "shingles"))
    exploded = shingle_sets.select(
        *shingle_sets.columns[:-1], F.explode("shingles").alias("shingle")
    )
    shared_flags = exploded.groupBy("group", "shingle").agg(
        F.expr("min(root) < max(root) AS is_shared")
    )
    shared_ratios = (
        skew_join(exploded, shared_flags, ["group", "shingle"])
        .groupBy("group", "id", "digest")
        .agg(F.avg(F.col("is_shared").cast("int")).alias("share"))
    )
    # The epsilon stops floating-point error from pruning a member that is exactly at the bound.
    min_ratio = 2 * sketcher.threshold / (1 + sketcher.threshold) - 1e-9
    max_ratios = shared_ratios.groupBy("group", "id").agg(F.max("share").alias("share"))
    return max_ratios.filter(F.col("share") < min_ratio).drop("share")
