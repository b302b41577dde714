"""Toxicity classification using averaged subword embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), using
the character n-grams of each word as features. A misspelled word shares most of its n-grams, and
therefore most of its embeddings, with the spelling seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.llm.batches import (
    with_arrow_columns,
    to_list_array,
    as_strings,
    broadcast_model,
    iter_slices,
)
from stockwright.llm.folding import fold, letters_and_digits
from stockwright.llm.learning import (
    Adam,
    SparseRows,
    bounded_sample,
    softmax,
    softmax_gradient,
)
from stockwright.operators.relational import first_per_key

NGRAM_SIZES = (3, 4, 5, 6)
HASH_BITS = 22
# G-test critical value at p = 0.0001, for independence between a subword and the label.
MIN_EVIDENCE = 15.1
# Even weak associations are significant in large samples, so also require a minimum ratio between
# a subword's frequencies in the two classes.
MIN_RATIO = 1.3

_STEPS = 1500
_BATCH_SIZE = 256
_RATE = 0.5
_WEIGHT_DECAY = 1e-8


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier with one embedding per subword. Out-of-vocabulary subwords share embedding 0."""

    # Maps each hash bucket to its embedding index.
    vector_numbers: np.ndarray
    embeddings: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        mean_embeddings = (
            _subword_frequencies(texts, self.vector_numbers) @ self.embeddings
        )
        return softmax(mean_embeddings @ self.output_weights + self.output_bias)[:, 1]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    dimensions: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax on at most ``max_examples`` labelled documents.

    Spark samples the examples, selects the subwords associated with the label, and computes their
    relative frequencies in each full text. These features are collected to the driver, where each
    training step updates only the embeddings used by its batch.

    Labels other than 0 and 1 and keys with no matching document are ignored. Null text is treated
    as empty. Examples are deduplicated by key, and conflicting labels resolve to clean. With no
    examples, the model scores every text as 0.
    """
    key_labels = labels.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
    )
    sampled = bounded_sample(
        key_labels.filter("label IN (0, 1)"), max_examples, "key", "label"
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    deduplicated = first_per_key(
        texts.join(F.broadcast(sampled), "key"), ["key"], ["label", "text"]
    )
    examples = materialize(deduplicated.select("text", "label", "key"))

    bucket_to_index = _select_vocabulary(examples)
    features, targets = _collect_training_data(examples, bucket_to_index)
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((int(bucket_to_index.max()) + 1, dimensions))
    weights = rng.normal(size=(dimensions, 2))
    bias = np.zeros(2)
    if not targets.any():
        return ToxicityModel(
            bucket_to_index, embeddings, weights, np.array([0, -np.inf])
        )

    optimiser = Adam([embeddings, weights, bias], _RATE, _STEPS)
    for batch in optimiser.batches(len(targets), _BATCH_SIZE, rng):
        active_indices, batch_features = features.take(batch).compacted()
        batch_embeddings = embeddings[active_indices]
        # Averaging is linear, so it can be applied after projecting the embeddings to two logits.
        logit_grads = softmax_gradient(
            batch_features @ (batch_embeddings @ weights) + bias, targets[batch]
        )
        subword_grads = batch_features.transposed_times(logit_grads)
        optimiser.descend(
            subword_grads @ weights.T + _WEIGHT_DECAY * batch_embeddings,
            batch_embeddings.T @ subword_grads + _WEIGHT_DECAY * weights,
            logit_grads.sum(axis=0),
            rows=active_indices,
        )
    return ToxicityModel(bucket_to_index, embeddings, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label, which is 1 if ``score >= threshold``.

    The score averages over all subwords, so the same insult has less effect in a longer text. Text
    that is null or has no words is scored from the model's bias alone. All rows, including
    duplicates, and all other columns are preserved. Existing columns with the output names are
    overwritten.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    scored = with_arrow_columns(
        docs,
        [F.col(text)],
        lambda texts: [model_bc.value.predict(as_strings(texts))],
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_subwords(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    normalized = fold(texts, letters_and_digits)
    return normalized.character_ngrams(NGRAM_SIZES, HASH_BITS, within_words=True)


def _subword_frequencies(
    texts: Sequence[str], bucket_to_index: np.ndarray
) -> SparseRows:
    """Return the fraction of each text's subwords that maps to each embedding."""
    totals = np.zeros(len(texts), np.int64)
    # Add one placeholder per text for embedding 0, whose many subwords are counted but not listed.
    entries = [(np.arange(len(texts)), np.zeros(len(texts), bucket_to_index.dtype))]
    for rows, buckets in _extract_subwords(texts):
        totals += np.diff(
            np.searchsorted(rows, np.arange(len(texts) + 1, dtype=rows.dtype))
        )
        indices = bucket_to_index.take(buckets)
        in_vocabulary = np.flatnonzero(indices)
        entries.append((rows[in_vocabulary], indices[in_vocabulary]))
    counts = SparseRows.counting(*map(np.concatenate, zip(*entries)), len(texts))
    row_starts = counts.bounds[:-1]
    counts.values[row_starts] += totals - np.add.reduceat(counts.values, row_starts)
    return SparseRows(
        counts.bounds, counts.columns, counts.values / totals.clip(1)[counts.rows()]
    )


def _select_vocabulary(examples: DataFrame) -> np.ndarray:
    """Assign 1-based embedding indices to the hash buckets that are associated with the label.

    A few insults make up only a small part of a long text. Without feature selection, noise from
    the harmless subwords would dominate the average embedding.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .sum("clean", "toxic")
        .toDF("bucket", "clean", "toxic")
    )
    doc_freqs = [F.col("clean"), F.col("toxic")]
    rates = [
        count / class_counts.get(label, 1) for label, count in enumerate(doc_freqs)
    ]
    candidates = totals.filter(F.greatest(*rates) >= MIN_RATIO * F.least(*rates))
    scored = candidates.withColumn("evidence", _g_statistic(doc_freqs, class_counts))
    significant = scored.filter(F.col("evidence") >= MIN_EVIDENCE).select("bucket")
    buckets = np.sort(significant.toArrow()["bucket"].to_numpy())
    bucket_to_index = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(buckets)))
    bucket_to_index[buckets] = np.arange(1, len(buckets) + 1)
    return bucket_to_index


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents in a partition that contain each hash bucket."""
    counts = np.zeros(2 << HASH_BITS, np.int32)
    for batch in batches:
        for texts, labels in iter_slices(batch.columns):
            subwords = map(np.concatenate, zip(*_extract_subwords(as_strings(texts))))
            term_counts = SparseRows.counting(*subwords, len(texts))
            flat_indices = (
                labels.to_numpy()[term_counts.rows()] << HASH_BITS | term_counts.columns
            )
            np.add.at(counts, flat_indices, np.int32(1))
    clean, toxic = counts.reshape(2, -1)
    buckets = np.flatnonzero(clean | toxic)
    yield pa.record_batch(
        {"bucket": buckets, "clean": clean[buckets], "toxic": toxic[buckets]}
    )


def _g_statistic(doc_freqs: list[Column], class_counts: dict[int, int]) -> Column:
    """Return the G-test (likelihood-ratio) statistic for independence of subword and label."""
    pooled_rate = F.try_divide(
        doc_freqs[0] + doc_freqs[1], F.lit(sum(class_counts.values()))
    )
    statistic = F.lit(0.0)
    for label, size in class_counts.items():
        for observed, rate in (
            (doc_freqs[label], pooled_rate),
            (size - doc_freqs[label], 1 - pooled_rate),
        ):
            statistic += F.coalesce(
                2 * observed * F.log(F.try_divide(observed, rate * size)), F.lit(0.0)
            )
    return statistic


def _collect_training_data(
    examples: DataFrame, bucket_to_index: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect each example's subword frequencies and label to the driver, sorted by key."""
    vocabulary_bc = broadcast_model(examples.sparkSession, bucket_to_index)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        frequencies = _subword_frequencies(as_strings(texts), vocabulary_bc.value)
        entries = frequencies.columns.astype(np.int32), frequencies.values.astype(
            np.float32
        )
        return [
            to_list_array(values, np.diff(frequencies.bounds)) for values in entries
        ]

    schema = "vectors array<int>, shares array<float>"
    table = (
        with_arrow_columns(examples, [F.col("text")], extract_features, schema)
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("key")
    indices = table["vectors"].combine_chunks()
    frequencies = table["shares"].combine_chunks()
    csr_arrays = indices.offsets, indices.values, frequencies.values
    return (
        SparseRows(*(array.to_numpy() for array in csr_arrays)),
        table["label"].to_numpy(),
    )
