"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import (
    with_arrow_columns,
    as_strings,
    limit_arrow_batch_size,
    broadcast_model,
    iter_slices,
)
from stockwright.llm.folding import NormalizedTexts, fold
from stockwright.llm.learning import SparseRows, softmax

UNDETERMINED = "und"
# Limit on languages * hash buckets, which caps the broadcast matrix at 64 MB.
MAX_MODEL_CELLS = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log-priors per language and log-likelihoods per (bucket, language)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    # True for hash buckets whose likelihood is below uniform in every language.
    is_strange: np.ndarray
    ngram_sizes: tuple[int, ...]
    hash_bits: int

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        normalized = fold(texts, _normalize_char)
        text_log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for rows, buckets in normalized.character_ngrams(
            self.ngram_sizes, self.hash_bits
        ):
            text_log_likelihoods += (
                SparseRows.counting(rows, buckets, len(texts)) @ self.log_likelihoods
            )
        # Each n-gram size covers the same characters, so average over sizes to avoid overcounting.
        posteriors = softmax(
            self.log_priors + text_log_likelihoods / len(self.ngram_sizes)
        )
        predictions = np.array(self.languages)[posteriors.argmax(axis=1)]
        scores = posteriors.max(axis=1) * self._familiar_shares(normalized)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter

    def _familiar_shares(self, normalized: NormalizedTexts) -> np.ndarray:
        """Return the fraction of each text's shortest n-grams common in some known language.

        The posterior only compares known languages, so it is overconfident on unseen scripts.
        """
        rare_counts, total_counts = np.zeros((2, len(normalized)))
        for rows, buckets in normalized.character_ngrams(
            [min(self.ngram_sizes)], self.hash_bits
        ):
            rare_counts += np.bincount(
                rows[self.is_strange.take(buckets)], minlength=len(normalized)
            )
            total_counts += np.bincount(rows, minlength=len(normalized))
        return 1 - rare_counts / total_counts.clip(1)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    ngram_sizes: tuple[int, ...] = (1, 2, 3),
    hash_bits: int = 16,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit a model on the n-gram counts of all documents with a non-null text and language.

    Each task pre-aggregates its counts in a fixed-size array, and Spark sums the partial counts.
    Rows are not deduplicated. If there are no valid documents, the model has no languages.
    """
    labelled_df = docs.select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("name")
    )
    max_languages = MAX_MODEL_CELLS >> hash_bits
    doc_counts = dict(
        sorted(labelled_df.dropna().groupBy("name").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {hash_bits} hash bits"
        )
    counts = (
        _count_ngrams(labelled_df.dropna(), list(doc_counts), ngram_sizes, hash_bits)
        + smoothing
    )
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    is_rare = (log_likelihoods < -hash_bits * np.log(2)).all(axis=0)
    # Ignore unseen n-grams, which would otherwise favour the language with the least training text.
    log_likelihoods[:, (counts == smoothing).all(axis=0)] = 0
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(
        tuple(doc_counts),
        log_priors,
        log_likelihoods.T,
        is_rare,
        ngram_sizes,
        hash_bits,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from each document's full text.

    The score is the posterior probability over the known languages, multiplied by the fraction of
    the text written in their characters. Text in an unknown script therefore scores low whatever
    the prediction. An unknown language in a known script is still classified as the closest one.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. All rows are kept, including
    duplicates. Existing ``lang_pred`` and ``score`` columns are replaced; others are preserved.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        [F.col(text)],
        lambda texts: model_bc.value.predict(as_strings(texts)),
        "lang_pred string, score double",
    )


def _count_ngrams(
    labelled_df: DataFrame,
    languages: list[str],
    ngram_sizes: tuple[int, ...],
    hash_bits: int,
) -> np.ndarray:
    """Return an n-gram count matrix with one row per language and one column per hash bucket."""
    language_offsets = {
        name: index << hash_bits for index, name in enumerate(languages)
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << hash_bits, np.int64)
        for batch in batches:
            for texts, labels in iter_slices(batch.columns):
                offsets = np.array(
                    [language_offsets[name] for name in labels.to_pylist()]
                )
                normalized = fold(as_strings(texts), _normalize_char)
                for rows, buckets in normalized.character_ngrams(
                    ngram_sizes, hash_bits
                ):
                    np.add.at(counts, offsets.take(rows) + buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    limit_arrow_batch_size(labelled_df.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(count_partition, "cell long, n long")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 1 << hash_bits))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _normalize_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
