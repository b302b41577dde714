"""Licence detection: classify each paragraph by family, then confirm it by template matching."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, product, repeat
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import with_arrow_columns, as_strings, broadcast_model
from stockwright.llm.folding import fold, letters_and_digits
from stockwright.llm.learning import (
    Adam,
    SparseRows,
    bounded_sample,
    softmax,
    softmax_gradient,
)
from stockwright.llm.licence_notices import (
    NEGATIONS,
    BACKGROUND_SENTENCES,
    GRANT_PHRASES,
    MENTION_TEMPLATES,
    STATEMENT_TEMPLATES,
    standard_templates,
)

UNKNOWN = "unknown"
# A paragraph continues across a line break if both lines contain a word, and the first is short
# enough to be hard-wrapped and does not end a sentence. Comment markers therefore neither join nor
# split lines.
PARAGRAPH_PATTERN = r"(?=\S)(?:(?=[^\w\r\n]*+\w)[^\r\n]{1,120}+(?<![.!?])\r?\n(?=[^\w\r\n]*+\w))*+[^\r\n]*"

_NGRAM_SIZES = (1, 2, 3)
_STEPS = 400
_BATCH_SIZE = 256
_RATE = 0.1
_WEIGHT_DECAY = 1e-4
# A template excerpt needs the weight of this many family-specific bigrams to count as a full match.
_MIN_EVIDENCE_WEIGHT = 6.0
_GRANT_NGRAMS = {tuple(phrase.split()) for phrase in GRANT_PHRASES}
_NEGATED_STATEMENTS = [
    re.sub(
        "|".join(GRANT_PHRASES),
        rf"{negation} \g<0>",
        statement,
        count=1,
        flags=re.IGNORECASE,
    )
    for statement, negation in product(STATEMENT_TEMPLATES, NEGATIONS)
]
_RESULT_SCHEMA = """
    n_paragraphs long, licence string, licences array<string>,
    notices array<struct<
        start: long, end: long, family: string, probability: double, similarity: double,
        confirmed: boolean
    >>
"""


class NgramVectorizer:
    """Maps word n-grams to feature indices, using a vocabulary built from the given texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        words = sorted(set(_tokenize(" ".join(texts))))
        self._numbers = {word: word_id for word_id, word in enumerate(words, 1)}
        self._keys = np.unique(
            np.concatenate([keys for _, keys in self._ngrams(texts)])
        )

    def __len__(self) -> int:
        return len(self._keys)

    def present_in(self, texts: Sequence[str]) -> SparseRows:
        """Encode texts as binary presence features, so that long texts do not dilute a notice."""
        rows, keys = map(np.concatenate, zip(*self._ngrams(texts)))
        feature_ids = np.searchsorted(self._keys, keys)
        is_known = self._keys.take(feature_ids, mode="clip") == keys
        counts = SparseRows.counting(rows[is_known], feature_ids[is_known], len(texts))
        return SparseRows(counts.bounds, counts.columns, np.ones(len(counts.columns)))

    def _ngrams(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the row indices and keys of n-grams of in-vocabulary words."""
        folded = fold(texts, letters_and_digits)
        word_ids = np.fromiter(
            map(self._numbers.get, str(folded).split(), repeat(0)), np.int64
        )
        row_offsets = np.searchsorted(folded.word_limits()[0], folded.bounds)
        starts = np.flatnonzero(word_ids)
        rows = np.searchsorted(row_offsets, starts, side="right") - 1
        keys = np.zeros_like(starts)
        for size in _NGRAM_SIZES:
            last_ids = word_ids.take(starts + size - 1, mode="clip")
            is_valid = (last_ids > 0) & (starts + size <= row_offsets[rows + 1])
            keys = (keys * (len(self._numbers) + 1) + last_ids)[is_valid]
            starts, rows = starts[is_valid], rows[is_valid]
            yield rows, keys


class Comparison(NamedTuple):
    """Match scores between a paragraph and the closest template of a family."""

    # Overlap from 0 to 1: containment of the template in the paragraph, or vice versa.
    similarity: float = 0.0
    # Shared bigrams, each weighted by the inverse of the number of families that use it.
    evidence: float = 0.0


class TemplateMatcher:
    """Matches paragraphs against each family's templates, stored as sets of word bigrams."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self._pairs = {
            name: list(map(_word_bigrams, texts)) for name, texts in templates.items()
        }
        family_counts = Counter(
            bigram for sets in self._pairs.values() for bigram in set().union(*sets)
        )
        # Downweight bigrams such as "licensed under", which say little about the family.
        self._weights = {bigram: 1 / count for bigram, count in family_counts.items()}
        common_bigrams = (
            bigram
            for bigram, count in family_counts.items()
            if 2 * count > len(templates)
        )
        self._usual_words = set(chain(*common_bigrams))

    def compare(self, paragraph: str, *families: str) -> Comparison:
        """Return the best match between the paragraph and the templates of the given families."""
        bigrams = _word_bigrams(paragraph)
        best = Comparison()
        paragraph_weight = max(self._weigh(bigrams), _MIN_EVIDENCE_WEIGHT)
        for template in (t for family in families for t in self._pairs[family]):
            overlap = self._weigh(template & bigrams)
            # The licence name dominates the weight of a short statement, but without a grant phrase
            # it is only a mention.
            lacks_grant = bigrams.isdisjoint(_GRANT_NGRAMS) and not template.isdisjoint(
                _GRANT_NGRAMS
            )
            if overlap > _MIN_EVIDENCE_WEIGHT * lacks_grant:
                similarity = overlap / min(self._weigh(template), paragraph_weight)
                best = max(best, Comparison(round(similarity, 6), round(overlap, 6)))
        return best

    def without(self, paragraph: str, family: str) -> str:
        """Remove words that match the family's bigrams, except words common to most families."""
        family_bigrams = set().union(*self._pairs[family])
        words = ["", *_tokenize(paragraph), ""]
        return " ".join(
            word
            for before, word, after in zip(words, words[1:], words[2:])
            if word in self._usual_words
            or not {(before, word), (word, after)} & family_bigrams
        )

    def _weigh(self, bigrams: set[tuple[str, str]]) -> float:
        return sum(map(self._weights.get, bigrams, repeat(1.0)))


@dataclass(frozen=True)
class LicenceModel:
    """A multinomial logistic regression and its template matcher. Class 0 is ``unknown``."""

    families: tuple[str, ...]
    features: NgramVectorizer
    weights: np.ndarray
    bias: np.ndarray
    templates: TemplateMatcher

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return the calibrated probability of each family for each paragraph."""
        return softmax(self.features.present_in(paragraphs) @ self.weights + self.bias)


def fit_licence_model(
    docs: DataFrame,
    text: str = "text",
    templates: Mapping[str, Sequence[str]] | None = None,
    max_background: int = 2000,
    examples_per_family: int = 300,
    seed: int = 0,
) -> LicenceModel:
    """Train a licence classifier on augmented templates, with corpus text as the ``unknown`` class.

    One line is sampled from each of at most ``max_background`` documents and used as a negative
    example, unless it resembles a template. Statements of fictitious licences are also labelled
    ``unknown``, as are negations and mentions of real ones. 20% of the examples are held out to
    calibrate the temperature and the ``unknown`` bias. Null and empty texts are ignored, lines of
    any length can be sampled, and the input may be empty.
    """
    lines = _sample_lines(docs.select(F.col(text).alias("text")), max_background)
    return _train(templates or standard_templates(), lines, examples_per_family, seed)


def _train(
    templates: Mapping[str, Sequence[str]],
    lines: list[str],
    examples_per_family: int,
    seed: int,
) -> LicenceModel:
    matcher = TemplateMatcher(templates)
    rng = Random(seed)
    background = [
        line for line in lines if matcher.compare(line, *templates).similarity < 0.5
    ]
    examples = list(_generate_examples(templates, background, examples_per_family, rng))
    rng.shuffle(examples)
    paragraphs, labels = zip(*examples)

    vectorizer = NgramVectorizer([*chain(*templates.values()), *_NEGATED_STATEMENTS])
    n_holdout = len(examples) // 5
    train_set = vectorizer.present_in(paragraphs[n_holdout:]), np.array(
        labels[n_holdout:]
    )
    weights, bias = _fit_logistic_regression(
        *train_set, (len(vectorizer), len(templates) + 1), seed
    )
    logits = vectorizer.present_in(paragraphs[:n_holdout]) @ weights + bias
    scale, shift = _calibrate(logits, np.array(labels[:n_holdout]))
    families = (UNKNOWN, *templates)
    return LicenceModel(
        families, vectorizer, weights * scale, bias * scale + shift, matcher
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    text: str = "text",
    paragraph: str = PARAGRAPH_PATTERN,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect licence notices by classifying every match of the ``paragraph`` regex.

    Adds these columns:

    - ``notices``: the paragraphs assigned a family with at least ``min_probability``, as zero-based,
      end-exclusive code point offsets. A notice is ``confirmed`` if its ``similarity`` to a template
      of that family is at least ``min_similarity``. The paragraph is then reclassified with that
      family's distinctive words removed, so it can produce several notices.
    - ``licences``: the sorted families of the confirmed notices
    - ``licence``: the family with the most confirmed evidence (the first on a tie), or ``unknown``
    - ``n_paragraphs``: the number of paragraphs

    A null or blank text has no paragraphs. All rows, including duplicates, and all other columns
    are preserved. Existing columns with these names are overwritten.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    pattern = re.compile(paragraph)

    def scan_batch(texts: pa.Array) -> list:
        return _scan(
            broadcast.value, as_strings(texts), pattern, min_probability, min_similarity
        )

    return with_arrow_columns(docs, [F.col(text)], scan_batch, _RESULT_SCHEMA)


def _scan(
    model: LicenceModel,
    texts: list[str],
    paragraph: re.Pattern,
    min_probability: float,
    min_similarity: float,
) -> list:
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in paragraph.finditer(text)
    ]
    notices = [[] for _ in texts]
    evidence = [Counter() for _ in texts]
    for index in np.flatnonzero(
        model.probabilities([m[0] for _, m in matches]).argmax(axis=1)
    ):
        row, match = matches[index]
        for family, probability, comparison in _predict_families(
            model, match[0], min_probability
        ):
            is_confirmed = comparison.similarity >= min_similarity
            notice = family, probability, comparison.similarity, is_confirmed
            notices[row].append((*match.span(), *notice))
            if not is_confirmed:
                break
            evidence[row][family] += comparison.evidence
    return [
        np.bincount(np.array([row for row, _ in matches], int), minlength=len(texts)),
        [max(by_family, key=by_family.get, default=UNKNOWN) for by_family in evidence],
        [sorted(by_family) for by_family in evidence],
        notices,
    ]


def _predict_families(
    model: LicenceModel, paragraph: str, min_probability: float
) -> Iterator[tuple[str, float, Comparison]]:
    """Repeatedly yield the most likely family, remove its words and reclassify the remainder."""
    seen = {UNKNOWN}
    while True:
        (probabilities,) = model.probabilities([paragraph])
        family = model.families[probabilities.argmax()]
        if family in seen or probabilities.max() < min_probability:
            return
        yield family, probabilities.max(), model.templates.compare(paragraph, family)
        seen.add(family)
        paragraph = model.templates.without(paragraph, family)


def _sample_lines(texts: DataFrame, sample_size: int) -> list[str]:
    lines = F.array_remove(F.split("text", "\n"), "")
    hashed_lines = F.transform(
        lines, lambda line: F.struct(F.xxhash64(line), line.alias("line"))
    )
    sampled = bounded_sample(
        texts, sample_size, F.array_min(hashed_lines)["line"].alias("line")
    )
    return sorted(row.line for row in sampled.collect() if row.line)


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    corpus_lines: list[str],
    count: int,
    rng: Random,
) -> Iterator[tuple[str, int]]:
    """Yield ``(paragraph, class index)`` training examples."""
    background = [
        *corpus_lines,
        *BACKGROUND_SENTENCES * (count // len(BACKGROUND_SENTENCES) + 1),
    ]

    def augment(template: str) -> str:
        words = template.split()
        if len(words) > 16 and rng.random() < 0.5:
            start = rng.randrange(len(words) - 10)
            words = words[start : start + rng.randint(10, 20)]
        if len(words) > 5 and rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice(["", "other"])
        before, after = (
            rng.choice(background) if rng.random() < 0.2 else "" for _ in "ab"
        )
        return " ".join([before, *words, after])

    yield from zip(background, repeat(0))
    fake_names = (
        "the Other License",
        "the Other Public License, version 2",
        "the GNU Other License",
        "other terms",
    )
    for _ in range(2 * count):
        yield augment(rng.choice(STATEMENT_TEMPLATES).format(rng.choice(fake_names))), 0
    prefix, _, suffix = STATEMENT_TEMPLATES[0].partition("{}")
    statements = (
        t for t in chain(*templates.values()) if t.startswith(prefix) and "(" not in t
    )
    names = [
        statement.removeprefix(prefix).removesuffix(suffix) for statement in statements
    ]
    for sentences, _ in product(
        (MENTION_TEMPLATES, _NEGATED_STATEMENTS), range(4 * count)
    ):
        yield rng.choice(sentences).format(rng.choice([*names, *fake_names])), 0
    name_pattern = re.compile(
        "|".join(map(re.escape, sorted(names, key=len, reverse=True))) or "(?!)"
    )
    passages = [
        t for t in chain(*templates.values()) if len(t) > 100 and name_pattern.search(t)
    ]
    for passage in rng.choices(passages, k=count) if passages else ():
        yield augment(name_pattern.sub(rng.choice(fake_names), passage)), 0
    for label, texts in enumerate(templates.values(), 1):
        other_bigrams = [
            _word_bigrams(t)
            for other in templates.values()
            if other != texts
            for t in other
        ]
        for template in rng.choices(texts, k=count):
            example = augment(template)
            # An excerpt that also occurs in another family would add label noise.
            is_ambiguous = any(
                map(
                    (_word_bigrams(example) & _word_bigrams(template)).issubset,
                    other_bigrams,
                )
            )
            yield template if is_ambiguous else example, label


def _fit_logistic_regression(
    features: SparseRows, labels: np.ndarray, shape: tuple[int, int], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros(shape, np.float32)
    bias = np.zeros(shape[1], np.float32)
    optimiser = Adam([weights, bias], _RATE, _STEPS)
    for batch in optimiser.batches(
        len(labels), _BATCH_SIZE, np.random.default_rng(seed)
    ):
        inputs = features.dense(batch, shape[0])
        logit_grads = softmax_gradient(inputs @ weights + bias, labels[batch])
        optimiser.descend(
            inputs.T @ logit_grads + _WEIGHT_DECAY * weights, logit_grads.sum(axis=0)
        )
    return weights, bias


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and the ``unknown`` class shift that maximise the likelihood."""

    def log_likelihood(params: tuple[float, np.ndarray]) -> float:
        probabilities = softmax(logits * params[0] + params[1])
        return np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).sum()

    shifts = np.linspace(-3, 3, 13)[:, None] * (np.arange(logits.shape[1]) == 0)
    return max(product(np.geomspace(0.25, 4, 17), shifts), key=log_likelihood)


def _tokenize(text: str) -> list[str]:
    return str(fold([text], letters_and_digits)).split()


def _word_bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(_tokenize(text)))
