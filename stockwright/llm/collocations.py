"""Collocation mining using merge joins over n-gram counts in suffix order, then prefix order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.llm.count_streams import merge_streams
from stockwright.llm.phrase_counts import count_phrases
from stockwright.operators.ranking import with_running_totals

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000
UNDETERMINED_LANGUAGE = "und"


def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
    top: int | None = 2000,
) -> DataFrame:
    """Return the ``top`` phrases per language, with columns lang, rank, phrase, a, l, r, n, score.

    Text is tokenized on spaces and tabs, and only A-Z are lowercased. Phrases never span a line
    break or any of ``.,;:!?``. A candidate has 2 to ``max_words`` words and occurs ``a`` times (at
    least ``min_count``) among the language's ``n`` words. Each two-way split, with part counts
    ``l`` and ``r``, scores ``floor(MAX_SCORE * a * a / (l * r))``. The lowest-scoring split is
    used, with ties going to the first. A candidate is dropped if a longer one accounts for at least
    ``subsumed_percent`` of its occurrences. Phrases are ranked by score, then count, then byte
    order. All counts are exact.

    Null text is treated as empty, long text is not truncated, and a null language becomes ``und``.
    Invalid UTF-8 is replaced with U+FFFD. Duplicate rows are counted again, other columns are
    ignored, and empty input yields no rows.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    texts = docs.select(F.col(text).alias("text"), language.alias("lang"))
    # Pruning by min_count is safe: every subphrase is at least as frequent as its candidate.
    counts = materialize(count_phrases(texts, max_words, min_count))
    by_suffix = merge_streams(
        _reverse_phrases(counts), max_words, "endings", "extended_left"
    )
    by_prefix = merge_streams(
        _reverse_phrases(by_suffix), max_words, "beginnings", "extended_right"
    )

    # Checking one-word extensions is enough, since longer ones cannot be more frequent.
    max_extension_count = _to_decimal(F.greatest("extended_left", "extended_right"))
    is_not_subsumed = (
        max_extension_count * 100 < _to_decimal(F.col("count")) * subsumed_percent
    )
    scored = by_prefix.filter(
        (F.size("words") > 1) & (is_not_subsumed | (max_extension_count == 0))
    ).select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        F.col("count").alias("a"),
        F.get("beginnings", 0).alias("n"),
        F.inline(F.array(_min_split_score())),
    )
    ranked = with_running_totals(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], F.lit(1)
    )
    top_phrases = ranked if top is None else ranked.filter(F.col("position") <= top)
    return top_phrases.selectExpr(
        "lang", "position AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _reverse_phrases(counts: DataFrame) -> DataFrame:
    return counts.withColumn("words", F.reverse("words"))


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, since products of counts can overflow 64 bits."""
    return count.cast("decimal(19, 0)")


def _min_split_score() -> Column:
    num_words = F.size("words")
    count = _to_decimal(F.col("count"))

    def score_split(prefix_length: Column) -> Column:
        left = F.col("beginnings")[prefix_length]
        right = F.col("endings")[num_words - prefix_length]
        score = F.call_function(
            "div", count * count * MAX_SCORE, _to_decimal(left) * _to_decimal(right)
        )
        return F.struct(
            score.alias("score"),
            prefix_length.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    return F.array_min(F.transform(F.sequence(F.lit(1), num_words - 1), score_split))
