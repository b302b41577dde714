"""An exact join on the Jaccard similarity of word sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators.relational import skew_join
from stockwright.session import run_concurrently


def similarity_join(
    left: DataFrame, right: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Join rows with the same ``key`` whose ``words`` have a ``similarity`` of at least ``threshold``.

    On both sides ``words`` is a ``word_set_key``, so each distinct set is matched once regardless
    of how many rows share it. Candidates come from prefix filtering (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008): two similar sets must share one of their
    rarest words. Frequent words therefore generate no candidates, with no false negatives.
    """
    left, right = run_concurrently(left.sparkSession, materialize, [left, right])
    word_sets = (
        left.select(key, "words", F.lit(True).alias("is_left"))
        .unionByName(right.select(key, "words", F.lit(False).alias("is_left")))
        .filter("words != ''")
        .distinct()
    )
    prefixes = materialize(_rank_words(word_sets, key).filter(_is_in_prefix(threshold)))

    # The smaller of two similar sets has a higher overlap ratio, so a shorter prefix is sufficient.
    short_prefixes = prefixes.filter(
        _is_in_prefix(2 * threshold / (1 + threshold))
    ).selectExpr(
        key, "word", "NOT is_left AS is_left", "words AS other", "size AS other_size"
    )
    overlap = F.size(F.array_intersect(F.split("words", " "), F.split("other", " ")))
    similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
    pairs = (
        skew_join(prefixes, short_prefixes, [key, "word", "is_left"])
        .filter((F.col("other_size") <= F.col("size")) & (similarity >= threshold))
        .select(
            key,
            F.expr("IF(is_left, words, other)").alias("words"),
            F.expr("IF(is_left, other, words)").alias("right_words"),
            similarity.alias("similarity"),
        )
        .distinct()
    )
    left_matches = skew_join(left, pairs, [key, "words"])
    right_rows = right.withColumnRenamed("words", "right_words")
    return skew_join(left_matches, right_rows, [key, "right_words"]).drop(
        "words", "right_words"
    )


def _rank_words(word_sets: DataFrame, key: str) -> DataFrame:
    """Explode each set into words, adding the set ``size`` and each word's ``rank``, rarest first."""
    word_array = F.split("words", " ")
    words = word_sets.select(
        "*", F.size(word_array).alias("size"), F.explode(word_array).alias("word")
    )
    with_counts = skew_join(words, words.groupBy(key, "word").count(), [key, "word"])
    frequency_window = Window.partitionBy("words", key, "is_left").orderBy(
        "count", "word"
    )
    return with_counts.withColumn("rank", F.row_number().over(frequency_window)).drop(
        "count"
    )


def _is_in_prefix(min_overlap_ratio: float) -> Column:
    """Check whether a word is in the prefix that any set with this overlap ratio must intersect."""
    # The epsilon stops floating-point error from rounding an integral product up.
    size = F.col("size")
    return F.col("rank") <= size - F.ceil(size * min_overlap_ratio - 1e-9) + 1
