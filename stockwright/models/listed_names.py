"""Suggest a product's name on the comparison site, using manual matches as training data.

The site's names are shortened product names. The model learns which words are retained, such as
brand, model and colour, and which are dropped. A listed name matches a product if it contains most
of the words expected to be retained, with rare words weighted highest. A product's rarest words
therefore serve as blocking keys, which limits the comparisons without missing any match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions.numbers import array_total
from stockwright.functions.text import UNICODE_WORD, null_to_empty, word_set
from stockwright.operators.relational import first_per_key, skew_join

# Words with fewer occurrences are scored by word shape, as are unseen ones like new model numbers.
MIN_OCCURRENCES = 3
MIN_CONFIDENCE = 0.75
# Minimum share of a product's words, weighted by rarity, that a listed name must contain.
MIN_RARE_SHARE = 0.5
# Penalty for a word that appears only in the listed name; a missing word costs up to 1.
EXTRA_WORD_PENALTY = 0.5


def fit(products: DataFrame) -> DataFrame:
    """Estimate the probability that each product name ``term`` is retained in the comparison name.

    A term is a word, or the shape of a rare word: 'ab123' has the shape '?aa999'.
    """
    labelled_words = products.filter(F.col("comparison_name") != "").select(
        word_set("comparison_name", UNICODE_WORD).alias("listed"),
        F.explode(word_set("product_name", UNICODE_WORD)).alias("word"),
    )
    word_counts = labelled_words.groupBy("word").agg(
        F.count("*").alias("seen"),
        F.expr("count_if(array_contains(listed, word)) AS carried"),
    )
    term = F.when(F.col("seen") >= MIN_OCCURRENCES, F.col("word")).otherwise(
        _word_shape("word")
    )
    smoothed_prob = F.expr("(sum(carried) + 0.5D) / (sum(seen) + 1)")
    return word_counts.groupBy(term.alias("term")).agg(smoothed_prob.alias("chance"))


def suggest_comparison_names(
    products: DataFrame, listing_offers: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the best-matching listed name for each product without a comparison name.

    ``confidence`` ranges from 0 to 1, and is 1 for identical word sets of any size. To support
    manual review, the result includes the site's lowest price and ``name_in_use``, which is true
    when another product already has the name.
    """
    unnamed_products = products.filter(null_to_empty("comparison_name") == "")
    listed_names = materialize(_get_listing_word_sets(listing_offers))
    listed_words = listed_names.withColumn("word", F.explode("words"))
    scored_products = _score_words(
        unnamed_products, model, listed_words.groupBy("word").count()
    )
    matches = _score_candidate_pairs(
        skew_join(_explode_blocking_words(scored_products), listed_words, "word")
    )
    best_matches = first_per_key(
        matches, ["code"], [F.desc("confidence"), "suggested_name"]
    )
    names_in_use = products.selectExpr(
        "comparison_name AS suggested_name", "true AS in_use"
    ).distinct()
    return (
        skew_join(best_matches, names_in_use, "suggested_name", "left")
        .join(unnamed_products, "code")
        .select(
            "code",
            "product_name",
            "suggested_name",
            "confidence",
            "retail_price",
            "lowest_price",
            "shop_count",
            F.isnotnull("in_use").alias("name_in_use"),
        )
    )


def _word_shape(word: str) -> Column:
    letters_masked = F.regexp_replace(word, r"\p{L}", "a")
    return F.concat(F.lit("?"), F.regexp_replace(letters_masked, r"\p{N}", "9"))


def _score_words(
    products: DataFrame, model: DataFrame, listing_counts: DataFrame
) -> DataFrame:
    """Collect each product's words, rarest first, with their ``chance`` and ``weight``."""
    words = products.select(
        "code", F.explode(word_set("product_name", UNICODE_WORD)).alias("word")
    )
    word_stats = model.toDF("word", "of_word").join(
        listing_counts.toDF("word", "listings"), "word", "full"
    )
    with_shapes = skew_join(words, word_stats, "word", "left").withColumn(
        "shape", _word_shape("word")
    )
    scored_words = skew_join(
        with_shapes, model.toDF("shape", "of_shape"), "shape", "left"
    ).selectExpr(
        "code",
        "word",
        "greatest(listings, 1) AS n",
        "coalesce(of_word, of_shape, 0.5) AS chance",
    )
    entry = F.expr("struct(n, word, chance, chance / sqrt(n) AS weight)")
    return scored_words.groupBy("code").agg(
        F.sort_array(F.collect_list(entry)).alias("rated")
    )


def _explode_blocking_words(products: DataFrame) -> DataFrame:
    """Explode each product's rarest words as blocking keys. Any match contains at least one."""
    weights = F.col("rated.weight")

    def is_blocking_word(_: Column, index: Column) -> Column:
        remaining_weight = array_total(F.slice(weights, index + 1, F.size(weights)))
        return remaining_weight >= MIN_RARE_SHARE * array_total(weights)

    return products.withColumn(
        "word", F.explode(F.filter("rated.word", is_blocking_word))
    )


def _score_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the (product, listed name) pairs that match, with their ``confidence``."""
    shared_words = F.filter(
        "rated", lambda entry: F.array_contains("words", entry["word"])
    )
    expected_score = array_total("rated.chance")
    matched_score = array_total("shared.chance")
    extra_count = F.size("words") - F.size("shared")
    # A substitution, such as a different colour, costs more than a missing plus an extra word.
    substitution_penalty = F.least(expected_score - matched_score, extra_count)
    confidence = F.round(
        matched_score
        / (expected_score + EXTRA_WORD_PENALTY * extra_count + substitution_penalty),
        6,
    )
    return (
        pairs.withColumn("shared", shared_words)
        .filter(
            array_total("shared.weight") >= MIN_RARE_SHARE * array_total("rated.weight")
        )
        .withColumn("confidence", confidence)
        .select("code", "suggested_name", "lowest_price", "shop_count", "confidence")
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )


def _get_listing_word_sets(listing_offers: DataFrame) -> DataFrame:
    """Deduplicate listed names by their set of ``words``, keeping the most common spelling."""
    offers_with_words = listing_offers.filter(F.col("listed_name").rlike(UNICODE_WORD))
    name_stats = offers_with_words.groupBy(
        F.col("listed_name").alias("suggested_name")
    ).agg(F.count("*").alias("shop_count"), F.min("price").alias("lowest_price"))
    tokenized = name_stats.withColumn(
        "words", F.sort_array(word_set("suggested_name", UNICODE_WORD))
    )
    return first_per_key(tokenized, ["words"], [F.desc("shop_count"), "suggested_name"])
