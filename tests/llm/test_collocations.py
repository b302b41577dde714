"""Test collocation mining against a reference implementation. Texts other than the sample data are synthetic."""

import re
from collections import Counter
from importlib.resources import files
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from stockwright.llm import collocations, jobs, phrase_counts
from stockwright.llm.collocations import mine_collocations
from stockwright.llm.count_streams import merge_streams
from stockwright.session import configured
from tests.llm.support import create_df
from tests.support import plan_of, collect_tuples, sample

SCHEMA = "text string, lang string"
COUNT_SCHEMA = "lang string, words array<string>, count long"
# Use many small range partitions and Arrow batches to force cursors across their boundaries.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for text, lang in rows:
        lowered = (text or "").encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows, max_words=3, min_count=10, top=2000):
    counts = reference_ngram_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), longer_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * longer_count >= 50 * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
        )
        score = 10**6 * count * count // (left * right)
        scored.append((lang, -score, -count, " ".join(words).encode(), left, right))
    ranks, ranked = Counter(), []
    for lang, score, count, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        metrics = -count, left, right, counts[lang, ()], -score
        ranked.append((lang, ranks[lang], phrase.decode(), *metrics))
    return [row for row in ranked if row[1] <= top]


def generate_skewed_text(rng, n_words):
    """Generate text where one word makes up a third of the total, with fixed phrases and unusual characters."""
    choices = [
        *["the"] * 9,
        "The",
        "a",
        "a\x01",
        "a!b",
        "É",
        "é",
        "\U0001f600",
        "\uffee",
        "x\u00a0y",
        "\t",
        "new york",
        "new york city hall",
        "ad hoc.",
        "\r\n",
        "of",
        "of course not",
        "\x0b",
        "a a a",
    ]
    return " ".join(rng.choices(choices, k=n_words))


@pytest.mark.parametrize(("max_words", "conf"), [(3, {}), (4, MANY_PARTITIONS_CONF)])
def test_matches_reference_on_edge_case_texts(spark, max_words, conf):
    rng = Random(1)
    rows = [
        (generate_skewed_text(rng, 60), rng.choice(["en", "en", "", None, "und"]))
        for _ in range(60)
    ]
    rows += [
        (None, "en"),
        ("", "xx"),
        (" . ", None),
        (generate_skewed_text(rng, 3000), "long"),
        *rows[:5],
    ]
    docs_df = create_df(
        spark, [(*row, 1, 2) for row in rows], f"{SCHEMA}, count int, words int"
    )
    with configured(spark, conf):
        actual = collect_tuples(
            mine_collocations(docs_df, max_words=max_words, min_count=4, top=150)
        )
    assert actual == reference_collocations(rows, max_words, min_count=4, top=150)
    assert {row[0] for row in actual} == {"", "en", "long", "und"}


def test_counts_are_independent_of_sharding_and_merging(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_MERGE_ENTRIES", 10)
    rows = [
        (generate_skewed_text(Random(n), 200_000 if n == 0 else 50), "en")
        for n in range(100)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        counts_df = phrase_counts.count_phrases(
            create_df(spark, rows, SCHEMA), 3, 1, shard_bytes=200_000
        )
        actual = [
            ((lang, tuple(words)), count) for lang, words, count in counts_df.collect()
        ]
    assert sorted(actual) == sorted(reference_ngram_counts(rows, 3).items())


@pytest.mark.parametrize(("max_fan_out", "passes"), [(6, 2), (3, 3)])
def test_multi_pass_merge_matches_reference_counts(
    spark, monkeypatch, max_fan_out, passes
):
    monkeypatch.setattr(phrase_counts, "_MERGE_ENTRIES", 200)
    rows = [
        (generate_skewed_text(Random(n), 300), "de" if n % 3 else "en")
        for n in range(60)
    ]
    shard_bytes = sum(len(text.encode()) for text, _ in rows) // 20
    texts_df = create_df(spark, [*rows, (None, "en"), ("", "xx")], SCHEMA).repartition(
        11
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        counts_df = phrase_counts.count_phrases(
            texts_df, 3, 2, shard_bytes, max_fan_out
        )
        assert plan_of(counts_df).count("FlatMapGroupsInArrow") >= passes
        actual = [
            ((lang, tuple(words)), count) for lang, words, count in counts_df.collect()
        ]
    # A phrase that occurs once in each of two tasks must not be filtered out by any pass.
    assert sorted(actual) == sorted(
        item for item in reference_ngram_counts(rows, 3).items() if item[1] >= 2
    )


@pytest.mark.parametrize(
    ("shards", "expected"),
    [
        (1, (1, 1)),
        (1000, (1, 1000)),
        (1001, (2, 32)),
        (10**6, (2, 1000)),
        (10**9, (3, 1000)),
    ],
)
def test_merge_passes_respect_max_fan_out(shards, expected):
    assert phrase_counts.plan_merge_passes(shards, 1000) == expected


def test_skewed_prefix_is_merged_across_partitions_without_hash_join(spark):
    rows = [("en", [], 10**6), ("en", ["the"], 9000), ("en", ["zebra"], 5)]
    rows += [("en", ["the", f"w{n:03d}"], 700 if n == 400 else 10) for n in range(600)]
    with configured(spark, MANY_PARTITIONS_CONF):
        merged_df = merge_streams(
            create_df(spark, rows, COUNT_SCHEMA), 2, "beginnings", "extension"
        )
        merged_rows = merged_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in merged_rows).values()) < 60
    assert "Join" not in plan_of(merged_df) and "hashpartitioning" not in plan_of(
        merged_df
    )
    assert Counter((tuple(row.beginnings), row.extension) for row in merged_rows) == {
        ((), 9000): 1,
        ((10**6,), 700): 1,
        ((10**6,), 0): 1,
        ((10**6, 9000), 0): 600,
    }


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    count = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 10**14 - 3
    rows = [
        ("en", [], 10**15),
        ("en", ["a"], left),
        ("en", ["b"], right),
        ("en", ["a", "b"], count),
    ]
    rows += [("en", ["c"], count + 1), ("en", ["d"], count), ("en", ["c", "d"], count)]
    monkeypatch.setattr(
        collocations, "count_phrases", lambda *_: create_df(spark, rows, COUNT_SCHEMA)
    )
    assert collect_tuples(
        mine_collocations(create_df(spark, [], SCHEMA)), "phrase", "score"
    ) == [
        ("a b", 10**6 * count * count // (left * right)),
        ("c d", 999_999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(create_df(spark, [], SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(sample("sf0.01/documents.parquet")).to_view("documents")
        reference = connection.sql(
            (files("stockwright.llm") / "phrase_collocations.sql").read_text()
        )
        columns = reference.columns
        expected = sorted(reference.fetchall())
    result_df = jobs.phrase_collocations(spark, sample("sf0.01"))
    assert result_df.columns == columns and collect_tuples(result_df) == expected != []
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
