"""Test benchmark contamination detection against a brute-force sliding-window search."""

import hashlib
import pickle
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwright.llm import jobs
from stockwright.llm.decontamination import WindowIndex, find_contamination
from stockwright.llm.word_automaton import WordAutomaton
from tests.llm.support import (
    create_documents_df,
    collect_sorted,
    generate_text,
    load_sample_table,
    create_df,
)
from tests.support import plan_of, collect_tuples, sample

ITEM_SCHEMA = "item_id long, question string, answer string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(texts, items):
    item_ids_by_window = {}
    for item_id, *fields in items:
        for words in filter(None, map(words_of, fields)):
            for start in range(max(len(words) - 9, 1)):
                item_ids_by_window.setdefault(words[start : start + 10], set()).add(
                    item_id
                )
    window_sizes = set(map(len, item_ids_by_window))
    for words in map(words_of, texts):
        matched_positions, matched_item_ids = set(), set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids - {None})
        yield len(words), len(matched_positions), sorted(map(str, matched_item_ids))


def test_hits_match_brute_force_search(spark):
    rng = Random(1)
    first, second, third = (generate_text(rng, 30) for _ in range(3))
    items = [
        (10, first, "Forty-two É"),
        (9, first[20:], None),
        (9, second, ""),
        (2, "?!", third),
        (None, "nameless item", None),
        (3, "ha ha", "ha ha"),
    ]
    nine_words, ten_words = (" ".join(second.split()[5 : 5 + size]) for size in (9, 10))
    texts = [
        None,
        "",
        "...",
        first,
        nine_words,
        ten_words,
        f"x{ten_words}",
        f"{ten_words}é",
        ten_words.upper().replace(" ", "_\n"),
        "FORTY two É",
        "forty two é",
        "a nameless item",
        "ha",
        "ha",
        "ha ha ha, ha\xa0ha",
        f"{generate_text(rng, 80_000)} {third} {second} gap {first}",
    ]
    input_dfs = create_documents_df(spark, texts), create_df(spark, items, ITEM_SCHEMA)
    rows = collect_sorted(find_contamination(*input_dfs))
    expected = list(reference_contamination(texts, items))
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected
    assert all(row.contaminated == (row.n_hit > 0) for row in rows)
    assert [texts[-1][start:end] for start, end in rows[-1].spans] == [
        f"{third} {second}",
        first,
    ]


@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=5), max_size=8),
    st.integers(0, 400),
)
@settings(deadline=None)
def test_automaton_finds_nested_and_overlapping_patterns(patterns, size):
    words = np.array(sum(patterns, []), int)
    lengths = np.array(list(map(len, patterns)), int)
    text = np.random.default_rng(size).integers(0, words.max(initial=0) + 1, size)
    end_positions, match_lengths, _ = WordAutomaton(
        words, np.cumsum(lengths) - lengths, lengths
    ).matches(text)
    assert sorted(zip(end_positions - match_lengths + 1, match_lengths)) == [
        (start, length)
        for start in range(size)
        for length in range(1, min(5, size - start) + 1)
        if text[start : start + length].tolist() in patterns
    ]


def test_large_benchmark_uses_one_automaton_and_one_scan(spark):
    rng = Random(2)
    items = [(item_id, generate_text(rng, 60), None) for item_id in range(12_000)]
    texts = [
        f"{generate_text(rng, 30)} {items[n * 397][1][n:][:200]} kalo"
        for n in range(30)
    ]
    assert sum(len(question) for _, question, _ in items) > 5_000_000
    docs_df = create_documents_df(spark, texts)
    benchmark_df = create_df(spark, items, ITEM_SCHEMA)

    result_df = find_contamination(docs_df, benchmark_df)
    expected = list(reference_contamination(texts, items))
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in collect_sorted(result_df)
    ] == expected
    assert plan_of(result_df).count("EvalPython") == 1 and "Exchange" not in plan_of(
        result_df
    )
    index = WindowIndex(
        benchmark_df.selectExpr("question AS text", "item_id").toArrow(), 10
    )
    assert len(pickle.dumps(index)) < 100_000_000
    with pytest.raises(ValueError, match="max_automaton_bytes"):
        find_contamination(docs_df, benchmark_df, max_automaton_bytes=100_000_000)


def test_spans_are_offsets_into_original_text(spark):
    texts = ["😀😀 --  What,\tIS  it?! no; what is it", "what is it"]
    benchmark_df = create_df(spark, [(1, "what is it", "")], ITEM_SCHEMA)
    result_df = find_contamination(create_documents_df(spark, texts), benchmark_df)
    passages = [
        [row.text[start:end] for start, end in row.spans]
        for row in collect_sorted(result_df)
    ]
    assert passages == [["What,\tIS  it", "what is it"], ["what is it"]]


def test_handles_duplicates_column_name_collisions_and_empty_input(spark):
    docs_df = create_df(spark, [(None, "a b")] * 2, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["spans", "n_hit", "result"], F.lit("own"))
    )
    benchmark_df = create_df(spark, [(1, "b", "b")] * 2, ITEM_SCHEMA)
    assert (
        collect_tuples(find_contamination(docs_df, benchmark_df), "n_hit", "item_ids")
        == [(1, ["1"])] * 2
    )
    assert (
        collect_tuples(
            find_contamination(docs_df, benchmark_df.limit(0)), "n_hit", "result"
        )
        == [(0, "own")] * 2
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_job_matches_brute_force_search_on_sample_documents(spark):
    texts = [
        row.text
        for row in collect_sorted(load_sample_table(spark, "sf0.01", "documents"))
    ]
    reference = reference_contamination(
        texts, load_sample_table(spark, "sf0.01", "benchmark").collect()
    )
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in reference
    ]
    rows = collect_sorted(jobs.benchmark_contamination(spark, sample("sf0.01")))
    assert [row[1:6] for row in rows] == expected and any(
        row.contaminated for row in rows
    )
