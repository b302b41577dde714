"""Tests for the language, toxicity and licence classifiers. Texts, insults and copyright holders are synthetic."""

import math
import re
import textwrap
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.llm import folding, jobs
from stockwright.llm.language import fit_language_model, identify_languages
from stockwright.llm.learning import bounded_sample
from stockwright.llm.licence_notices import FAMILIES, standard_templates
from stockwright.llm.licences import fit_licence_model, scan_licences
from stockwright.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    create_documents_df,
    collect_sorted,
    generate_text,
    load_sample_table,
    create_df,
)
from tests.support import collect_tuples, sample


def test_ngrams_span_window_boundaries_but_not_text_boundaries(monkeypatch):
    texts = ["Ab, ab  abé!", "", "b😀a ab", "?"]
    normalized = folding.fold(texts, folding.letters_and_digits)
    assert str(normalized) == " ab ab abé \n \n b a ab \n \n"
    monkeypatch.setattr(folding, "_WINDOW", 5)
    actual = Counter(
        pair
        for chunk in normalized.character_ngrams((1, 3), 30)
        for pair in zip(*chunk)
    )
    expected = Counter(
        (row, line[start : start + size])
        for row, line in enumerate(str(normalized).split("\n"))
        for size in (1, 3)
        for start in range(len(line) - size + 1)
    )
    assert sorted((row, n) for (row, _), n in actual.items()) == sorted(
        (row, n) for (row, _), n in expected.items()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_tuples(bounded_sample(spark.range(0, 5000, 1, n), 100, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(30), 100, "id").count() == 30


@pytest.fixture(scope="module")
def languages(spark):
    rng = Random(1)
    rows = [(generate_text(rng, 40, lang), lang) for lang in ["aa"] * 30 + ["bb"] * 3]
    edge_cases = [(None, "cc"), ("zzz", None), ("", "aa")]
    return fit_language_model(
        create_df(spark, rows + edge_cases, "text string, lang string")
    )


def test_language_prediction_uses_full_text_and_requires_a_letter(spark, languages):
    rng = Random(2)
    mostly_bb = f"{generate_text(rng, 30_000)} {generate_text(rng, 90_000, 'bb')}"
    texts = ["Kalo MITU!", "özgü", mostly_bb, None, "", "12 😀 _", "Ж"]
    rows = collect_sorted(
        identify_languages(create_documents_df(spark, texts), languages)
    )
    assert languages.languages == ("aa", "bb")
    assert [row.lang_pred for row in rows] == [
        "aa",
        "bb",
        "bb",
        "und",
        "und",
        "und",
        "aa",
    ]
    assert [row.score for row in rows[3:6]] == [0, 0, 0]
    assert all(0.9 < row.score <= 1 for row in rows[:3])


def test_unseen_script_lowers_score_by_its_share_of_the_text(spark, languages):
    unseen_script_texts = [
        "Сегодня совершенно безоблачная погода",
        "今日はとても良い天気です",
    ]
    mixed_text = f"{generate_text(Random(6), 200)} {unseen_script_texts[0]}"
    docs_df = create_documents_df(spark, [*unseen_script_texts, mixed_text])
    *unseen_script_rows, mixed_row = collect_sorted(
        identify_languages(docs_df, languages)
    )
    assert all(
        row.lang_pred in languages.languages and row.score < 0.25
        for row in unseen_script_rows
    )
    assert mixed_row.lang_pred == "aa" and 0.95 < mixed_row.score < 1


def test_language_score_matches_reference_posterior(spark):
    def ngrams(text):
        sizes, padded = (1, 2, 3), f" {text} "
        return [
            padded[start : start + n]
            for n in sizes
            for start in range(len(padded) - n + 1)
        ]

    texts = {"x": "abab aab", "y": "bba abb b"}
    counts = [Counter(ngrams(text)) for text in texts.values()]
    likelihoods = [
        math.prod(
            (lang_counts[ngram] + 0.5) / (lang_counts.total() + 2**15)
            for ngram in ngrams("ab")
        )
        ** (1 / 3)
        for lang_counts in counts
    ]
    model = fit_language_model(
        create_df(spark, texts.items(), "lang string, text string")
    )
    row = identify_languages(create_documents_df(spark, ["ab"]), model).first()
    assert (row.lang_pred, row.score) == (
        "x",
        pytest.approx(likelihoods[0] / sum(likelihoods), abs=1e-4),
    )


def test_handles_tied_languages_and_untrained_models(spark):
    tied_df = create_df(
        spark, [("kalo", "y"), ("kalo", "x")], "text string, lang string"
    )
    docs_df = create_documents_df(spark, ["kalo"])
    assert identify_languages(docs_df, fit_language_model(tied_df)).first()[2:] == (
        "x",
        0.5,
    )
    assert identify_languages(docs_df, fit_language_model(tied_df.limit(0))).first()[
        2:
    ] == ("und", 0)
    with pytest.raises(ValueError, match="hash bits"):
        fit_language_model(tied_df, hash_bits=24)


def test_language_accuracy_on_held_out_documents(spark):
    predictions_df = jobs.language_predictions(spark, sample("sf0.01")).filter(
        "held_out"
    )
    rows = predictions_df.join(
        load_sample_table(spark, "sf0.01", "documents"), "doc_id"
    ).collect()
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(3)
    insults = ["blockhead", "nincompoop", "dunderpate"]
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(insults) * (n % 4 == 0)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_cases = [(0, 1), (400, 0), (None, 1), (999, 1), (1, None), (2, 7)]
    return fit_toxicity_model(
        create_documents_df(spark, [*texts, None]),
        create_df(spark, labels + edge_cases, "doc_id long, toxic int"),
    )


def test_flags_unseen_misspellings_as_toxic_but_not_clean_texts(spark, toxicity):
    rng = Random(4)
    toxic = [
        f"{generate_text(rng, 20)} {insult}"
        for insult in ("BLOCKHEAD!", "blokhead", "nincompooop")
    ]
    toxic.append(generate_text(rng, 60_000) + " dunderpate" * 3000)
    clean = [generate_text(rng, 20), generate_text(rng, 60_000), None, "", "?!"]
    rows = collect_sorted(
        score_toxicity(create_documents_df(spark, toxic + clean), toxicity)
    )
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= row.score <= 1 for row in rows)


def test_toxicity_score_is_softmax_over_mean_subword_embedding(spark, toxicity):
    def reference_score(text):
        embedding_ids = []
        for word in re.findall(r"[^\W_]+", text.lower()):
            for start in range(len(word) + 2):
                hash_state = 0
                for size, character in enumerate(f" {word} "[start : start + 6], 1):
                    hash_state = (
                        (hash_state ^ hash_state >> 15 ^ ord(character))
                        * 0x9E3779B1
                        % 2**32
                    )
                    embedding_ids += [toxicity.vector_numbers[hash_state >> 10]] * (
                        size >= 3
                    )
        mean_embedding = toxicity.embeddings[embedding_ids].mean(axis=0)
        clean_logit, toxic_logit = (
            mean_embedding @ toxicity.output_weights + toxicity.output_bias
        )
        return 1 / (1 + math.exp(clean_logit - toxic_logit))

    texts = [f"{generate_text(Random(n), n)} Blok-head, é" for n in (5, 40, 300)]
    rows = collect_sorted(score_toxicity(create_documents_df(spark, texts), toxicity))
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_learns_every_insult_in_a_large_vocabulary(spark):
    rng = Random(7)
    insults = ["".join(rng.choices("bcdfghjpqwxyz", k=9)) for _ in range(200)]
    texts = [
        f"{generate_text(rng, 30)} {insults[n // 2 % 200] * (n % 2)}"
        for n in range(8000)
    ]
    labels_df = create_df(
        spark, [(n, n % 2) for n in range(8000)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(create_documents_df(spark, texts), labels_df)
    assert (
        model.predict([f"{generate_text(rng, 30)} {insult}" for insult in insults])
        >= 0.3
    ).all()
    assert (model.predict([generate_text(rng, 30) for _ in insults]) < 0.3).all()


def test_conflicting_labels_resolve_to_clean(spark):
    docs_df = create_documents_df(spark, ["blockhead"])
    model = fit_toxicity_model(
        docs_df, create_df(spark, [(0, 1), (0, 0)], "doc_id long, toxic int")
    )
    assert model.predict(["blockhead"]).tolist() == [0]


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.language_predictions])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job):
    held_out = "crc32(string(doc_id)) % 4 = 2"
    for table, column, wrong_label in [
        ("documents", "lang", "'zz'"),
        ("labels", "toxic", "1 - toxic"),
    ]:
        corrupted_column = F.expr(f"IF({held_out}, {wrong_label}, {column})")
        corrupted_df = load_sample_table(spark, "sf0.001", table).withColumn(
            column, corrupted_column
        )
        corrupted_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert collect_tuples(job(spark, str(tmp_path))) == collect_tuples(
        job(spark, sample("sf0.001"))
    )


def test_model_without_labels_predicts_clean(spark):
    docs_df = create_documents_df(spark, ["blockhead", None])
    model = fit_toxicity_model(docs_df, create_df(spark, [], "doc_id long, toxic int"))
    assert collect_tuples(score_toxicity(docs_df, model), "score", "predicted") == [
        (0, 0),
        (0, 0),
    ]


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    scored_df = jobs.toxicity_scores(spark, sample("sf0.1")).filter("held_out")
    joined_df = scored_df.join(load_sample_table(spark, "sf0.1", "labels"), "doc_id")
    confusion_matrix = Counter(collect_tuples(joined_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


@pytest.fixture(scope="module")
def licences(spark):
    rng = Random(5)
    texts = [generate_text(rng, 30) for _ in range(200)] + [
        None,
        "",
        "Released under the MIT License.",
    ]
    return fit_licence_model(create_documents_df(spark, texts))


def test_classifies_every_template_as_its_family(spark, licences):
    cases = [
        (text, family)
        for family, texts in standard_templates().items()
        for text in texts
    ]
    scanned_df = scan_licences(
        create_df(spark, cases, "text string, family string"), licences
    )
    assert (
        collect_tuples(scanned_df.filter("licence != family"), "text", "licence") == []
    )


def test_detects_paraphrased_notices_and_ignores_hard_negatives(spark, licences):
    cases = {
        "// Copyright 2020 Quill & Co. ALL RIGHTS RESERVED": "proprietary",
        "This project is licensed under the MIT license - see the file for details": "MIT",
        "* it under the terms of the GNU Lesser General Public License as published by": "LGPL",
        "Photo by A. Quill, licensed under CC BY-SA 4.0": "CC-BY-SA",
        "# SPDX-License-Identifier: Apache-2.0": "Apache",
        "Released under the Quill Community License, version 3.": "unknown",
        "Her fishing license was granted under the old rules.": "unknown",
        "The general public has reserved all tickets for the new version.": "unknown",
        "MIT and Apache are names that come up in any talk on the license question.": "unknown",
    }
    rows = collect_sorted(scan_licences(create_documents_df(spark, cases), licences))
    assert {row.text: row.licence for row in rows} == cases


def test_wrapped_and_commented_notices_match_only_their_family(spark, licences):
    cases = [
        (
            textwrap.fill(text, width, initial_indent=prefix, subsequent_indent=prefix),
            family,
        )
        for family, texts in standard_templates().items()
        for text in texts
        for width, prefix in ((60, "# "), (72, " * "), (80, ""))
    ]
    scanned_df = scan_licences(
        create_df(spark, cases, "text string, family string"), licences
    )
    assert (
        collect_tuples(
            scanned_df.filter("licences != array(family)"), "text", "licences"
        )
        == []
    )


def test_handles_negation_dual_licensing_and_ties(spark, licences):
    mit, isc = (f"Licensed under the {name} License.\n" for name in ("MIT", "ISC"))
    cases = {
        "This project is licensed under the MIT\nLicense.": ("MIT", ["MIT"]),
        "Copyright 2020 Quill. All rights\r\nreserved.": (
            "proprietary",
            ["proprietary"],
        ),
        "This file is NOT licensed under the MIT License.": ("unknown", []),
        "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.": (
            "Apache",
            ["Apache", "MIT"],
        ),
        f"Copyright Quill. All rights reserved. {mit}": ("MIT", ["MIT", "proprietary"]),
        mit + isc: ("MIT", ["ISC", "MIT"]),
        isc + mit: ("ISC", ["ISC", "MIT"]),
        isc + mit + mit: ("MIT", ["ISC", "MIT"]),
    }
    rows = collect_sorted(scan_licences(create_documents_df(spark, cases), licences))
    assert {row.text: (row.licence, row.licences) for row in rows} == cases


def test_classifies_full_licence_texts_that_mention_other_licences(spark, licences):
    licence_dir = Path("/usr/share/common-licenses")
    expected = {
        "GPL-2": "GPL",
        "GPL-3": "GPL",
        "LGPL-2": "LGPL",
        "LGPL-2.1": "LGPL",
        "LGPL-3": "LGPL",
        "BSD": "BSD",
        "Apache-2.0": "Apache",
        "MPL-1.1": "MPL",
        "MPL-2.0": "MPL",
        "GFDL-1.2": "unknown",
        "GFDL-1.3": "unknown",
        "Artistic": "unknown",
    }
    if not all((licence_dir / name).exists() for name in expected):
        pytest.skip("this system does not have the licence texts")
    docs_df = create_documents_df(
        spark, [(licence_dir / name).read_text() for name in expected]
    )
    actual = [row.licence for row in collect_sorted(scan_licences(docs_df, licences))]
    assert dict(zip(expected, actual)) == expected


def test_confidence_is_calibrated_on_unseen_phrasings(licences):
    positive_templates = (
        "Our code is released under {}, see above.",
        "Quill is available under {} for now.",
    )
    negative_templates = (
        "Quill is not released under {} yet.",
        "I read an essay about {} on the train.",
    )
    cases = [
        (template.format(name), family if template in positive_templates else "unknown")
        for family, (names, *_) in FAMILIES.items()
        for name in names
        for template in (*positive_templates, *negative_templates)
    ]
    probabilities = licences.probabilities([text for text, _ in cases])
    predictions = [licences.families[index] for index in probabilities.argmax(axis=1)]
    accuracy = np.mean(
        [prediction == family for prediction, (_, family) in zip(predictions, cases)]
    )
    assert accuracy > 0.85 and abs(probabilities.max(axis=1).mean() - accuracy) < 0.1


def test_locates_notices_anywhere_in_long_text(spark, licences):
    filler = "\n".join(generate_text(Random(n), 50) for n in range(2000))
    text = f"😀 {filler}\r\n  All rights reserved.\n"
    text += f"{filler} Released under the MIT License. {filler}"
    row, *blank_rows = collect_sorted(
        scan_licences(create_documents_df(spark, [text, None, "", " \n"]), licences)
    )
    assert row.licences == ["MIT", "proprietary"] and row.n_paragraphs == 6000
    assert text[row.notices[0].start : row.notices[0].end] == "All rights reserved."
    assert [blank_row[2:] for blank_row in blank_rows] == [(0, "unknown", [], [])] * 3


def test_fits_licence_model_without_documents(spark):
    model = fit_licence_model(create_documents_df(spark, []))
    scanned_df = scan_licences(
        create_documents_df(spark, ["Licensed under the ISC License.", "Hello"]), model
    )
    assert collect_tuples(scanned_df, "licence") == [("ISC",), ("unknown",)]


def test_licence_scan_flags_exactly_the_sample_documents_with_notices(spark):
    scanned_df = jobs.licence_scan(spark, sample("sf0.01"))
    rows = scanned_df.join(
        load_sample_table(spark, "sf0.01", "documents"), "doc_id"
    ).collect()
    expected_ids = {
        row.doc_id for row in rows if re.search("(?i)license|rights reserved", row.text)
    }
    assert expected_ids and {row.doc_id for row in rows if row.licences} == expected_ids


@pytest.mark.parametrize(
    ("apply", "model", "column"),
    [
        (identify_languages, "languages", "score"),
        (score_toxicity, "toxicity", "score"),
        (scan_licences, "licences", "licence"),
    ],
)
def test_handles_duplicates_column_name_collisions_and_empty_input(
    spark, request, apply, model, column
):
    model = request.getfixturevalue(model)
    docs_df = create_df(spark, [(None, "kalo mitu")] * 2, "doc_id long, text string")
    colliding_df = docs_df.withColumns(
        dict.fromkeys([column.upper(), "result", "input_0"], F.lit("own"))
    )
    expected = collect_tuples(apply(docs_df, model), column)
    assert len(expected) == 2 and expected[0] == expected[1]
    assert collect_tuples(apply(colliding_df, model), column, "result") == [
        (*row, "own") for row in expected
    ]
    assert apply(docs_df.filter("doc_id > 0"), model).collect() == []
