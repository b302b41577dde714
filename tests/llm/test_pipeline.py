"""End-to-end tests for the corpus pipeline. The documents and the credential are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import collect_sorted, generate_text, create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    def write_tables(rows, benchmark_text):
        colliding_columns = dict.fromkeys(
            ["score", "document", "findings", "kept", "spans"], F.lit("own")
        )
        docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(colliding_columns)
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return docs_df

    return write_tables


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, corpus):
    rng = Random(1)
    clean_texts = [generate_text(rng, num_words) for num_words in (5, 200, 200, 60_000)]
    benchmark_text = generate_text(rng, 20)
    texts = [
        *clean_texts,
        "kalo password=XXXXXXXXXXXXXXXX mitu",
        clean_texts[1],
        f"{clean_texts[2]} kalo",
        None,
        "",
        "12 34",
        f"{generate_text(rng, 50)} {benchmark_text}",
    ]
    rows = [(n, text, "aa", None, len(text or "")) for n, text in enumerate(texts)]
    rows.append((19, "Сегодня совершенно безоблачная погода", None, "web", 37))
    unlabelled_row = (20, generate_text(rng, 30), None, "web", None)
    docs_df = corpus(
        [*rows, rows[0], unlabelled_row, (21, "özgü pfün", "bb", "web", 9)],
        benchmark_text,
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    result_rows = collect_sorted(result_df)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert [row[:5] for row in result_rows] == [
        *rows[:4],
        (4, "kalo password=[SECRET] mitu", "aa", None, 27),
        unlabelled_row,
        (21, "özgü pfün", "bb", "web", 9),
    ]
    assert all(
        row[5:10] == ("own",) * 5 and row.round_trips and row.token_ids
        for row in result_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path, corpus):
    corpus([], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_null_rows_and_empty_texts(
    spark, tmp_path, corpus, stage
):
    rows = [
        (None,) * 5,
        (1, None, None, None, None),
        (2, "", "", "", 0),
        (3, "", "", "", 0),
    ]
    result_rows = stage(spark, corpus(rows, "kalo"), str(tmp_path)).collect()
    assert sorted((row[:5] for row in result_rows), key=str) == sorted(rows, key=str)


def test_corpus_without_language_labels_is_retained_with_warning(
    spark, tmp_path, corpus, caplog
):
    docs_df = corpus(
        [(1, "kalo", None, None, 4), (2, "12", None, None, 2), (None,) * 5], None
    )
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, str(tmp_path)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [
        1
    ] and "no document has" in caplog.text


def test_missing_tokenizer_raises_before_reading_tables(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "nowhere")
