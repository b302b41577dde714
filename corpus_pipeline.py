"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Every stage processes
the full text without truncation, and returns an empty DataFrame for empty input.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize, new_scratch_path
from stockwright.llm.decontamination import find_contamination
from stockwright.llm.jobs import default_model_file, read_corpus_table
from stockwright.llm.language import fit_language_model, identify_languages
from stockwright.llm.near_duplicates import drop_near_duplicates
from stockwright.llm.secret_scans import mask_secrets, scan_for_secrets
from stockwright.llm.tokens import encode_texts, load_tokenizer
from stockwright.session import build_session

log = logging.getLogger(__name__)

# To pass, a language must be more likely than all others combined and cover most of the letters.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by language score, using a model trained on the ``lang`` column.

    Texts that are null, have no letters or are mostly in an unknown script are dropped. A text tied
    between two languages is kept. A document's own ``lang`` label may be null or wrong. If no
    document is labeled, all texts containing a letter are kept and a warning is logged. Duplicate
    rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        log.warning("no document has a lang to learn from, so no language is rejected")
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_columns(docs), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ``doc_id`` in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Duplicate rows are kept
    once. Documents with no words or no ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _pack_columns(docs), benchmark_df, item_fields=["text"]
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute ``n_chars`` for the redacted texts.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    scanned_df = scan_for_secrets(
        _pack_columns(docs), new_scratch_path(spark, "ledger")
    )
    masked_text = mask_secrets(F.col("document.text"), F.col("findings"))
    redacted = F.col("document").withField("text", masked_text)
    if "n_chars" in docs.columns:
        length = F.length(masked_text).cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", length)
    document = F.when(F.size("findings") > 0, redacted).otherwise(F.col("document"))
    return scanned_df.select(F.inline(F.array(document)))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a flag for whether the IDs round-trip to the text.

    No rows are dropped. A null or empty text has no token IDs. Existing columns with the same
    names are overwritten.
    """
    return encode_texts(
        docs, load_tokenizer(model_file or default_model_file()), verify=True
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    # Fail fast on an invalid tokenizer model instead of after four stages.
    load_tokenizer(model_file or default_model_file())
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return tokenize(spark, docs, sf_dir, model_file)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of all columns, so operator outputs cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--model-file", help="SentencePiece model (default: that in TOKENIZER_DIR)"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.model_file).write.parquet(
        arguments.output
    )
