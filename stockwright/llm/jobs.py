"""Jobs that run the corpus operators on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and
``conversations`` (conv_id, turn, role, text). Each job reads only the tables it needs.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import new_scratch_path
from stockwright.llm import warc
from stockwright.llm.chat import expand_replies
from stockwright.llm.collocations import mine_collocations
from stockwright.llm.decontamination import find_contamination
from stockwright.llm.hard_negatives import mine_hard_negatives
from stockwright.llm.language import fit_language_model, identify_languages
from stockwright.llm.licences import fit_licence_model, scan_licences
from stockwright.llm.near_duplicates import find_near_duplicates
from stockwright.llm.secret_scans import BASE_RULES, scan_for_secrets
from stockwright.llm.similar_vectors import find_similar_vectors
from stockwright.llm.text_encoder import TextEncoder
from stockwright.llm.token_files import read_token_files, write_token_files
from stockwright.llm.tokens import encode_texts, load_tokenizer
from stockwright.llm.toxicity import fit_toxicity_model, score_toxicity
from stockwright.settings import DEFAULTS
from stockwright.sources.tables import spread


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_model_file(name: str = "piece_bpe_32k.model") -> str:
    """Return the path of a tokenizer model file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences in each document and the paragraphs that declare them."""
    model = fit_licence_model(read_corpus_table(spark, folder, "documents"))
    scanned_df = scan_licences(_read_documents(spark, folder), model)
    return scanned_df.select("doc_id", "licence", "licences", "n_paragraphs", "notices")


def warc_round_trip(
    spark: SparkSession,
    folder: str,
    archives: str | None = None,
    crawled_at: datetime = DEFAULTS.as_of,
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back the records."""
    archives = archives or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, folder, "pages"), archives, crawled_at)
    page_id_header = warc.PAGE_ID_HEADER.lower()
    return warc.describe_payloads(warc.read_archives(spark, archives)).select(
        F.col("headers")[page_id_header].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_headers")[page_id_header].cast("long").alias("refers_to"),
        "url",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the non-holdout labels and score every document."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(~_is_holdout())
    model = fit_toxicity_model(
        read_corpus_table(spark, folder, "documents"), train_labels
    )
    scored_df = score_toxicity(_read_documents(spark, folder), model)
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, items and spans."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(
        _read_documents(spark, folder), benchmark, item_fields=["text"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_structs(F.col("spans"), "start", "end").alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the non-holdout documents and predict the language of every document."""
    docs = _read_documents(spark, folder)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~_is_holdout()))
    )
    return predictions_df.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def token_encoding(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and verify that they decode to the same text."""
    tokenizer = load_tokenizer(model_file or default_model_file())
    encoded_df = encode_texts(_read_documents(spark, folder), tokenizer, verify=True)
    return encoded_df.select("doc_id", "n_tokens", "round_trips", "token_ids")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one training example per assistant reply, with the preceding turns as context."""
    return expand_replies(read_corpus_table(spark, folder, "conversations"))


def secret_scan(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document. Reuse ``ledger`` to scan incrementally."""
    docs = read_corpus_table(spark, folder, "documents")
    scanned_df = scan_for_secrets(docs, ledger or new_scratch_path(spark, "ledger"))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    fields = ("kind", "start", "end")
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_structs(filter_findings(*base_kinds), *fields), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("findings"), *fields).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_similar_vectors(embeddings, within="label", threshold=0.93)


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share 85% of their 3-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, shingle_words=3, threshold=0.85)


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    model_file: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Write each document's byte-level BPE ids, terminated by id 0, then read back the files."""
    encoder = TextEncoder(
        model_file or default_model_file("byte_bpe_50k.json"), end_id=0
    )
    files = files or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, folder, "documents"), files, "text", encoder
    )
    tokens_df = read_token_files(spark, files, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives, using embeddings whose ``vec_id`` is a multiple of 100 as anchors."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations for each language."""
    return mine_collocations(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_corpus_table(spark, folder, "documents"), "doc_id")


def _is_holdout() -> Column:
    """Flag a deterministic 25% of document ids as the holdout set for measuring accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and structs with commas."""
    formatted = F.transform(
        structs, lambda struct: F.concat_ws(":", *(struct[name] for name in fields))
    )
    return F.array_join(formatted, ",")
