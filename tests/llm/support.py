"""Synthetic text and DataFrame helpers for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample

# Syllables of two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vi", "no"],
    "bb": ["öz", "gü", "shch", "yr", "ëx", "wß", "pf", "ün"],
}


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate a text of ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to two partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(2)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted(rows: DataFrame, key: str = "doc_id") -> list:
    """Collect all rows, sorted by a non-null key column."""
    return sorted(rows.collect(), key=lambda row: row[key])


def load_sample_table(spark: SparkSession, scale: str, name: str) -> DataFrame:
    """Read a sample table at the given scale factor."""
    return spark.read.parquet(sample(f"{scale}/{name}.parquet"))
