"""Tests for Huffman codes (against exhaustive search) and lossless token file round trips."""

import os
import zlib
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stockwright.llm import jobs
from stockwright.llm.huffman import HuffmanCode
from stockwright.llm.shard_format import ShardFormat
from stockwright.llm.text_encoder import TextEncoder
from stockwright.llm.token_files import read_token_files, write_token_files
from stockwright.session import configured
from tests.llm.support import (
    create_documents_df,
    collect_sorted,
    generate_text,
    load_sample_table,
    create_df,
)

TOKEN_ID_SCHEMA = "doc_id long, token_ids array<int>"
# Synthetic texts that exercise the boundaries where a text may be split.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b   c ",
    " it's they 'll ",
    "x\n \ny \t z",
    "é \u00a0 \u2003é é",
    "a\x00 \x1f b",
    "one <|endoftext|> two<|endoftext|>  <|endoftext|>",
    "漢字 😀 12 34.5 ,",
    "word" * 5000,
    " ".join(
        "w" * size + suffix for size in range(20, 27) for suffix in ("", "\x00", "x")
    ),
    "I'm,a.b1",
]


@pytest.fixture(scope="module")
def model_file():
    return jobs.default_model_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders(model_file):
    return TextEncoder(model_file), Tokenizer.from_file(model_file)


@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, max_examples=40)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits).lengths
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    assert np.dot(counts, lengths) == min_cost
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1


def test_codes_are_canonical_and_written_msb_first():
    code = HuffmanCode.from_counts(np.array([1, 0, 8, 1, 3]), 8)
    assert code.lengths.tolist() == [3, 0, 1, 3, 2]
    payload, checkpoints = code.encode(np.array([2, 4, 0, 3, 2]), interval=2)
    assert payload == bytes([0b0_10_110_11, 0b1_0_000000]) and checkpoints.tolist() == [
        0,
        3,
        9,
    ]


def test_max_code_length_is_enforced_for_highly_skewed_counts():
    code = HuffmanCode.from_counts(2 ** np.arange(60) // 8 + 1, max_bits=9)
    assert code.lengths.max() == 9 and (0.5**code.lengths).sum() == 1
    with pytest.raises(ValueError, match="cannot code 60"):
        HuffmanCode.from_counts(np.ones(60, int), max_bits=5)


@given(
    st.lists(st.integers(0, 70_000) | st.integers(0, 3)), st.integers(1, 9), st.data()
)
@settings(deadline=None)
def test_decodes_any_block_slice_from_checkpoint(values, interval, data):
    ids = np.array(values, int)
    shard_format = ShardFormat(HuffmanCode.from_counts(np.bincount(ids), 12), interval)
    block = shard_format.unpack(
        shard_format.pack(pa.array([7]), np.array([len(ids)]), ids)
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert shard_format.ids(block, start, stop).tolist() == values[start:stop]


@given(st.lists(st.text(" \n\t\u00a0\u2003\x1f\x85'sa1é.<|>"), max_size=4))
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_for_each_model_with_small_cache(name):
    model_path = jobs.default_model_file(name)
    encoder = TextEncoder(model_path, end_id=0, memory_bits=3)
    reference = Tokenizer.from_file(model_path)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids + [0]
        for text in EDGE_CASE_TEXTS
    ]
    for offset in (0, 3):
        assert (
            encoder(pa.array(EDGE_CASE_TEXTS)[offset:]).to_pylist() == expected[offset:]
        )


def test_invalid_utf8_is_read_as_replacement_character(encoders):
    # Synthetic input with deliberately invalid UTF-8.
    text, (encoder, reference) = b"a b\xff c\xf0\x9f\x98 d\xe2 e", encoders
    assert (
        encoder(pa.array([text]))[0].as_py()
        == reference.encode(text.decode(errors="replace")).ids
    )


def test_edge_case_rows_round_trip_in_key_order(spark, tmp_path):
    rows = [
        (5, [1, 2]),
        (None, [9]),
        (3, None),
        (5, [1, 2]),
        (-2, []),
        (4, [7, None, 70_000]),
    ]
    docs_df = create_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{TOKEN_ID_SCHEMA}, key string, origin string",
    )
    write_token_files(docs_df, str(tmp_path / "with space"), block_size=20)
    stored_df = read_token_files(spark, str(tmp_path / "with space")).orderBy(
        "doc_id", "start"
    )
    assert list(map(tuple, stored_df.collect())) == [
        (None, 0, 1, [9]),
        (-2, 1, 0, []),
        (3, 1, 0, []),
        (4, 1, 2, [7, 70_000]),
        (5, 3, 2, [1, 2]),
        (5, 5, 2, [1, 2]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [4, 4, 4])]])
def test_round_trips_empty_table_empty_ids_and_single_distinct_id(
    spark, tmp_path, rows
):
    write_token_files(create_df(spark, rows, TOKEN_ID_SCHEMA), str(tmp_path))
    assert (
        read_token_files(spark, str(tmp_path)).select("doc_id", "token_ids").collect()
        == rows
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write many small blocks and return the directory, index and IDs. One row is a third of all rows."""
    rng = Random(1)
    output_dir = tmp_path_factory.mktemp("tokens")
    id_lists = [
        [int(rng.paretovariate(1)) % 500 for _ in range(n % 90)] for n in range(600)
    ]
    rows = [*enumerate(id_lists), *[(600, [1, 2, 1])] * 300, (601, [1, 3] * 50_000)]
    docs_df = create_df(
        spark, rng.sample(rows, len(rows)), TOKEN_ID_SCHEMA
    ).repartition(6)
    index_df = write_token_files(
        docs_df, str(output_dir), block_size=900, checkpoint_interval=16
    )
    return (
        output_dir,
        index_df.orderBy("file", "offset").collect(),
        [id_ for _, ids in rows for id_ in ids],
    )


def test_files_form_contiguous_stream_and_split_skewed_key(spark, written):
    output_dir, index, stream = written
    stored_rows = (
        read_token_files(spark, str(output_dir)).orderBy("start", "n_tokens").collect()
    )
    assert (
        len(stored_rows) == 901
        and [id_ for row in stored_rows for id_ in row.token_ids] == stream
    )
    assert [entry.start for entry in index] == [
        0,
        *accumulate(entry.n_tokens for entry in index),
    ][:-1]
    assert len({entry.file for entry in index if entry.first_key == 600}) > 1
    frequencies = np.unique(stream, return_counts=True)[1] / len(stream)
    with (output_dir / index[0].file).open("rb") as file:
        bits_per_token = ShardFormat.from_head(file).code.lengths[stream].mean()
    assert bits_per_token < -(frequencies * np.log2(frequencies)).sum() + 0.3


@pytest.mark.parametrize(("start", "stop"), [(0, 1), (1234, 4321), (60_001, 60_020)])
def test_reads_requested_token_range(spark, written, start, stop):
    output_dir, _, stream = written
    stored_rows = (
        read_token_files(spark, str(output_dir), start, stop).orderBy("start").collect()
    )
    assert stored_rows[0].start == start
    assert [id_ for row in stored_rows for id_ in row.token_ids] == stream[start:stop]


def test_corruption_is_detected_and_isolated_to_its_block(spark, tmp_path):
    docs_df = create_df(spark, [(n, [n] * 50) for n in range(40)], TOKEN_ID_SCHEMA)
    last_block = collect_sorted(
        write_token_files(docs_df, str(tmp_path), block_size=60), "start"
    )[-1]
    shard_path = tmp_path / last_block.file
    # Simulate an orphaned file from a lost task and a corrupted byte on disk.
    shard_path.with_name("part-00000000-lost.tok").write_bytes(shard_path.read_bytes())
    shard_path.write_bytes(shard_path.read_bytes()[:-1] + b"\x55")
    assert (
        read_token_files(spark, str(tmp_path), stop=last_block.start).count()
        == last_block.start // 50
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).count()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path))


def test_every_id_gets_a_code_with_nondeterministic_encoder(spark, tmp_path):
    def encode_randomly(texts):
        return pa.array(
            np.random.default_rng().integers(0, 1 << 20, (len(texts), 3)).tolist()
        )

    write_token_files(
        create_documents_df(spark, ["a"] * 50), str(tmp_path), "text", encode_randomly
    )
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    assert [len(row.token_ids) for row in stored_rows] == [3] * 50


def test_preserves_order_when_range_is_split_across_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    rows = [(n, [n % 300, n // 300] * 4) for n in range(400 * parallelism)]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "6000"}):
        index_df = write_token_files(
            create_df(spark, rows[::-1], TOKEN_ID_SCHEMA), str(tmp_path), block_size=1
        )
    range_ids = [
        name.split("-")[1] for (name,) in index_df.select("file").distinct().collect()
    ]
    assert len(set(range_ids)) < len(range_ids)
    stored_rows = collect_sorted(read_token_files(spark, str(tmp_path)), "start")
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == rows


def test_negative_id_raises_before_writing_output(spark, tmp_path):
    with pytest.raises(PythonException, match="must lie between"):
        write_token_files(create_df(spark, [(1, [-1])], TOKEN_ID_SCHEMA), str(tmp_path))
    assert not os.listdir(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_round_trip_job_matches_reference_tokenizer(spark, tmp_path: Path, encoders):
    sample_texts = [
        row.text for row in load_sample_table(spark, "sf0.001", "documents").collect()
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(2), 200_000), *sample_texts]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_ids = [
        encoders[1].encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    assert list(
        map(tuple, collect_sorted(jobs.token_file_round_trip(spark, str(tmp_path))))
    ) == [
        (key, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for key, (start, ids) in enumerate(zip(starts, expected_ids))
    ]
