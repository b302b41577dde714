"""Tests for tokenization against an exhaustive segmentation search and the SentencePiece library."""

import math
import struct
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockwright.llm.jobs import default_model_file
from stockwright.llm.tokens import decode_tokens, encode_texts, load_tokenizer
from stockwright.llm.trie import build_trie
from stockwright.llm.unigram import Piece, UnigramTokenizer
from tests.llm.support import (
    create_documents_df,
    collect_sorted,
    generate_text,
    create_df,
)
from tests.support import collect_tuples

RESERVED_PIECES = [
    Piece("<unk>", 0, "unknown"),
    Piece("<s>", 0, "control"),
    *(Piece(f"<0x{byte:02X}>", 0, "byte") for byte in range(256)),
]
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(default_model_file())


def generate_pieces(rng):
    texts = {"".join(rng.choices("ab▁é語", k=rng.randint(2, 5))) for _ in range(400)}
    return [Piece(text, -rng.uniform(2, 12)) for text in [*"ab▁é", *sorted(texts)]]


def serialize_unigram_model(pieces):
    """Serialize a SentencePiece unigram model to protobuf, with byte fallback and whitespace preserved."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(piece):
        piece_type = {"text": 1, "unknown": 2, "control": 3, "byte": 6}[piece.kind]
        score_and_type = struct.pack("<BfBB", 0x15, piece.log_score, 0x18, piece_type)
        return encode_field(1, encode_field(1, piece.text.encode()) + score_and_type)

    return (
        b"".join(map(encode_piece, pieces))
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@deterministic_settings
@given(st.lists(st.binary(min_size=1, max_size=4), unique=True), st.binary(max_size=4))
def test_trie_contains_exactly_the_inserted_keys(keys, other_key):
    values = {key: index for index, key in enumerate(keys)}
    base, check, value = build_trie(values)

    def look_up(key, node=0):
        for byte in key:
            if check[base[node] + byte] != node:
                return -1
            node = base[node] + byte
        return value[node]

    assert all(look_up(key) == values.get(key, -1) for key in [*keys, other_key])


def test_segmentation_is_optimal_and_matches_sentencepiece(tmp_path):
    rng = Random(1)
    pieces = RESERVED_PIECES + generate_pieces(rng)
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(pieces))
    unigram = load_tokenizer(tmp_path / "unigram.model")
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    scores = {piece.text: piece.log_score for piece in pieces}

    @cache
    def get_best_score(text):
        prefixes = (text[:size] for size in range(1, 6) if text[:size] in scores)
        return max(
            (
                scores[prefix] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    texts = ["".join(rng.choices("ab é", k=rng.randrange(150))) for _ in range(200)]
    for text, ids in zip(texts, unigram.encode(texts).to_pylist()):
        normalized = f" {text}".replace(" ", "▁") if text else ""
        assert math.isclose(
            sum(pieces[id_].log_score for id_ in ids),
            get_best_score(normalized),
            abs_tol=1e-3,
        )
    texts = [
        "".join(rng.choices("ab é語😀\n", k=rng.randrange(60))) for _ in range(300)
    ]
    # Compare sorted IDs because permutations of the same pieces have the same score.
    segmentations = unigram.encode(texts).to_pylist(), reference.encode(texts)
    assert list(map(sorted, segmentations[0])) == list(map(sorted, segmentations[1]))


@pytest.mark.parametrize("pairs", [1, 100])
def test_tie_break_prefers_longer_trailing_pieces(pairs):
    unigram = UnigramTokenizer(
        [Piece("a", -1), Piece("aa", -2), *RESERVED_PIECES], leading_space=False
    )
    assert unigram.encode(["a" + "aa" * pairs]).to_pylist() == [[0] + [1] * pairs]


@deterministic_settings
@given(st.lists(st.text() | st.text(" ▁\n\0<s>/a")))
def test_arbitrary_text_round_trips(tokenizer, texts):
    assert tokenizer.decode(tokenizer.encode(texts)) == texts


def test_ranked_pieces_use_no_more_tokens_than_bpe_merges(tokenizer):
    reference = SentencePieceProcessor(model_file=default_model_file())
    text = " The quick brown fox,  jumping over </s> 12 naïve dogs 🦊\tin Tōkyō 東京.\n"
    (ids,) = tokenizer.encode([text]).to_pylist()
    assert reference.decode(ids) == text and len(ids) <= len(reference.encode(text))
    assert tokenizer.decode(pa.array([reference.encode(text, add_bos=True)])) == [text]


def test_documents_of_any_length_round_trip(spark, tokenizer):
    texts = [
        None,
        "",
        " ",
        "a b",
        "a b",
        generate_text(Random(2), 200_000, "bb"),
        "-" * 20_000,
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(["n_tokens", "result"], F.lit("own"))
    )
    encoded_df = encode_texts(docs_df, tokenizer, verify=True)
    rows = collect_sorted(
        decode_tokens(encoded_df.withColumn("text", F.lit("gone")), tokenizer)
    )
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert rows[0].token_ids == rows[1].token_ids == [] and rows[0].result == "own"
    assert encode_texts(docs_df.limit(0), tokenizer).collect() == []


def test_decodes_null_special_and_invalid_ids_without_error(spark, tokenizer):
    incomplete_utf8_id = 3 + 0xC3
    rows = enumerate([None, [], [1, 2], [None], [-1], [10**6], [incomplete_utf8_id]])
    decoded_df = decode_tokens(
        create_df(spark, rows, "n int, token_ids array<int>"), tokenizer
    )
    assert [row[1] for row in collect_tuples(decoded_df, "n", "text")] == [""] * 3 + [
        " ⁇ "
    ] * 3 + ["\ufffd"]
