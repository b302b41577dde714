"""Encode documents as SentencePiece token ids and decode them back to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockwright.llm.batches import with_arrow_columns, as_strings, broadcast_model
from stockwright.llm.unigram import SPACE_MARKER, Piece, UnigramTokenizer

# Limits the broadcast trie to about 100 MB.
MAX_PIECES = 1_000_000
# Larger slices contain a higher proportion of duplicate words.
_SLICE_SIZE = 1 << 20


def load_tokenizer(model_file: str) -> UnigramTokenizer:
    """Build a tokenizer from the vocabulary of a SentencePiece model with byte fallback.

    SentencePiece is only used to read the model. Unigram log scores are used unchanged. BPE models
    store ranks instead, which are converted to probabilities using Zipf's law. The resulting ids
    decode with the original model, but words may be segmented differently than by its BPE merges.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    if len(model) > MAX_PIECES:
        raise ValueError(f"{model_file} has more than {MAX_PIECES} pieces")
    ids = range(len(model))
    scores = np.array([model.get_score(id_) for id_ in ids])
    if (scores == scores.round()).all():
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        scores = -np.log(ranks * (1 / ranks).sum())
    pieces = [
        Piece(model.id_to_piece(id_), scores[id_], _piece_kind(model, id_))
        for id_ in ids
    ]
    return UnigramTokenizer(
        pieces, leading_space=model.normalize("a").startswith(SPACE_MARKER)
    )


def encode_texts(
    docs: DataFrame,
    tokenizer: UnigramTokenizer,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize the full text of each document, adding ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, a ``round_trips`` column records whether the ids decode to the original text.
    Null or empty text produces no ids. All rows, including duplicates, and all other columns are
    preserved. Existing columns with the output names are overwritten.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode(column: pa.Array) -> list:
        texts = as_strings(column)
        ids = tokenizer_bc.value.encode(texts)
        round_trips = (
            [list(map(str.__eq__, texts, tokenizer_bc.value.decode(ids)))]
            if verify
            else []
        )
        return [ids, ids.value_lengths(), *round_trips]

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trips boolean" if verify else ""
    )
    return with_arrow_columns(docs, [F.col(text)], encode, schema, _SLICE_SIZE)


def decode_tokens(
    docs: DataFrame, tokenizer: UnigramTokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``text`` column, overwriting it if it already exists.

    Null or empty arrays decode to an empty string, and control pieces are skipped. Null and
    out-of-vocabulary ids decode as the unknown piece.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    return with_arrow_columns(
        docs,
        [F.col(token_ids)],
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "text string",
    )


def _piece_kind(model: SentencePieceProcessor, id_: int) -> str:
    if model.is_byte(id_):
        return "byte"
    if model.is_unknown(id_):
        return "unknown"
    return "control" if model.is_control(id_) or model.is_unused(id_) else "text"
