"""Binary format for shards of Huffman-coded token IDs. All numbers are little-endian.

    header  "HUFTOK01", checkpoint interval (u32), vocabulary size (u32),
            and each token ID's code length (u8)
    block   CRC-32 of the rest (u32), document count (u32), token count (u64), payload bytes (u64)
            per-document arrays: keys (i64), then token counts (u32), then key validity flags (u8)
            checkpoints: the payload bit offset of every interval-th token (u64)
            payload: the tokens' Huffman codes, most significant bit first

Blocks follow the header until the end of the file. Each contains whole documents and can be decoded
independently, given the header.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from stockwright.llm.huffman import HuffmanCode

MAGIC = b"HUFTOK01"
_HEAD, _CHECKSUM, _COUNTS = "<8sII", "<I", "<IQQ"


class EncodedBlock(NamedTuple):
    """A block of documents whose token IDs have not been decoded yet."""

    keys: pa.Int64Array
    lengths: np.ndarray
    checkpoints: np.ndarray
    payload: bytes


@dataclass(frozen=True)
class ShardFormat:
    """A shard's header settings: the Huffman code and the number of tokens between checkpoints."""

    code: HuffmanCode
    interval: int

    @classmethod
    def from_head(cls, file: BinaryIO) -> ShardFormat:
        """Parse the header, leaving the file positioned at its first block."""
        magic, interval, vocab_size = struct.unpack(
            _HEAD, file.read(struct.calcsize(_HEAD))
        )
        if magic != MAGIC:
            raise ValueError("this is not a file of token ids")
        return cls(
            HuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8)), interval
        )

    def head(self) -> bytes:
        """Serialize the file header."""
        code_lengths = self.code.lengths
        return (
            struct.pack(_HEAD, MAGIC, self.interval, len(code_lengths))
            + code_lengths.tobytes()
        )

    def pack(self, keys: pa.Array, lengths: np.ndarray, token_ids: np.ndarray) -> bytes:
        """Serialize documents into a block, given their keys, token counts and token IDs."""
        payload, checkpoints = self.code.encode(token_ids, self.interval)
        arrays = (
            keys.fill_null(0).to_numpy().astype("<i8"),
            lengths.astype("<u4"),
            keys.is_valid().to_numpy(zero_copy_only=False),
            checkpoints.astype("<u8"),
        )
        counts = struct.pack(_COUNTS, len(keys), len(token_ids), len(payload))
        body = b"".join([counts, *(array.tobytes() for array in arrays), payload])
        return struct.pack(_CHECKSUM, zlib.crc32(body)) + body

    def unpack(self, block: bytes) -> EncodedBlock:
        """Parse a serialized block, raising ``ValueError`` on a checksum mismatch."""
        body = memoryview(block)[struct.calcsize(_CHECKSUM) :]
        if not block.startswith(struct.pack(_CHECKSUM, zlib.crc32(body))):
            raise ValueError("a block of token ids fails its checksum")
        num_docs, num_tokens, _ = struct.unpack_from(_COUNTS, body)
        num_checkpoints = -(num_tokens // -self.interval)
        counts_by_dtype = {
            "<i8": num_docs,
            "<u4": num_docs,
            "?": num_docs,
            "<u8": num_checkpoints,
        }
        offset, arrays = struct.calcsize(_COUNTS), []
        for dtype, count in counts_by_dtype.items():
            arrays.append(np.frombuffer(body, dtype, count, offset))
            offset += arrays[-1].nbytes
        keys, lengths, has_key, checkpoints = arrays
        keys = pa.array(keys, pa.int64(), mask=~has_key)
        return EncodedBlock(keys, lengths.astype(np.int64), checkpoints, body[offset:])

    def ids(self, block: EncodedBlock, start: int, stop: int) -> np.ndarray:
        """Decode the token IDs in ``[start, stop)``, beginning at the nearest preceding checkpoint."""
        first_checkpoint, offset = divmod(start, self.interval)
        checkpoints = block.checkpoints[first_checkpoint : -(stop // -self.interval)]
        return self.code.decode(block.payload, checkpoints, self.interval)[offset:][
            : stop - start
        ]
