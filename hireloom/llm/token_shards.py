"""Self-contained binary file format for a shard of tokenized documents.

    header          `_HEADER`: the magic bytes and five integers
    code lengths    one byte per vocabulary id; these define the canonical Huffman code
    document ids    one integer per non-null document id; documents with a null id come first
    borders         the token offset of each document, followed by the total token count
    checkpoints     the bit offset of each encoded block, followed by the end of the last block
    codes           most significant bit first; the last block is padded with a repeated id

Integers are signed, little-endian and 64-bit.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from hireloom.llm.huffman import BitStream, HuffmanCode

MAGIC = b"TOKHUFF1"
# Integer fields: vocabulary size, block size, and counts of documents, non-null doc ids and blocks.
_HEADER = struct.Struct("<8s5q")
_INT64_DTYPE = np.dtype("<i8")
_ENCODE_BATCH_SIZE = 1 << 15
_DECODE_BATCH_SIZE = 1 << 21


def token_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the little-endian dtype of ids in a binary column: uint16 if they fit, else uint32."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


class ShardWriter:
    """Builds a shard of Huffman-encoded documents in memory."""

    def __init__(self, code: HuffmanCode, block_ids: int) -> None:
        self._code, self._block_ids = code, block_ids
        self._stream = BitStream(code, block_ids)
        self._uncoded: list[np.ndarray] = []
        self.doc_ids: list[int | None] = []
        self.borders = [0]

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append a document. Short documents are encoded in batches to reduce NumPy calls."""
        self.doc_ids.append(doc_id)
        self.borders.append(self.borders[-1] + len(token_ids))
        self._uncoded.append(token_ids)
        if self.borders[-1] - self._stream.count >= _ENCODE_BATCH_SIZE:
            self._stream.extend(np.concatenate(self._uncoded))
            self._uncoded.clear()

    def finish(self) -> list[bytes]:
        """Flush buffered documents and return the file contents as byte chunks."""
        lengths = self._code.lengths
        padding = np.full(-self.borders[-1] % self._block_ids, lengths.argmax())
        self._stream.extend(np.concatenate([*self._uncoded, padding]))
        non_null_ids = [doc_id for doc_id in self.doc_ids if doc_id is not None]
        checkpoints = self._stream.checkpoints()
        counts = len(self.doc_ids), len(non_null_ids), len(checkpoints) - 1
        return [
            _HEADER.pack(MAGIC, len(lengths), self._block_ids, *counts),
            lengths.tobytes(),
            *(
                np.array(section, _INT64_DTYPE).tobytes()
                for section in (non_null_ids, self.borders, checkpoints)
            ),
            *self._stream.pieces(),
        ]


class ShardReader:
    """Random-access shard reader that fetches and decodes only the requested blocks."""

    def __init__(self, file: pa.NativeFile) -> None:
        def read_int64s(count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(count * _INT64_DTYPE.itemsize), _INT64_DTYPE, count
            )

        header = file.read(_HEADER.size)
        if len(header) < _HEADER.size or not header.startswith(MAGIC):
            raise ValueError("This is no file of token ids")
        _, vocabulary_size, self._block_ids, n_documents, n_doc_ids, n_blocks = (
            _HEADER.unpack(header)
        )
        self._code = _get_huffman_code(file.read(vocabulary_size))
        self.doc_ids = [None] * (n_documents - n_doc_ids) + read_int64s(
            n_doc_ids
        ).tolist()
        self.borders = read_int64s(n_documents + 1)
        self._checkpoints = read_int64s(n_blocks + 1)
        self._file, self._codes_at = file, file.tell()
        if 8 * (file.size() - self._codes_at) < self._checkpoints[-1]:
            raise ValueError("The file of token ids is cut short")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids at positions [start, stop) in the shard."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first_block, offset_in_block = divmod(start, self._block_ids)
        checkpoints = self._checkpoints[first_block : (stop - 1) // self._block_ids + 2]
        start_byte = checkpoints[0] // 8
        end_byte = (checkpoints[-1] + 7) // 8
        data = self._file.read_at(end_byte - start_byte, self._codes_at + start_byte)
        decoded = self._code.decode(data, checkpoints - 8 * start_byte, self._block_ids)
        return decoded[offset_in_block : offset_in_block + stop - start]

    def runs(self, start: int, stop: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (slice, token ids) for documents [start, stop), a few million tokens at a time."""
        while start < stop:
            batch_end = self.borders.searchsorted(
                self.borders[start] + _DECODE_BATCH_SIZE
            )
            end = min(int(batch_end), stop)
            yield slice(start, end), self.ids(self.borders[start], self.borders[end])
            start = end


@lru_cache(maxsize=1)
def _get_huffman_code(lengths: bytes) -> HuffmanCode:
    """Return the code shared by a corpus's shards, cached so a worker builds one decoding table."""
    return HuffmanCode(np.frombuffer(lengths, np.uint8))
