"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Both are row-wise operations with no shuffle. All rows are preserved, including duplicates, and
empty input produces empty output. Output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.corpus import sanitize_utf8, unique_column_name
from hireloom.session import prepare_session

# Pre-tokenization pattern: each match is encoded separately. The two patterns below derive from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 14

# Unicode whitespace, equivalent to \s in tiktoken. Python's `re` matches four more characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# SPLIT_PATTERN never matches or looks across the start of a whitespace run or a transition from a
# letter or digit to punctuation, so chunking at these boundaries doesn't change the tokens.
_CHUNK_BOUNDARY_PATTERN = re.compile(
    rf"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[^\W_])(?=[!-/:-@\[-`{{-~、。！，？])"
)
# Matches a long whitespace run as SPLIT_PATTERN would, excluding the last character if a word
# follows. Needed because tiktoken's regex engine overflows its stack on very long runs.
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![{_SPACE}])([{_SPACE}]{{1000,}})(?![^{_SPACE}])"
)


class ByteBpe:
    """A byte-level BPE tokenizer with no special tokens.

    Each line of the rank file holds a base64 token and its rank. The file is read on the driver and
    broadcast, so executors don't need a local copy. Its size is independent of the input data.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path) -> None:
        self._ranks = prepare_session(spark).sparkContext.broadcast(
            Path(rank_file).read_bytes()
        )

    def encode(
        self,
        df: DataFrame,
        text_col: Column | str = "text",
        chunk_chars: int = CHUNK_CHARS,
    ) -> DataFrame:
        """Tokenize the full text into `token_ids`. Null or empty text yields an empty array.

        Long text is encoded in chunks of about `chunk_chars`, which doesn't change the tokens.
        """
        ranks = self._ranks

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _encode_batch(texts, ranks.value, chunk_chars)

        # Mark the UDF nondeterministic so the optimizer doesn't re-run it for each use of the ids.
        encode_udf = F.arrow_udf(encode_batch, "array<int>").asNondeterministic()
        return df.withColumn("token_ids", encode_udf(sanitize_utf8(text_col)))

    def decode(self, df: DataFrame, ids_col: Column | str = "token_ids") -> DataFrame:
        """Decode token ids into a `decoded` column. Null or empty arrays yield empty bytes.

        The output is binary because a partial sequence may end mid-character. Unknown ids raise.
        """
        ranks = self._ranks

        def decode_batch(token_id_lists: pa.Array) -> pa.Array:
            return _decode_batch(token_id_lists, ranks.value)

        decode_udf = F.arrow_udf(decode_batch, "binary").asNondeterministic()
        return df.withColumn("decoded", decode_udf(ids_col))

    def round_trip(self, df: DataFrame, text_col: Column | str = "text") -> DataFrame:
        """Encode and decode in a single UDF, using one Python worker per task instead of two."""
        ranks = self._ranks
        struct_col = unique_column_name(df, "both")
        field_names = ["token_ids", "decoded"]

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = _encode_batch(texts, ranks.value, CHUNK_CHARS)
            return pa.StructArray.from_arrays(
                [ids, _decode_batch(ids, ranks.value)], field_names
            )

        round_trip_udf = F.arrow_udf(
            encode_batch, "token_ids array<int>, decoded binary"
        )
        result_df = df.withColumn(
            struct_col, round_trip_udf.asNondeterministic()(sanitize_utf8(text_col))
        )
        return result_df.withColumns(
            {name: F.col(struct_col)[name] for name in field_names}
        ).drop(struct_col)


def _encode_batch(texts: pa.Array, ranks: bytes, chunk_chars: int) -> pa.Array:
    ids = (encode_text(text, ranks, chunk_chars) for text in texts.to_pylist())
    return pa.array(ids, pa.list_(pa.int32()), size=len(texts))


def _decode_batch(token_id_lists: pa.Array, ranks: bytes) -> pa.Array:
    decode = _get_encoding(ranks, SPLIT_PATTERN).decode_bytes
    id_arrays = token_id_lists.to_numpy(zero_copy_only=False)
    return pa.array(
        [b"" if ids is None else decode(ids.tolist()) for ids in id_arrays], pa.binary()
    )


def encode_text(text: str, ranks: bytes, chunk_chars: int = CHUNK_CHARS) -> list[int]:
    """Encode a string into token ids using the rank file contents in `ranks`."""
    encode = _get_encoding(ranks, SPLIT_PATTERN).encode_ordinary
    if len(text) <= chunk_chars:
        return encode(text)
    ids: list[int] = []
    for chunk in _iter_chunks(text, chunk_chars):
        for index, part in enumerate(_LONG_WHITESPACE_PATTERN.split(chunk)):
            is_whitespace = index % 2
            ids += (
                _get_encoding(ranks, r"\s+").encode_ordinary(part)
                if is_whitespace
                else encode(part)
            )
    return ids


def _iter_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    start = 0
    while boundary := _CHUNK_BOUNDARY_PATTERN.search(text, start + max(chunk_chars, 1)):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@lru_cache(maxsize=4)
def _get_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """Build a tiktoken encoding, cached per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    mergeable_ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    )
