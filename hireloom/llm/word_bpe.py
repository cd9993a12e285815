"""Encode text as token ids using a word-level BPE file from the `tokenizers` library.

These tokenizers lowercase the text, drop whitespace and encode each word independently. Most words
in a corpus repeat, so each Python worker caches token ids by word to avoid re-encoding them.
"""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from hireloom.llm.corpus import sanitize_utf8
from hireloom.llm.token_shards import token_id_dtype
from hireloom.llm.word_memory import WordCache, binary_array
from hireloom.session import prepare_session

_WORD_BATCH_SIZE = 256

# Tokenizer settings that make it safe to split on whitespace and between a letter and punctuation.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE, _LETTER, _PUNCTUATION = 1, 2, 3
_CHAR_CLASSES = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_letters,
    _PUNCTUATION: string.punctuation,
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


class WordBpe:
    """A BPE tokenizer with `size` ids. Its file is broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _supports_per_word_encoding(config):
            raise ValueError(
                f"{tokenizer_file} doesn't encode lower-cased words one by one"
            )
        added_ids = (token["id"] for token in config["added_tokens"])
        self.size = max(*config["model"]["vocab"].values(), *added_ids) + 1
        self._definition = prepare_session(spark).sparkContext.broadcast(definition)

    def encode(
        self, df: DataFrame, text: Column | str = "text", end_id: int | None = None
    ) -> DataFrame:
        """Add `token_ids`: each text's ids, then `end_id` if set, packed using `token_id_dtype`.

        The ids match the library's output with no special tokens added and no truncation. Null
        text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Requires no shuffle and
        preserves all rows; empty input gives empty output. An existing `token_ids` column is
        overwritten.
        """
        definition = self._definition
        packing = token_id_dtype(self.size)
        end_bytes = np.array([] if end_id is None else [end_id], packing).tobytes()

        def encode_batch(texts: pa.Array) -> pa.Array:
            encoded = _get_encoder(definition.value, packing).encode(texts)
            return pa.array([ids + end_bytes for ids in encoded], pa.binary())

        # Mark as nondeterministic so the optimizer doesn't re-evaluate the UDF for each reference.
        encode_udf = F.arrow_udf(encode_batch, "binary").asNondeterministic()
        return df.withColumn("token_ids", encode_udf(sanitize_utf8(text)))


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and pre_tokenizers[0].get("pattern") == {"Regex": _SPLIT_PATTERN}
        and bool(config["model"].get("end_of_word_suffix"))
        and not any(token["normalized"] for token in config["added_tokens"])
    )


class _CachedEncoder:
    """A `Tokenizer` wrapper that caches token ids by word."""

    def __init__(self, definition: str, packing: np.dtype) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Fast path for a-z words, where normalization and pre-tokenization are no-ops.
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._packing = packing
        self._special = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._memory = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed ids of each text. Texts with a special token are encoded whole."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        words, word_offsets = _words(raw_texts)
        ids_by_text = pa.ListArray.from_arrays(
            word_offsets, self._memory.answers(words)
        )
        encoded = pc.binary_join(ids_by_text, b"").to_pylist()
        for i, text in enumerate(raw_texts):
            if any(token in text for token in self._special):
                encoded[i] = self._ask(self._tokenizer, text.decode())
        return encoded

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        is_ascii_alpha = pc.ascii_is_alpha(words)
        is_alpha = pc.utf8_is_alpha(words)
        masks = (
            is_ascii_alpha,
            pc.and_not(is_alpha, is_ascii_alpha),
            pc.invert(is_alpha),
        )
        ascii_words, unicode_words, other_words = (
            words.filter(mask).to_numpy(False).tolist() for mask in masks
        )
        encoded_groups = [
            self._together(self._bare, ascii_words),
            self._together(self._tokenizer, unicode_words),
            self._one_by_one(other_words),
        ]
        original_indices = pa.concat_arrays(list(map(pc.indices_nonzero, masks)))
        return pa.concat_arrays(encoded_groups).take(pc.sort_indices(original_indices))

    def _together(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        """Encode words in batches, at a quarter of the cost of one call per word.

        Splitting the ids by word requires exactly one end-of-word token per word. Falls back to
        encoding each word separately if the counts differ.
        """
        texts = map(" ".join, batched(words, _WORD_BATCH_SIZE))
        packed_ids = b"".join(self._ask(tokenizer, text) for text in texts)
        end_offsets = (
            np.flatnonzero(self._ends_word[np.frombuffer(packed_ids, self._packing)])
            + 1
        )
        if len(end_offsets) != len(words):
            return self._one_by_one(words)
        return binary_array(
            packed_ids, np.append(0, end_offsets) * self._packing.itemsize
        )

    def _one_by_one(self, words: list[str]) -> pa.Array:
        return pa.array(
            [self._ask(self._tokenizer, word) for word in words], pa.binary()
        )

    def _ask(self, tokenizer: Tokenizer, text: str) -> bytes:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self._packing).tobytes()


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of lowercased words and the offsets that delimit each text."""
    joined = b" ".join([b"", *texts]).lower()
    char_classes = np.frombuffer(joined.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    prev_class = char_classes[:-1]
    curr_class = char_classes[1:]
    is_non_space = curr_class != _SPACE
    is_word_start = is_non_space & (prev_class == _SPACE) | (prev_class == _LETTER) & (
        curr_class == _PUNCTUATION
    )
    word_bytes = joined.translate(None, string.whitespace.encode())
    words = binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_non_space]), len(word_bytes)),
    )
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    word_counts = [
        np.count_nonzero(is_word_start[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return words, np.cumsum([0, *word_counts], dtype=np.int32)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, packing: np.dtype) -> _CachedEncoder:
    """Return the encoder, building it once per Python worker."""
    return _CachedEncoder(definition, packing)
