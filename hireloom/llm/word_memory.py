"""Cache short binary values for large numbers of short words without Python object overhead."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each slot has this many bytes for the word, and the same again for the value and its length.
_SLOT_WIDTH = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """A fixed-size, direct-mapped cache (50 MB by default) that hashes each word to one slot.

    Slots store the full word, so a hash collision causes a cache miss but never a wrong value.
    """

    def __init__(
        self, loader: Callable[[pa.Array], pa.Array], slot_bits: int = 20
    ) -> None:
        self._ask, self._slot_bits = loader, slot_bits
        self._slots = np.zeros((1 << slot_bits, 2 * _SLOT_WIDTH), np.uint8)

    def answers(self, words: pa.Array) -> pa.Array:
        """Return each word's value, calling the loader on misses. Words must not contain spaces."""
        dict_encoded = pc.dictionary_encode(words)
        unique_words = dict_encoded.dictionary.cast(pa.binary())
        keys = _pad_to_slot_width(unique_words)
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.view(np.uint64).T:
            hashes = (hashes ^ hashes >> 32 ^ key_part) * _HASH_MULTIPLIER
        slot_indices = (hashes >> (64 - self._slot_bits)).view(np.int64)

        entries = self._slots.take(slot_indices, axis=0)
        cached_keys = entries.view(np.uint64)[:, : _SLOT_WIDTH // 8]
        miss_indices = np.flatnonzero((cached_keys != keys.view(np.uint64)).any(axis=1))
        missed_words = unique_words.take(miss_indices)
        loaded_values = self._ask(missed_words)
        self._keep(slot_indices[miss_indices], missed_words, loaded_values)

        lengths = entries[:, -1]
        value_bytes = entries[:, _SLOT_WIDTH:][
            np.arange(_SLOT_WIDTH, dtype=np.uint8) < lengths[:, None]
        ]
        cached_values = binary_array(
            value_bytes, np.append(0, lengths.cumsum(dtype=np.int64))
        )
        value_indices = np.arange(len(unique_words))
        value_indices[miss_indices] = len(unique_words) + np.arange(len(miss_indices))
        return (
            pa.concat_arrays([cached_values, loaded_values])
            .take(value_indices)
            .take(dict_encoded.indices)
        )

    def _keep(
        self, slot_indices: np.ndarray, words: pa.Array, values: pa.Array
    ) -> None:
        word_lengths, value_lengths = (
            pc.binary_length(array).to_numpy() for array in (words, values)
        )
        entries = np.hstack([_pad_to_slot_width(words), _pad_to_slot_width(values)])
        entries[:, -1] = value_lengths
        fits_in_slot = np.maximum(word_lengths, value_lengths) < _SLOT_WIDTH
        self._slots[slot_indices[fits_in_slot]] = entries[fits_in_slot]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pad_to_slot_width(values: pa.Array) -> np.ndarray:
    """Return one row per value, truncated or right-padded with spaces to the slot width."""
    padded = pc.binary_slice(
        pc.binary_join_element_wise(values, b" " * _SLOT_WIDTH, b""), 0, _SLOT_WIDTH
    )
    return np.frombuffer(
        padded.buffers()[2] or b"", np.uint8, len(padded) * _SLOT_WIDTH
    ).reshape(-1, _SLOT_WIDTH)
