"""Length-limited canonical Huffman encoding and decoding in NumPy."""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Bounds the decoding table, which has one entry per bit pattern of the maximum code length.
MAX_BITS = 24
_WORD = np.dtype(">u4")
_WORD_BITS = 32


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each ID, or 0 for IDs that never occur.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties are broken by ID.
    """
    ids = np.flatnonzero(counts)
    ids = ids[np.argsort(counts[ids], kind="stable")]
    if not 0 < max_bits <= MAX_BITS or len(ids) > 1 << max_bits:
        raise ValueError(
            f"Can't code {len(ids)} ids in {max_bits} bits; the most is {MAX_BITS}"
        )

    leaf_masks, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    # Each selected leaf adds a bit to its code; each package expands to two next-level items.
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, assigned in order of length, then ID."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        self._ids = ids[np.argsort(lengths[ids], kind="stable")]
        self._patterns = 1 << (self._width - lengths[self._ids].astype(np.int64))
        table_offsets = (self._patterns.cumsum() - self._patterns).astype(np.uint64)
        # Each ID's code, left-aligned in a 64-bit integer.
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._ids] = table_offsets << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each bit pattern to `id << 8 | length` for its leading code."""
        entries = (self._ids << 8 | self.lengths[self._ids]).repeat(self._patterns)
        return np.pad(entries, (0, (1 << self._width) - len(entries)))

    def decode(
        self, data: bytes, checkpoints: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode blocks of `block_ids` IDs each, delimited by the bit offsets in `checkpoints`.

        Blocks are independent, so each iteration decodes the next ID of every block at once.
        Raises `ValueError` if a block doesn't end at the next checkpoint.
        """
        words = np.frombuffer(data + bytes(-len(data) % 4 + 8), _WORD).astype(np.uint64)
        windows = words[:-1] << _WORD_BITS | words[1:]
        offsets = checkpoints[:-1].astype(np.int64)
        ids = np.empty((block_ids, len(offsets)), np.uint32)
        for row in ids:
            lookahead = windows.take(offsets >> 5, mode="clip") << (offsets & 31).view(
                np.uint64
            )
            entries = self._table.take((lookahead >> (64 - self._width)).view(np.int64))
            offsets += entries & 0xFF
            row[:] = entries >> 8
        if not np.array_equal(offsets, checkpoints[1:]):
            raise ValueError("A block of codes doesn't end at its checkpoint")
        return ids.T.ravel()


class BitStream:
    """Incremental Huffman encoder that records a checkpoint every `block_ids` IDs."""

    def __init__(self, code: HuffmanCode, block_ids: int) -> None:
        self._code, self._block_ids = code, block_ids
        self._words: list[bytes] = []
        self._checkpoints: list[np.ndarray] = []
        self._open_word = self._bits = self.count = 0

    def extend(self, ids: np.ndarray) -> None:
        """Encode IDs and append them to the stream. Every ID must have a code."""
        if not len(ids):
            return
        lengths = self._code.lengths.take(ids)
        if not lengths.all():
            raise ValueError("An id has no code")
        flushed_words, pending_bits = divmod(self._bits, _WORD_BITS)
        ends = lengths.cumsum(dtype=np.int64) + pending_bits
        starts = ends - lengths

        # At least one code starts in every word, and a code spans at most two words.
        first_code_indices = np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        shifted = self._code.codes.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(shifted, first_code_indices)
        words = np.insert(word_pairs, 0, self._open_word).astype(np.uint32)
        words[:-1] |= (word_pairs >> _WORD_BITS).astype(np.uint32)

        num_full_words = ends[-1] // _WORD_BITS
        self._words.append(words[:num_full_words].astype(_WORD).tobytes())
        self._open_word = words[num_full_words]
        block_starts = starts[-self.count % self._block_ids :: self._block_ids]
        self._checkpoints.append(block_starts + flushed_words * _WORD_BITS)
        self._bits += int(ends[-1]) - pending_bits
        self.count += len(ids)

    def checkpoints(self) -> np.ndarray:
        """Return the starting bit offset of each block, followed by the end-of-stream offset."""
        return np.concatenate([*self._checkpoints, [self._bits]])

    def pieces(self) -> list[bytes]:
        """Return the stream as byte chunks, MSB first and zero-padded to a word boundary."""
        return [*self._words, np.array(self._open_word, _WORD).tobytes()]
