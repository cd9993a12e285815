"""Find the end offset of a text's n-th line, word or character using a Fenwick tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256
UNITS = ("line", "word", "character")


class FenwickTree:
    """Prefix sums of several counts over a sequence of blocks (Fenwick, 1994).

    Node i holds the sums of the blocks in (i - lowest_bit(i), i]. Both lookups are vectorized over
    an array of queries and take O(log n) steps for n blocks.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self._blocks = len(counts)
        self._nodes = np.pad(counts.astype(np.int64), ((1, 0), (0, 0)))
        for level in range(self._blocks.bit_length()):
            span = 1 << level
            parents = self._nodes[2 * span :: 2 * span]
            parents += self._nodes[span :: 2 * span][: len(parents)]

    def totals_before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at the given block indices."""
        totals = self._nodes[blocks]
        while (blocks := blocks & (blocks - 1)).any():
            totals += self._nodes[blocks]
        return totals

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block where the first count reaches each target, and the totals before it."""
        blocks = np.zeros(len(targets), np.int64)
        totals = self._nodes[blocks]
        for level in reversed(range(self._blocks.bit_length())):
            next_blocks = blocks + (1 << level)
            next_totals = totals + self._nodes[np.minimum(next_blocks, self._blocks)]
            below_target = (next_blocks <= self._blocks) & (next_totals[:, 0] < targets)
            blocks[below_target], totals[below_target] = (
                next_blocks[below_target],
                next_totals[below_target],
            )
        return blocks, totals


class TextIndex:
    """An index of unit and code point counts over fixed-size UTF-8 blocks of non-null texts.

    A line ends after its line feed, and a word after its trailing ASCII whitespace. Both also end
    at the end of the text. All texts share one tree, which avoids building one per short text.
    `unit_counts` holds the number of units in each text.
    """

    def __init__(
        self, texts: pa.Array, unit: str, block_bytes: int = BLOCK_BYTES
    ) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        offsets = np.cumsum([0, *map(len, encoded)])
        padding = bytes(block_bytes - offsets[-1] % block_bytes)
        data = np.frombuffer(b"".join([*encoded, padding]), np.uint8)

        is_char_start = (data & 0xC0) != 0x80
        is_unit_end = _unit_end_mask(data, is_char_start, unit)
        is_unit_end[offsets[offsets > 0] - 1] = True
        self._marks = [
            mask.reshape(-1, block_bytes) for mask in (is_unit_end, is_char_start)
        ]
        self._tree = FenwickTree(
            np.column_stack([mask.sum(axis=1) for mask in self._marks])
        )

        blocks, lengths = np.divmod(offsets, block_bytes)
        totals = self._tree.totals_before(blocks) + self._counts_within(blocks, lengths)
        self._units_before, self._characters_before = totals[:-1].T
        self.unit_counts = np.diff(totals[:, 0])

    def characters_in(self, n_units: np.ndarray) -> np.ndarray:
        """Count the code points in the first `n_units` units of each text."""
        targets = self._units_before + n_units
        blocks, prefix_sums = self._tree.descend(targets)
        cumulative_units = self._marks[0][blocks].cumsum(axis=1, dtype=np.int32)
        lengths = (cumulative_units < (targets - prefix_sums[:, 0])[:, None]).sum(
            axis=1
        ) + 1
        char_offsets = (prefix_sums + self._counts_within(blocks, lengths))[:, 1]
        return np.where(n_units > 0, char_offsets - self._characters_before, 0)

    def _counts_within(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the units and code points in the first `lengths` bytes of the given blocks."""
        in_prefix = np.arange(self._marks[0].shape[1]) < lengths[:, None]
        return np.column_stack(
            [(mask[blocks] & in_prefix).sum(axis=1) for mask in self._marks]
        )


def _unit_end_mask(
    data: np.ndarray, is_char_start: np.ndarray, unit: str
) -> np.ndarray:
    """Return a mask marking the last byte of each unit, ignoring text boundaries."""
    if unit == "line":
        return data == ord("\n")
    if unit == "word":
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        return is_space & ~np.roll(is_space, -1)
    return np.roll(is_char_start, -1)
