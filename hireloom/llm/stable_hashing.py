"""Multiprobe p-stable hashing for Euclidean distance (Datar et al., 2004; Lv et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class StableHashing:
    """`tables` LSH tables, each quantizing `projections` Gaussian projections into bins of `width`.

    A vector's bucket in a table is defined by its bin on every projection. A query checks `probes`
    buckets per table: its own, and those one bin away on some projections. Each table stores
    another copy of all vectors, while a probe is only a lookup, so the defaults use few tables and
    many probes.
    """

    width: float = 1.0
    tables: int = 3
    projections: int = 14
    probes: int = 1024
    seed: int = 0

    def positions(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Project each vector onto the table's random directions, in units of bin width."""
        rng = np.random.default_rng([self.seed, table])
        shifts = rng.random(self.projections)
        directions = rng.normal(size=(vectors.shape[1], self.projections))
        return (
            np.nan_to_num(vectors @ directions / self.width).clip(-(2**52), 2**52)
            + shifts
        )

    def buckets(self, positions: np.ndarray) -> np.ndarray:
        """Hash each position's bin indices into a 64-bit bucket key."""
        return np.floor(positions).astype(np.int64) @ self._strides()

    def probe_sequences(self, positions: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each position, most promising first.

        A neighbour's offset on each projection is Gaussian, so the probability of finding it in a
        bucket decreases with the sum of squared distances to the bin boundaries crossed. These
        sums never decrease, so pruning to the top k after each projection gives the exact top k.
        """
        keys = self.buckets(positions)[:, None]
        costs = np.zeros(keys.shape)
        for fraction, stride in zip(
            (positions % 1).T[:, :, None], self._strides(), strict=True
        ):
            keys = np.hstack([keys, keys - stride, keys + stride])
            costs = np.hstack([costs, costs + fraction**2, costs + (1 - fraction) ** 2])
            k = min(self.probes, costs.shape[1])
            top_k = np.argpartition(costs, k - 1, axis=1)[:, :k]
            keys = np.take_along_axis(keys, top_k, 1)
            costs = np.take_along_axis(costs, top_k, 1)
        return np.take_along_axis(keys, np.argsort(costs, axis=1, kind="stable"), 1)

    def fitted(self, distances: np.ndarray, recall: float) -> StableHashing:
        """Return a copy with the smallest width that reaches `recall` at these neighbour distances.

        The probability that a table finds a neighbour depends only on its distance in bin widths,
        so it is simulated once over a grid of distances.
        """
        valid_distances = distances[(distances > 0) & np.isfinite(distances)]
        if not valid_distances.size:
            return self
        rng = np.random.default_rng(self.seed)
        queries = rng.random((1000, self.projections))
        offsets = rng.normal(size=queries.shape)
        probe_keys = self.probe_sequences(queries)
        distance_grid = np.geomspace(0.01, 10, 100)
        hit_rates = [
            (self.buckets(queries + distance * offsets)[:, None] == probe_keys)
            .any(axis=1)
            .mean()
            for distance in distance_grid
        ]

        width = valid_distances.min() / distance_grid[-1]
        while width < valid_distances.max() / distance_grid[0]:
            miss_rates = (
                1 - np.interp(valid_distances / width, distance_grid, hit_rates)
            ) ** self.tables
            if 1 - miss_rates.mean() >= recall:
                break
            width *= 1.02
        return replace(self, width=float(width))

    def _strides(self) -> np.ndarray:
        """Return the key increment for one bin on each projection, modulo 2**64."""
        return np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, self.projections
        )


# Puts all vectors in one bucket, which makes the search exact.
EXHAUSTIVE = StableHashing(tables=1, projections=0, probes=1)
