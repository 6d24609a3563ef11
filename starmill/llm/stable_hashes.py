"""Multi-probe locality-sensitive hashing (LSH) with Gaussian random projections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class StableHashes:
    """LSH functions ``floor(dot(direction, point) + shift)``, as arrays indexed by hash and table.

    A bucket id is a random linear combination of its hash values, wrapped to 64 bits, so
    incrementing one hash value just adds that hash's multiplier.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(
        cls, n_hashes: int, n_tables: int, n_dims: int, width: float
    ) -> StableHashes:
        """Sample hash functions with the given slot width. Deterministic for the same arguments."""
        rng = np.random.default_rng(0)
        shape = (n_hashes, n_tables)
        directions = rng.normal(size=(*shape, n_dims)) / width
        return cls(
            directions, rng.random(shape), rng.integers(1 << 62, size=shape) * 2 + 1
        )

    def narrowed(self, n_hashes: int) -> StableHashes:
        """Keep each table's first ``n_hashes`` hashes, enlarging buckets. Zero gives one bucket."""
        selection = slice(n_hashes), slice(None if n_hashes else 1)
        return StableHashes(
            self.directions[selection],
            self.shifts[selection],
            self.multipliers[selection],
        )

    def probes(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the bucket ids to probe per point and table, starting with the point's own bucket.

        The rest are ranked by their probability of containing a neighbour. A neighbour's projection
        is normally distributed around the point's, so this probability decreases with the sum of
        squared distances to the slot boundaries between the two buckets.
        """
        projections = np.tensordot(points, self.directions, (1, 2)) + self.shifts
        slots = np.floor(projections)
        buckets = (slots.astype(np.int64) * self.multipliers).sum(axis=1)[..., None]
        costs = np.zeros(buckets.shape)
        slot_offsets = (projections - slots).swapaxes(0, 1)[..., None]
        for offset, step in (
            zip(slot_offsets, self.multipliers[..., None]) if n_probes > 1 else ()
        ):
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=-1
            )
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=-1)
            top_indices = np.argsort(costs, kind="stable")[..., :n_probes]
            costs, buckets = (
                np.take_along_axis(values, top_indices, -1)
                for values in (costs, buckets)
            )
        return buckets
