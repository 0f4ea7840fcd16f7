"""Multi-probe locality-sensitive hashing (LSH) with Gaussian (2-stable) projections.

The hash family is from Datar, Immorlica, Indyk and Mirrokni (SoCG 2004), and the probe sequence
follows Lv, Josephson, Wang, Charikar and Li, "Multi-probe LSH" (VLDB 2007). An extra coordinate
reduces maximum inner product search to nearest neighbour search, as in Neyshabur and Srebro
(ICML 2015).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

MAX_HASHES = 32
# Slot width as a multiple of the distance within which most of a query's neighbours lie.
_WIDTH_PER_DISTANCE = 4.0


@dataclass(frozen=True)
class HashTables:
    """A set of ``tables`` LSH tables, each keyed by the slots of ``hashes`` random projections.

    ``radius`` is the maximum norm of an indexed vector. With ``hashes=0`` (the default) there is a
    single bucket and search is exhaustive.
    """

    dimension: int
    radius: float
    tables: int = 1
    hashes: int = 0
    probes: int = 1
    width: float = 1.0
    seed: int = 0

    def indexed_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
        return np.column_stack([scaled, np.zeros(len(scaled))])

    def buckets(self, points: np.ndarray, table: int) -> np.ndarray:
        return self._project(points, table)[0]

    def probed_buckets(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return each point's probe sequence, with the buckets likeliest to hold a neighbour first.

        A perturbation shifts some hashes to an adjacent slot. Its success probability decreases with
        its cost, the sum of squared distances to the slot boundaries it crosses. Keeping only the
        ``probes`` lowest-cost perturbations after each hash yields the exact lowest-cost set overall.
        """
        base_buckets, slot_offsets, strides = self._project(points, table)
        buckets, costs = base_buckets[:, None], np.zeros((len(points), 1))
        for offset, stride in zip(slot_offsets.T[:, :, None], strides):
            buckets = np.hstack([buckets, buckets - stride, buckets + stride])
            costs = np.hstack([costs, costs + offset**2, costs + (1 - offset) ** 2])
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets, costs = (
                np.take_along_axis(values, top_indices, 1)
                for values in (buckets, costs)
            )
        return buckets

    def tuned(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> HashTables:
        """Return the most selective tables that achieve ``recall`` on the given ground-truth pairs."""
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        query_points = self.query_points(unique_queries)
        neighbour_points = self.indexed_points(neighbours)
        distance = np.quantile(
            np.linalg.norm(query_points[query_indices] - neighbour_points, axis=1),
            recall,
        )
        width = _WIDTH_PER_DISTANCE * max(float(distance), 1e-6)
        low, high = 0, MAX_HASHES + 1
        while high - low > 1:
            candidate = replace(self, hashes=(low + high) // 2, width=width)
            hits = np.zeros(len(neighbour_points), bool)
            for table in range(self.tables):
                probed = candidate.probed_buckets(query_points, table)[query_indices]
                hits |= (
                    probed == candidate.buckets(neighbour_points, table)[:, None]
                ).any(axis=1)
            if hits.mean() >= recall:
                low = candidate.hashes
            else:
                high = candidate.hashes
        return replace(self, hashes=low, width=width, tables=self.tables if low else 1)

    def _project(self, points: np.ndarray, table: int):
        """Return bucket ids, fractional offsets within slots, and each hash's bucket id stride."""
        rng = np.random.default_rng([self.seed, table])
        directions = rng.standard_normal((self.dimension + 1, MAX_HASHES))[
            :, : self.hashes
        ]
        shifts = rng.random(MAX_HASHES)[: self.hashes]
        strides = rng.integers(2**62, size=MAX_HASHES)[: self.hashes]
        slots, slot_offsets = np.divmod(points @ directions / self.width + shifts, 1)
        return slots.astype(np.int64) @ strides, slot_offsets, strides
