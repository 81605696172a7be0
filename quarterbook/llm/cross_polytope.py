"""Multi-probe cross-polytope locality-sensitive hashing (LSH).

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (NIPS 2015). A vector is rotated by three passes of random sign flips and fast Hadamard
transforms, and its hash is the nearest signed axis. A table's bucket code combines several hashes.
Each vector probes its primary bucket and the buckets of the next-nearest axes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

PROBES = 6
MISS_RATE = 1e-6

_PASSES = 3
_MIN_WIDTH = 16
_BUCKETS_PER_VECTOR = 16
_VALUES_PER_BATCH = 2**17
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CrossPolytope:
    """An LSH family of ``tables`` tables with ``hashes`` hashes each, determined by ``seed``."""

    tables: int
    hashes: int
    probes: int = PROBES
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        dimension: int,
        min_cosine: float,
        miss_rate: float = MISS_RATE,
    ) -> CrossPolytope:
        """Choose enough hashes to make false positives rare and enough tables for ``miss_rate``.

        Per-table recall is estimated on random pairs at exactly ``min_cosine``. Closer pairs are
        missed less often. This keeps recall independent of the number of vectors.
        """
        n_buckets = _BUCKETS_PER_VECTOR * max(n_vectors, 1)
        trial = cls(8, math.ceil(math.log(n_buckets, 2 * _padded_width(dimension))))
        first, noise = np.random.default_rng(0).normal(size=(2, 500, max(dimension, 2)))
        first = _l2_normalize(first)
        orthogonal = _l2_normalize(
            noise - (first * noise).sum(axis=1, keepdims=True) * first
        )
        second = min_cosine * first + math.sqrt(1 - min_cosine**2) * orthogonal
        recall = (
            (trial.codes(first) == trial.codes(second)[:, :, :1]).any(axis=2).mean()
        )
        return replace(
            trial, tables=math.ceil(math.log(miss_rate, 1 - recall.clip(1e-3, 0.99)))
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return 32-bit bucket codes by vector, table and probe. Probe 0 is the primary bucket."""
        width = _padded_width(vectors.shape[1])
        shape = (_PASSES, width, 1, self.tables, self.hashes)
        signs = np.random.default_rng([self.seed, width]).choice(
            np.float32([-1, 1]), shape
        )
        batch_size = max(_VALUES_PER_BATCH // signs[0].size, 1)
        codes = []
        for batch in np.split(
            _l2_normalize(vectors.astype(np.float64)),
            range(batch_size, len(vectors), batch_size),
        ):
            rotated = np.zeros((width, len(batch), 1, 1), np.float32)
            rotated[: batch.shape[1], :, 0, 0] = batch.T
            for sign_flips in signs:
                rotated = hadamard(rotated * sign_flips)
            codes.append(
                self._nearest_buckets(np.ascontiguousarray(np.moveaxis(rotated, 0, -1)))
            )
        return np.concatenate(codes).view(np.int32)

    def _nearest_buckets(self, rotated: np.ndarray) -> np.ndarray:
        """Combine one axis per hash into bucket codes, keeping the lowest-cost combinations.

        The cost is the sum of squared gaps in magnitude between each chosen axis and the best one.
        """
        axes = np.argsort(-np.abs(rotated), kind="stable")[..., : self.probes]
        values = np.take_along_axis(rotated, axes, -1)
        vertices = (2 * axes + (values < 0)).astype(np.uint32)
        axis_costs = (np.abs(values[..., :1]) - np.abs(values)) ** 2

        codes = vertices[:, :, 0]
        costs = axis_costs[:, :, 0]
        shape = (len(rotated), self.tables, -1)
        for hash_idx in range(1, self.hashes):
            codes = (
                codes[..., None] * _ODD_MULTIPLIER + vertices[:, :, hash_idx, None]
            ).reshape(shape)
            costs = (costs[..., None] + axis_costs[:, :, hash_idx, None]).reshape(shape)
            best = np.argsort(costs, kind="stable")[..., : self.probes]
            codes = np.take_along_axis(codes, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return codes


def hadamard(values: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform along the first axis in O(n log n)."""
    width, result = len(values), values
    for level in range(width.bit_length() - 1):
        halves = result.reshape(2**level, 2, -1)
        result = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
    return result.reshape(values.shape) / math.sqrt(width)


def _padded_width(dimension: int) -> int:
    return max(2 ** (dimension - 1).bit_length(), _MIN_WIDTH)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
