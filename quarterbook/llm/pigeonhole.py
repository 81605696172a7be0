"""Exact Hamming-distance self-join of 64-bit codes using the generalised pigeonhole principle.

See Qin, Wang, Xiao, Wang, Lin and Ishikawa, "GPH: similarity search in Hamming space" (ICDE 2018).
Partition the bits into m parts and assign each a threshold of at least -1, summing to d - m + 1.
Two codes within distance d are then within the threshold in at least one part. Any such allocation
is correct, so each code uses the one that minimises its estimated candidate and probe cost.
Correlated bits are grouped together to concentrate data skew in a few parts, which a code can skip
with a threshold of -1.

The statistics cover all codes and have a fixed size. They affect only the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.llm.columns import sum_batches
from quarterbook.llm.tiles import BLOCK_ROWS, map_tiles, tile_pairs, tiled
from quarterbook.operators.components import union_components

CODE_BITS = 64
# Shuffling one row takes about as long as checking this many candidates.
ROW_COST = 30

_HISTOGRAM_BITS = 16
_ROWS_PER_BATCH = 2**18


def hamming_links(
    codes_df: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance``.

    ``codes_df`` must have distinct ``id`` values and is scanned several times. ``n_parts`` defaults
    to the lowest-cost value for the row count: more codes use fewer, wider parts.
    """
    moments = sum_batches(
        codes_df, lambda batch: _bit_moments(_codes(batch)), (CODE_BITS + 1,) * 2
    )
    n_parts = n_parts or cheapest_part_count(int(moments[-1, -1]), max_distance)
    parts = correlated_parts(moments, n_parts)
    index = _Index(parts, _distance_counts(codes_df, parts, max_distance), max_distance)

    def verify_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = _codes(batch)
        distinct_codes, node_ids = np.unique(codes.view(np.int64), return_inverse=True)
        roots = np.arange(len(distinct_codes))
        for probe_idx, build_idx in tile_pairs(batch, _ROWS_PER_BATCH):
            is_match = (
                np.bitwise_count(codes[probe_idx] ^ codes[build_idx]) <= max_distance
            )
            roots = union_components(
                roots, node_ids[probe_idx[is_match]], node_ids[build_idx[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(distinct_codes)))
        return pa.record_batch(
            {"a": distinct_codes[non_roots], "b": distinct_codes[roots[non_roots]]}
        )

    buckets_df = codes_df.select("id").mapInArrow(
        index.rows, "bucket bigint, is_probe boolean, id bigint"
    )
    return map_tiles(
        tiled(buckets_df, block_rows), verify_candidates, "a bigint, b bigint"
    )


def cheapest_part_count(n_codes: int, max_distance: int) -> int:
    """Return the lowest-cost number of parts (at least two), assuming uniformly distributed codes."""

    def estimate_cost(n_parts: int) -> float:
        allocation = zip(
            _split_evenly(CODE_BITS, n_parts), _split_evenly(max_distance + 1, n_parts)
        )
        probe_cost = sum(
            _hamming_ball_size(w, budget) * (ROW_COST + n_codes / 2**w)
            for w, budget in allocation
        )
        return probe_cost + n_parts * ROW_COST

    return min(
        range(2, min(max(max_distance + 1, 2), CODE_BITS) + 1), key=estimate_cost
    )


def correlated_parts(moments: np.ndarray, n_parts: int) -> list[list[int]]:
    """Partition the bits into near-equal parts, greedily adding the most correlated bit to each."""
    means = moments / max(moments[-1, -1], 1)
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # Constant bits cannot distinguish codes, so group them together as well.
    is_constant = covariance.diagonal() == 0
    corr = np.abs(covariance) / std_products.clip(1e-12) + np.outer(
        is_constant, is_constant
    )
    np.fill_diagonal(corr, 0)

    unassigned, parts = list(range(CODE_BITS)), []
    for width in _split_evenly(CODE_BITS, n_parts):
        part = []
        while len(part) < width:
            part.append(
                unassigned.pop(
                    corr[np.ix_(unassigned, part or unassigned)].sum(axis=1).argmax()
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds per part and code, by dynamic programming over the parts.

    ``costs[part, budget, code]`` is the cost of threshold ``budget - 1``. Each code's budgets must
    sum to the largest budget, which is the maximum distance plus one.
    """
    n_parts, n_budgets, n_codes = costs.shape
    min_costs = np.full((n_budgets, n_codes), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for part in range(n_parts):
        for total in reversed(range(n_budgets)):
            options = costs[part, : total + 1] + min_costs[total::-1]
            choices[part, total], min_costs[total] = options.argmin(
                axis=0
            ), options.min(axis=0)

    budgets = np.zeros((n_parts, n_codes), np.int64)
    remaining = np.full(n_codes, n_budgets - 1)
    for part in reversed(range(n_parts)):
        budgets[part] = choices[part, remaining, np.arange(n_codes)]
        remaining -= budgets[part]
    return budgets - 1


class _Index:
    """Generates the build-side and probe-side rows for each code."""

    def __init__(
        self,
        parts: list[list[int]],
        distance_counts: list[list[np.ndarray]],
        max_distance: int,
    ) -> None:
        self._parts = parts
        self._distance_counts = distance_counts
        self._reaches = range(max_distance + 2)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in map(_codes, batches):
            costs = [self._costs(codes, part) for part in range(len(self._parts))]
            for part, thresholds in enumerate(allocate_thresholds(np.stack(costs))):
                yield from self._within(codes, part, 0, is_probe=False)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    probe_codes = codes[thresholds == threshold]
                    yield from self._within(probe_codes, part, threshold, is_probe=True)

    def _costs(self, codes: np.ndarray, part: int) -> np.ndarray:
        """Estimate candidate plus probe cost per budget, assuming independent bit groups."""
        bits = self._parts[part]
        tables = self._distance_counts[part]
        first, *others = (
            table[:, _gather_bits(codes, g)]
            for table, g in zip(tables, _split_bit_groups(bits))
        )
        histogram, n_codes = first, tables[0][0].sum()
        for other in others:
            convolved = [
                (histogram[: d + 1] * other[d::-1]).sum(axis=0)
                for d in range(len(other))
            ]
            histogram = np.stack(convolved) / n_codes
        n_candidates = np.vstack((np.zeros(len(codes)), histogram.cumsum(axis=0)))
        n_probes = np.array(
            [_hamming_ball_size(len(bits), budget) for budget in self._reaches],
            np.float64,
        )
        return n_candidates + ROW_COST * n_probes[:, None]

    def _within(
        self, codes: np.ndarray, part: int, distance: int, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        """Emit a row per code for each of the part's buckets within ``distance`` of the code's bucket."""
        bits = self._parts[part]
        bit_masks = [2**pos for pos in range(len(bits))]
        flip_masks = np.array(
            [sum(f) for n in range(distance + 1) for f in combinations(bit_masks, n)]
        )
        chunk_size = max(_ROWS_PER_BATCH // len(flip_masks), 1)
        for chunk in np.split(codes, range(chunk_size, len(codes), chunk_size)):
            buckets = (
                _gather_bits(chunk, bits)[:, None] ^ flip_masks
            ).ravel() * CODE_BITS + part
            ids = np.repeat(chunk.view(np.int64), len(flip_masks))
            flags = np.full(len(buckets), is_probe)
            yield pa.record_batch({"bucket": buckets, "is_probe": flags, "id": ids})


def _distance_counts(
    codes_df: DataFrame, parts: list[list[int]], max_distance: int
) -> list[list[np.ndarray]]:
    """Count the codes at each Hamming distance from each value, per bit group of each part."""
    groups = [group for part in parts for group in _split_bit_groups(part)]
    n_bins = 2 ** max(map(len, groups))

    def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_gather_bits(_codes(batch), g), minlength=n_bins)
                for g in groups
            ]
        )

    tables = np.zeros((len(groups), max_distance + 1, n_bins))
    tables[:, 0] = sum_batches(codes_df, build_histograms, (len(groups), n_bins))
    for pos in range(n_bins.bit_length() - 1):
        tables[:, 1:] += tables[:, :-1, np.arange(n_bins) ^ 2**pos]
    return [
        [tables[groups.index(group)] for group in _split_bit_groups(part)]
        for part in parts
    ]


def _bit_moments(codes: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix of set bits, including an extra bit that is always set."""
    bits = np.ones((len(codes), CODE_BITS + 1))
    bits[:, :-1] = codes[:, None] >> np.arange(CODE_BITS, dtype=np.uint64) & 1
    return bits.T @ bits


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["id"].to_numpy().view(np.uint64)


def _gather_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each code into an integer."""
    return sum((codes >> bit & 1) << pos for pos, bit in enumerate(bits)).astype(
        np.int64
    )


def _split_bit_groups(part: list[int]) -> list[list[int]]:
    """Split a part into bit groups that are narrow enough for a histogram."""
    return [
        group.tolist()
        for group in np.array_split(part, -(-len(part) // _HISTOGRAM_BITS))
    ]


def _hamming_ball_size(width: int, budget: int) -> int:
    """Count the ``width``-bit values that differ from a given value in fewer than ``budget`` bits."""
    return sum(math.comb(width, distance) for distance in range(budget))


def _split_evenly(total: int, count: int) -> list[int]:
    return [(total + count - 1 - i) // count for i in range(count)]
