"""Approximate search for passages of known items in texts, filtered by the q-gram lemma.

See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all ε-matches over a given
length" (2006). If a passage of n characters occurs with at most k edits, at least
n + 1 - q (k + 1) of its q-grams are unchanged, and they lie on k + 1 adjacent diagonals of the edit
matrix. Shared q-grams are therefore counted in bands of diagonals that overlap by k, and a passage
is aligned only within bands where it reaches the threshold. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    list_parts,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from quarterbook.llm.words import NormalizedTexts, normalize_texts

MATCHES_SCHEMA = "array<struct<item_id bigint, coverage double, edits bigint, start bigint, end bigint>>"

_HITS_AT_ONCE = 2**20
_ALIGNMENT_BATCH_SIZE = 2**12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching item passages. Lengths are in characters of normalized text.

    A passage is any ``passage_chars`` consecutive characters of an item. A shorter item is a
    single passage, and items under ``min_chars`` are skipped to avoid chance matches. A match
    allows ``edit_rate`` edits per character, capped so that at least one q-gram stays intact.
    """

    passage_chars: int = 64
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars and self.edit_rate >= 0
        ):
            raise ValueError(
                "expected 1 <= q <= min_chars <= passage_chars and edit_rate >= 0"
            )

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length."""
        return np.minimum(
            (self.edit_rate * lengths + 1e-9).astype(np.int64), lengths // self.q - 1
        )


class ItemIndex:
    """Index of the q-grams and passages in the concatenated, normalized item texts."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: MatchRule) -> None:
        normalized = normalize_texts(texts)
        self._rule = rule
        self._item_ids = item_ids
        self._chars = normalized.chars
        self._item_lengths = lengths = (np.diff(normalized.bounds) - 1).clip(0)

        excess_chars = (lengths - rule.passage_chars).clip(0)
        n_passages = np.where(lengths >= rule.min_chars, excess_chars + 1, 0)
        self._items = segment_ids(lengths_to_offsets(n_passages))
        self._starts = concat_ranges(normalized.bounds[:-1], n_passages)
        self._lengths = (lengths - excess_chars)[self._items]
        self._ends = self._starts + self._lengths
        self._budgets = rule.allowed_edits(self._lengths)
        self._needed = self._lengths + 1 - rule.q * (self._budgets + 1)
        self._slack = int(self._budgets.max(initial=0))
        # Bands start every 2 ** _band_bits diagonals and are twice that wide.
        self._band_bits = self._slack.bit_length()
        self._place_bits = len(self._chars).bit_length()

        searchable = np.flatnonzero(n_passages)
        positions = concat_ranges(
            normalized.bounds[searchable], lengths[searchable] + 1 - rule.q
        )
        self._slot_bits = self._place_bits + 3
        slots = self._slots(self._chars)[positions]
        self._places_by_slot = positions[np.argsort(slots, kind="stable")].astype(
            np.int32
        )
        sizes = np.bincount(slots, minlength=2**self._slot_bits)
        self._slot_is_used = sizes > 0
        self._slot_bounds = lengths_to_offsets(sizes).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return a ``MATCHES_SCHEMA`` array per text, with one entry per matched item."""
        normalized = normalize_texts(texts)
        matches = [np.empty((4, 0), np.int64)]
        for text_positions, item_positions in self._shared_grams(normalized.chars):
            regions = self._regions(text_positions, item_positions, normalized.bounds)
            for offset in range(0, regions.shape[1], _ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._verified(
                        normalized, *regions[:, offset:][:, :_ALIGNMENT_BATCH_SIZE]
                    )
                )
        return self._by_item(normalized, *np.hstack(matches))

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add extra candidates."""
        n_grams = max(len(chars) + 1 - self._rule.q, 0)
        hashes = np.zeros(n_grams, np.uint32)
        for shift in range(self._rule.q):
            hashes ^= chars[shift : shift + n_grams]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._slot_bits)

    def _shared_grams(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield position pairs of q-gram hits, in bounded batches that overlap by one passage."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._slot_is_used.take(slots))
        starts = self._slot_bounds.take(slots[positions])
        counts = self._slot_bounds.take(slots[positions] + 1) - starts
        for base_slice in bounded_slices(counts, _HITS_AT_ONCE):
            batch = slice(
                base_slice.start,
                base_slice.stop + self._rule.passage_chars + self._slack,
            )
            item_positions = self._places_by_slot.take(
                concat_ranges(starts[batch], counts[batch])
            )
            yield np.repeat(positions[batch], counts[batch]), item_positions

    def _regions(
        self,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
        text_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return (text, passage, earliest start) candidates from bands with enough hits."""
        stride = 2**self._place_bits
        min_hits = int(self._needed.min())
        half_bands = (text_positions - item_positions + stride) >> self._band_bits
        bands = np.concatenate((half_bands, half_bands - 1))
        hits = np.sort(bands * stride + np.tile(item_positions, 2))

        # The first hit of a match must be followed by enough hits within one passage length.
        hit_spans = hits[min_hits - 1 :] - hits[: max(len(hits) + 1 - min_hits, 0)]
        first_hits = np.flatnonzero(hit_spans < self._rule.passage_chars)
        bands, positions = np.divmod(hits[first_hits], stride)
        stop = np.searchsorted(self._starts, positions, "right")

        # An item's passages share one threshold, so a candidate must cover the last required hit.
        last_hits = first_hits + self._needed[stop - 1] - 1
        min_ends = hits.take(last_hits, mode="clip") - bands * stride + self._rule.q
        start = np.searchsorted(self._ends, min_ends)
        is_candidate = (last_hits < len(hits)) & (start < stop)
        bands = bands[is_candidate]
        start = start[is_candidate]
        stop = stop[is_candidate]

        # Adjacent hits share most of their passages, so deduplicate passages within each band.
        start[1:] = np.maximum(
            start[1:], np.where(bands[1:] == bands[:-1], stop[:-1], 0)
        )
        bands = np.repeat(bands, stop - start)
        passages = concat_ranges(start, stop - start)

        # A band can cross text boundaries, so emit a candidate for each text it overlaps.
        window_starts = (
            self._starts[passages] + (bands << self._band_bits) - stride - self._slack
        )
        window_ends = window_starts + self._lengths[passages] + self._band_width()
        start = np.searchsorted(text_offsets[1:], window_starts, "right")
        counts = np.searchsorted(text_offsets[:-1], window_ends) - start
        return np.vstack(
            (
                concat_ranges(start, counts),
                np.repeat([passages, window_starts], counts, axis=1),
            )
        )

    def _band_width(self) -> int:
        """Return the number of diagonals in a band, padded on both sides to allow for edits."""
        return 2 * 2**self._band_bits + 2 * self._slack

    def _verified(
        self,
        normalized: NormalizedTexts,
        text_ids: np.ndarray,
        passages: np.ndarray,
        window_starts: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates by banded alignment and return (text, passage, edits, end) matches."""
        diagonals = np.arange(self._band_width(), dtype=np.int32)[:, None]
        positions = (
            window_starts
            + np.arange(self._rule.passage_chars + len(diagonals))[:, None]
        )
        in_bounds = (positions >= normalized.bounds[text_ids]) & (
            positions < normalized.bounds[text_ids + 1] - 1
        )
        window = np.where(in_bounds, normalized.chars.take(positions, mode="clip"), 0)

        lengths = self._lengths[passages]
        starts = self._starts[passages]
        cost_type = np.min_scalar_type(self._rule.passage_chars + len(diagonals))
        costs, final_costs = np.zeros((2, len(diagonals), len(passages)), cost_type)
        for row in range(lengths.max()):
            expected_chars = self._chars.take(starts + row, mode="clip")
            next_costs = costs + (
                window[row : row + len(diagonals)] != expected_chars
            ).view(np.uint8)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Power-of-two gaps combine to cover every insertion length within the edit limit.
            for gap in (2**bit for bit in range(self._band_bits)):
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs = next_costs
            completed = np.flatnonzero(lengths == row + 1)
            final_costs[:, completed] = costs[:, completed]

        edits = final_costs.min(axis=0)
        ends = window_starts + lengths + final_costs.argmin(axis=0)
        return np.vstack((text_ids, passages, edits, ends))[
            :, edits <= self._budgets[passages]
        ]

    def _by_item(
        self, normalized: NormalizedTexts, *matches: np.ndarray
    ) -> pa.ListArray:
        """Aggregate passage matches by text and item."""
        text_ids, passages, edits, ends = np.vstack(matches)[
            :, np.lexsort(matches[1::-1])
        ]
        group_offsets = run_offsets(text_ids, self._items[passages])
        group_starts = group_offsets[:-1]
        added_coverage = np.minimum(
            np.diff(self._ends[passages], prepend=0), self._lengths[passages]
        )
        added_coverage[group_starts] = self._lengths[passages[group_starts]]

        text_idx = text_ids[group_starts]
        item_idx = self._items[passages[group_starts]]
        text_range = normalized.bounds[text_idx], normalized.bounds[text_idx + 1] - 2
        first_char = np.minimum.reduceat(
            ends - self._lengths[passages], group_starts
        ).clip(*text_range)
        last_char = np.maximum.reduceat(ends - 1, group_starts).clip(*text_range)
        entries = to_struct_array(
            item_id=self._item_ids.take(item_idx),
            coverage=segment_sums(added_coverage, group_offsets)
            / self._item_lengths[item_idx],
            edits=np.minimum.reduceat(edits, group_starts),
            start=normalized.original_position(text_idx, first_char),
            end=normalized.original_position(text_idx, last_char) + 1,
        )
        return list_parts(
            entries, np.searchsorted(text_idx, np.arange(len(normalized.bounds)))
        )
