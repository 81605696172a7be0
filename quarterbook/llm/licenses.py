"""Detect license texts and notices in documents using patience alignment against templates.

Texts and templates are compared as lowercase words. A word-overlap prefilter first discards the
texts, and then the windows within a text, that cannot cover enough of a template. The remaining
windows are aligned with the template. Windows are short, so a word can be unique within one even if
the document uses it elsewhere or has several notices. Coverage is the fraction of template words
that align.

The templates are sent to every task, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.llm import patience
from quarterbook.llm.columns import apply_in_chunks, sanitize_text
from quarterbook.llm.words import normalize_texts, split_words, tokenize_text

MIN_COVERAGE = 0.8
STANDARD_TEMPLATES = str(Path(__file__).with_name("license_templates.txt"))

# Maximum ratio of match length to template length, in words. The slack allows for names, dates, etc.
_MAX_SPAN_RATIO = 1.3
_MATCHES_SCHEMA = "array<struct<license string, form string, coverage double, start bigint, end bigint>>"
_MATCH_FIELDS = {
    "license": pa.string(),
    "form": pa.string(),
    "coverage": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}


@dataclass(frozen=True)
class Template:
    """The reference ``text`` for one ``form`` of a ``license``. Words in braces must all align."""

    license: str
    form: str
    text: str


def read_templates(path: str = STANDARD_TEMPLATES) -> list[Template]:
    """Read templates from a file where each starts with a ``== LICENSE FORM`` header line."""
    sections = re.split(
        r"^== ", Path(path).read_text(encoding="utf-8"), flags=re.MULTILINE
    )
    return [Template(*section.split(maxsplit=2)) for section in sections[1:]]


def with_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``licenses`` column of matches (license, form, coverage, start, end) in text order.

    Overlaps are resolved by most aligned words, then most required words, then highest coverage,
    then template order. Null or empty texts have no matches.
    """
    scanner = _Scanner(
        read_templates() if templates is None else templates, min_coverage
    )
    return docs_df.withColumn(
        "licenses", apply_in_chunks(scanner.scan, sanitize_text(), _MATCHES_SCHEMA)
    )


class _Match(NamedTuple):
    pattern: _Pattern
    aligned: int
    first_word: int
    last_word: int

    def merit(self) -> tuple[int, int, int]:
        return self.aligned, len(self.pattern.required), -len(self.pattern.words)


class _Pattern:
    """A template encoded as word IDs. Unseen words are added to ``vocab`` in place."""

    def __init__(
        self, template: Template, vocab: dict[str, int], min_coverage: float
    ) -> None:
        self.template = template
        self.words = []
        self.required = set()
        for i, part in enumerate(re.split("[{}]", template.text)):
            for word in tokenize_text(part):
                self.required |= {len(self.words)} if i % 2 else set()
                self.words.append(vocab.setdefault(word, len(vocab)))
        if not self.words:
            raise ValueError(f"the {template.license} {template.form} has no words")
        self.needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)
        self._width = int(_MAX_SPAN_RATIO * len(self.words))
        self._distinct, self._counts = np.unique(self.words, return_counts=True)

    def may_match(self, word_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the rows with enough template words, including all required ones."""
        overlap = np.minimum(word_counts[:, self._distinct], self._counts).sum(axis=1)
        required_ids = [self.words[pos] for pos in self.required]
        return (overlap >= self.needed) & word_counts[:, required_ids].all(axis=1)

    def matches(self, word_ids: np.ndarray) -> Iterator[_Match]:
        """Yield non-overlapping matches in a text encoded as word IDs."""
        is_matched = np.zeros(len(word_ids), bool)
        for start, stop in self._stretches(word_ids):
            if not is_matched[start:stop].any():
                pairs = patience.align(word_ids[start:stop].tolist(), self.words)
                if len(pairs) >= self.needed and self.required <= {
                    pos for _, pos in pairs
                }:
                    first = start + pairs[0][0]
                    last = start + pairs[-1][0]
                    is_matched[first : last + 1] = True
                    yield _Match(self, len(pairs), first, last)

    def _stretches(self, word_ids: np.ndarray) -> list[tuple[int, int]]:
        """Return windows with enough template words, sorted by highest overlap, then shortest."""
        # For each occurrence, find the earliest window start for which it counts toward the
        # overlap. Repeats beyond the word's count in the template are ignored.
        min_starts = np.full(len(word_ids), len(word_ids))
        for word_id, max_count in zip(self._distinct, self._counts):
            positions = np.flatnonzero(word_ids == word_id)
            lagged_positions = np.concatenate((np.full(max_count, -1), positions))[
                : len(positions)
            ]
            min_starts[positions] = (
                np.maximum(lagged_positions, positions - self._width) + 1
            )
        starts = np.flatnonzero(min_starts < len(word_ids))
        overlap = np.searchsorted(np.sort(min_starts[starts]), starts, "right")
        overlap -= np.arange(len(starts))

        windows = []
        for start, count in zip(
            starts[overlap >= self.needed], overlap[overlap >= self.needed]
        ):
            length = (
                np.flatnonzero(min_starts[start : start + self._width] <= start)[-1] + 1
            )
            windows.append((-count, length, start))
        return [
            (int(start), int(start + length)) for _, length, start in sorted(windows)
        ]


class _Scanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._numbers: dict[str, int] = {}
        self._patterns = [
            _Pattern(template, self._numbers, min_coverage) for template in templates
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        words = split_words(normalized)
        vocab_ids = np.array(
            [self._numbers.get(word, -1) for word in words.distinct], np.int64
        )
        word_ids = vocab_ids[words.ids]
        positions = np.flatnonzero(word_ids >= 0)
        counts = np.zeros((len(texts), len(self._numbers)), np.int32)
        np.add.at(
            counts,
            (
                np.searchsorted(words.bounds, positions, "right") - 1,
                word_ids[positions],
            ),
            1,
        )

        matches_by_row = [[] for _ in range(len(texts))]
        for pattern in self._patterns:
            for i in np.flatnonzero(pattern.may_match(counts)):
                matches_by_row[i] += pattern.matches(
                    word_ids[words.bounds[i] : words.bounds[i + 1]]
                )

        def to_record(row_idx: int, match: _Match) -> tuple:
            char_bounds = words.char_bounds[words.bounds[row_idx] :]
            template = match.pattern.template
            start = normalized.original_position(row_idx, char_bounds[match.first_word])
            end = normalized.original_position(
                row_idx, char_bounds[match.last_word + 1] - 1
            )
            coverage = match.aligned / len(match.pattern.words)
            return template.license, template.form, coverage, start, end

        rows = [
            [to_record(i, m) for m in _resolve_overlaps(matches)]
            for i, matches in enumerate(matches_by_row)
        ]
        return pa.array(rows, pa.list_(pa.struct(_MATCH_FIELDS)))


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Greedily select the highest-ranked non-overlapping matches and return them in text order."""
    selected, covered_positions = [], set()
    for match in sorted(matches, key=_Match.merit, reverse=True):
        positions = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
