"""Text normalization and tokenization, so matching ignores case, punctuation and whitespace."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import binary_parts, lengths_to_offsets, flat_bytes

SPACE = ord(" ")


@dataclass(frozen=True)
class NormalizedTexts:
    """A batch of normalized texts as code points, with a single space after each word."""

    chars: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    original_bounds: np.ndarray

    def original_position(
        self, text_index: np.ndarray, char_index: np.ndarray
    ) -> np.ndarray:
        """Return the offset of ``chars[char_index]`` in the original text at ``text_index``."""
        return self.origins[char_index] - self.original_bounds[text_index]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, encoded as indices into a vocabulary of distinct words."""

    distinct: list[str]
    ids: np.ndarray
    bounds: np.ndarray
    char_bounds: np.ndarray


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Lowercase texts, keeping only runs of letters, marks and digits. Texts must be non-null."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    alphabet = np.concatenate(
        (np.arange(128), np.unique(code_points[code_points >= 128]))
    )
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    char_map[alphabet] = [
        _normalize_code_point(chr(point)) for point in alphabet.tolist()
    ]
    chars = char_map.take(code_points)

    keep_mask = chars != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    origins = np.flatnonzero(keep_mask)
    original_bounds = lengths_to_offsets(
        np.array([len(text) + 1 for text in strings], np.int64)
    )
    bounds = np.searchsorted(origins, original_bounds)
    return NormalizedTexts(chars.take(origins), bounds, origins, original_bounds)


def split_words(normalized: NormalizedTexts) -> TokenizedTexts:
    """Split normalized texts into words and dictionary-encode them."""
    char_bounds = np.concatenate(([0], np.flatnonzero(normalized.chars == SPACE) + 1))
    encoded = binary_parts(normalized.chars, char_bounds).dictionary_encode()
    vocab = flat_bytes(encoded.dictionary)[0].tobytes().decode("utf-32-le")
    bounds = np.searchsorted(char_bounds, normalized.bounds)
    return TokenizedTexts(
        vocab.split(" ")[:-1], encoded.indices.to_numpy(), bounds, char_bounds
    )


def tokenize_text(text: str) -> list[str]:
    """Split a single short text into normalized words."""
    return "".join(chr(_normalize_code_point(char)) for char in text).split()


def _normalize_code_point(char: str) -> int:
    # Uppercase first, so lowercase variants (e.g. the two forms of sigma) map to one character.
    lower = char.upper().lower() if len(char.upper()) == 1 else char.lower()
    return ord(lower[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
