"""Byte-level pre-tokenization: split texts into pieces whose boundaries BPE merges never cross.

A piece is a special token, an English contraction, a run of letters, digits or other symbols with
an optional leading space, or a run of whitespace. Most pieces in a text are duplicates, so
encoding only the distinct ones saves most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from quarterbook.llm.arrays import (
    binary_parts,
    flat_bytes,
    concat_lists,
    list_parts,
    concat_ranges,
)

# Larger chunks have a higher proportion of duplicate pieces.
ENCODING_CHUNK_BYTES = 4 * 2**20
# Contraction suffixes, without the leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Maps each character class to a representative character.
_CHAR_CLASSES = {r"[^\s\p{L}\p{N}]": "!", r"\p{L}": "a", r"\p{N}": "0", r"\s": " "}
_SPACE = ord(" ")


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a parsed tokenizer JSON uses only byte-level pre-tokenization and plain BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model["type"] == "BPE"
        and not any(model.get(option) for option in model_options)
        and not any(
            token[key] for token in config["added_tokens"] for key in token_options
        )
    )


def merge_pairs(config: dict) -> list[tuple[str, str]]:
    """Return the BPE merges in rank order. Older files store each as a space-separated string."""
    merges = config["model"]["merges"]
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
    ]


def special_tokens(config: dict) -> dict[bytes, int]:
    """Map each special token's UTF-8 bytes to its ID."""
    return {token["content"].encode(): token["id"] for token in config["added_tokens"]}


def bytes_to_unicode() -> str:
    """Return the byte-level alphabet, indexed by byte value.

    Printable non-space bytes map to themselves, and the rest to consecutive code points from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in chars
    )


def encode_by_piece(
    texts: pa.Array,
    special_ids: Mapping[bytes, int],
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return the token IDs of each text, calling ``encode`` on the distinct binary pieces."""
    data, text_offsets = flat_bytes(texts)
    piece_offsets = _piece_offsets(
        data, text_offsets, _special_spans(data, text_offsets, special_ids)
    )
    pieces = binary_parts(data, piece_offsets).dictionary_encode()

    special_idx = pc.index_in(
        pieces.dictionary, pa.array(list(special_ids), pa.large_binary())
    )
    special_idx = special_idx.fill_null(-1).to_numpy()
    special_lists = list_parts(
        np.array([*special_ids.values()], np.int32), np.arange(len(special_ids) + 1)
    )
    token_lists = pa.concat_arrays([special_lists, encode(pieces.dictionary)])
    piece_to_list = np.where(
        special_idx < 0, len(special_ids) + np.arange(len(special_idx)), special_idx
    )
    list_indices = piece_to_list.take(pieces.indices.to_numpy())
    return concat_lists(
        token_lists, list_indices, np.searchsorted(piece_offsets, text_offsets)
    )


def _special_spans(
    data: np.ndarray, text_offsets: np.ndarray, special_ids: Mapping[bytes, int]
) -> np.ndarray:
    longest_first = sorted(special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    text_bounds = pairwise(text_offsets.tolist())
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(data, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, special_spans: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each piece, followed by the end offset of the data."""
    padded = np.append(data, np.uint8(0))
    char_starts = np.flatnonzero(padded & 0xC0 != 0x80)
    lead_bytes = padded.take(char_starts)
    classes = _classify_code_points(np.arange(256)).take(lead_bytes)
    non_ascii = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct = np.unique(non_ascii)
    classes[lead_bytes >= 0x80] = _classify_code_points(distinct)[
        np.searchsorted(distinct, non_ascii)
    ]

    special_bounds = np.searchsorted(char_starts, special_spans)
    is_boundary = np.zeros(len(lead_bytes), bool)
    is_boundary[np.searchsorted(char_starts, text_offsets)] = is_boundary[
        special_bounds
    ] = True
    is_split = is_boundary.copy()
    is_split[1:] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. A space prefixes the next piece.
    is_last_whitespace = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_split[:-1] |= is_last_whitespace
    is_split[1:] &= ~(is_last_whitespace & (lead_bytes[:-1] == _SPACE))

    apostrophes = np.flatnonzero(is_split & (lead_bytes == ord("'")))
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[
                ~is_boundary[starts + offset] & (lead_bytes[starts + offset] == byte)
            ]
        is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True

    is_split[
        concat_ranges(
            special_bounds[:, 0] + 1, special_bounds[:, 1] - special_bounds[:, 0] - 1
        )
    ] = False
    return char_starts[is_split]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    # Use the tokenizers library's regex engine, since its Unicode version can differ from Python's.
    steps = [
        normalizers.Replace(Regex(pattern), label)
        for pattern, label in _CHAR_CLASSES.items()
    ]
    labels = normalizers.Sequence(steps).normalize_str(
        "".join(map(chr, code_points.tolist()))
    )
    return np.frombuffer(labels.encode(), np.uint8)
