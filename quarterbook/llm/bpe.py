"""Byte-level BPE encoding and decoding, with a segment tree over the ranks of adjacent pairs.

Each leaf of a piece's tree holds the rank and position of one pair, and each internal node holds
the minimum of its children. The root is thus the leftmost pair with the lowest rank. Each merge
updates three leaves, so a piece of n bytes takes O(n log n) steps. The trees of many pieces share
one array for vectorized updates, and duplicate pieces within a chunk are encoded only once.

No shuffle is required. The vocabulary is sent to every task; its size is independent of the corpus.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm import pieces
from quarterbook.llm.arrays import (
    binary_parts,
    bounded_slices,
    lengths_to_offsets,
    flat_bytes,
    list_parts,
    concat_ranges,
    to_struct_array,
)
from quarterbook.llm.columns import apply_in_chunks, sanitize_text, with_fields
from quarterbook.llm.pieces import ENCODING_CHUNK_BYTES

_NO_TOKEN = -1
_NO_RANK = 2**30
_POSITION_BITS = 32
_LEAVES_PER_BATCH = 2**16
# Below this many trees, vectorized updates are slower than updating each tree in pure Python.
_MIN_BATCH_SIZE = 16


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` by encoding ``text``. Null or empty text produces an empty list.

    Special token strings in the text are encoded as those tokens. No extra tokens are inserted.
    """
    ids = apply_in_chunks(
        vocabulary.encode, sanitize_text(), "array<int>", ENCODING_CHUNK_BYTES
    )
    return docs.withColumn("token_ids", ids)


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``.

    Null lists, null ids and unknown ids decode to empty text. Invalid UTF-8 becomes U+FFFD.
    """
    return df.withColumn(
        "decoded", apply_in_chunks(vocabulary.decode, F.col("token_ids"), "string")
    )


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and the text ``decoded`` from them, using one Python worker for both."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return to_struct_array(token_ids=ids, decoded=vocabulary.decode(ids))

    return_type = "struct<token_ids array<int>, decoded string>"
    return with_fields(
        docs,
        apply_in_chunks(
            encode_and_decode, sanitize_text(), return_type, ENCODING_CHUNK_BYTES
        ),
    )


class Vocabulary:
    """The tokens and merges of a byte-level BPE file in the ``tokenizers`` JSON format."""

    def __init__(self, path: str) -> None:
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not pieces.is_plain_byte_bpe(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = tokenizer["model"]["vocab"]
        byte_to_char = pieces.bytes_to_unicode()
        self._specials = pieces.special_tokens(tokenizer)
        self._size = max(*vocab.values(), *self._specials.values()) + 1
        self._byte_ids = np.array([vocab[char] for char in byte_to_char], np.int32)

        merges = pieces.merge_pairs(tokenizer)
        pair_ids = np.array(
            [(vocab[left], vocab[right]) for left, right in merges]
        ).reshape(-1, 2)
        self._pairs_by_rank = pd.Index(self._pair_keys(pair_ids[:, 0], pair_ids[:, 1]))
        self._rank_of_pair = {key: rank for rank, key in enumerate(self._pairs_by_rank)}
        self._ids_by_rank = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        # The extra last entry maps unknown ids to empty bytes.
        id_to_bytes = [b""] * (self._size + 1)
        for token, token_id in vocab.items():
            is_mapped = char_to_byte.keys() >= set(token)
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_mapped else token.encode()
            )
        for token_bytes, token_id in self._specials.items():
            id_to_bytes[token_id] = token_bytes
        self._spellings = pa.array(id_to_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return pieces.encode_by_piece(texts, self._specials, self._encode_pieces)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        data, token_offsets = flat_bytes(self._spellings.take(lookup_ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        byte_strings = binary_parts(
            data, token_offsets[lengths_to_offsets(lengths)]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _encode_pieces(self, unique_pieces: pa.Array) -> pa.ListArray:
        data, offsets = flat_bytes(unique_pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = self._byte_ids[data]

        # Pad to the next power of two above the length, so at least one leaf is empty.
        widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths):
            bucket_indices = np.flatnonzero(widths == width)
            for batch_slice in bounded_slices(
                widths[bucket_indices], _LEAVES_PER_BATCH
            ):
                batch_indices = bucket_indices[batch_slice]
                positions = concat_ranges(starts[batch_indices], lengths[batch_indices])
                mask = np.arange(width) < lengths[batch_indices, None]
                rows = np.full(mask.shape, _NO_TOKEN, np.int64)
                rows[mask] = tokens[positions]
                if len(rows) < _MIN_BATCH_SIZE:
                    tokens[positions] = np.array(
                        list(map(self._merged_alone, rows.tolist()))
                    )[mask]
                else:
                    tokens[positions] = self._merged(rows)[mask]

        token_positions = np.flatnonzero(tokens != _NO_TOKEN)
        return list_parts(
            tokens[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _merged(self, rows: np.ndarray) -> np.ndarray:
        """Apply all merges within each row of tokens. Each merge clears the right token's slot.

        Every row ends in a padding slot, which acts as a sentinel neighbour for both ends.
        """
        tokens = rows.ravel()
        positions = np.arange(rows.size).reshape(rows.shape)
        prev_pos, next_pos = (
            np.roll(positions, shift, axis=1).ravel() for shift in (1, -1)
        )

        def get_priority(pos: np.ndarray) -> np.ndarray:
            keys = self._pair_keys(tokens[pos], tokens[next_pos[pos]])
            ranks = self._pairs_by_rank.get_indexer(keys)
            return np.where(ranks < 0, _NO_RANK, ranks) << _POSITION_BITS | pos

        trees = _MinSegmentTrees(get_priority(positions.ravel()).reshape(rows.shape))
        active_rows = np.arange(len(rows))
        while True:
            ranks, left = np.divmod(trees.roots(active_rows), 2**_POSITION_BITS)
            mergeable = ranks < _NO_RANK
            if not mergeable.any():
                return tokens.reshape(rows.shape)
            active_rows, ranks, left = (
                active_rows[mergeable],
                ranks[mergeable],
                left[mergeable],
            )
            right = next_pos[left]
            tokens[left], tokens[right] = self._ids_by_rank[ranks], _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate((prev_pos[left], left, right))
            trees.update(changed, get_priority(changed))

    def _merged_alone(self, tokens: list[int]) -> list[int]:
        """Single-row version of ``_merged``. Tree node n has children 2n and 2n + 1."""
        width = len(tokens)
        prev_pos, next_pos = (
            [(pos + step) % width for pos in range(width)] for step in (-1, 1)
        )

        def get_priority(pos: int) -> int:
            key = self._pair_keys(tokens[pos], tokens[next_pos[pos]])
            return self._rank_of_pair.get(key, _NO_RANK) << _POSITION_BITS | pos

        tree = [0] * width + list(map(get_priority, range(width)))
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> _POSITION_BITS) < _NO_RANK:
            left = tree[1] % 2**_POSITION_BITS
            right = next_pos[left]
            tokens[left], tokens[right] = self._ids_by_rank.item(rank), _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], left, right):
                node, value = width + pos, get_priority(pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return tokens

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + 1) * (self._size + 1) + (right + 1)


class _MinSegmentTrees:
    """One segment tree per row of leaves, stored level by level. The width is a power of two."""

    def __init__(self, leaves: np.ndarray) -> None:
        self._levels = [leaves.ravel()]
        while len(children := self._levels[-1]) > len(leaves):
            self._levels.append(np.minimum(children[0::2], children[1::2]))

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        return self._levels[-1][tree_indices]

    def update(self, nodes: np.ndarray, values: np.ndarray) -> None:
        """Set the leaves at ``nodes``, indexed across all trees, and recompute their ancestors."""
        self._levels[0][nodes] = values
        for children, parents in zip(self._levels, self._levels[1:]):
            min_values = np.minimum(children[nodes], children[nodes ^ 1])
            nodes = nodes >> 1
            parents[nodes] = min_values
