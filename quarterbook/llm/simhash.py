"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002).

Texts are split on ASCII whitespace, and only A to Z are lowercased. Each shingle of consecutive
words is joined by spaces and hashed with XXH64 (seed 42). A fingerprint bit is set if it is set in
more than half of the hashes. Fingerprints within a small Hamming distance share an edge, and each
connected component is a near-duplicate group.

Texts are scanned once. Fingerprints are deduplicated before comparison, so exact duplicates add no
comparisons, and ``pigeonhole`` finds every edge between the distinct fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarterbook.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
)
from quarterbook.llm.columns import apply_in_chunks, unique_column_name, sanitize_text
from quarterbook.llm.pigeonhole import CODE_BITS, hamming_links
from quarterbook.llm.tiles import with_component_min
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's min doc_id).

    A text shorter than ``shingle_words`` is a single shingle. Blank and null texts get fingerprint
    zero and are grouped normally. Rows with a null doc_id are also grouped normally; a group of
    only such rows has a null component_id. Duplicate rows are preserved, and other columns are
    ignored.
    """
    fingerprints = _fingerprint_documents(docs.select("doc_id", "text"), shingle_words)
    # Materialize so the join gets its own shuffle, where Spark can split skewed fingerprints.
    groups = materialize(
        _group_fingerprints(fingerprints, max_distance).select("id", "group_first"),
        "groups",
    )
    return lookup(fingerprints, groups, ["id"]).select(
        "row.doc_id",
        F.col("id").alias("fingerprint"),
        F.col("group_first.doc_id").alias("component_id"),
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the lowest doc_id in each group.

    Null ids sort last, and ties on doc_id are broken by a hash of all columns. Exactly one row is
    kept per group, even if several are identical.
    """
    join_key = unique_column_name(docs, "row")
    groups = _group_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    representatives = groups.filter(F.col("first") == F.col("group_first"))
    keys_to_keep = materialize(
        representatives.select(F.col("first").cast("string").alias(join_key)), "kept"
    )
    # A plain column key lets the join reuse the deduplication shuffle, so texts are shuffled once.
    distinct_docs = docs.withColumn(join_key, _row_key().cast("string")).dropDuplicates(
        [join_key]
    )
    return distinct_docs.join(keys_to_keep, join_key, "left_semi").drop(join_key)


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    # On bytes, lower() and split() are ASCII-only. Every word gets a trailing space.
    lines = [
        b" ".join([*text.lower().split(), b""])
        for text in texts.cast("binary").to_pylist()
    ]
    data = b"".join(lines)
    word_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
    )
    text_offsets = np.searchsorted(
        word_offsets, lengths_to_offsets([len(line) for line in lines])
    )

    n_words = np.diff(text_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    offsets = lengths_to_offsets(n_shingles)
    first_words = concat_ranges(text_offsets[:-1], n_shingles)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + widths[segment_ids(offsets)]] - 1

    bit_counts = np.zeros((len(texts), CODE_BITS), np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(data[a:b], HASH_SEED) for a, b in spans], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, CODE_BITS)
        bit_counts += segment_sums(
            bits, (offsets - batch_start).clip(0, len(hashes)), np.uint16
        )
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8"))


def _row_key() -> Column:
    """Build a key for identifying and ordering rows that is deterministic across scans."""
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_hash.alias("content")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = apply_in_chunks(
        lambda texts: compute_fingerprints(texts, shingle_words),
        sanitize_text(),
        "long",
    )
    return materialize(
        docs.select(_row_key().alias("row"), fingerprint.alias("id")), "simhash"
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("id").agg(F.min("row").alias("first")), "simhash-nodes"
    )
    return with_component_min(nodes, hamming_links(nodes.select("id"), max_distance))
