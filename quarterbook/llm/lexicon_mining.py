"""Mine a language-agnostic lexicon of toxic words and prefixes from labelled texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarterbook.llm.arrays import list_parts, segment_ids
from quarterbook.llm.columns import apply_in_chunks, map_chunks
from quarterbook.llm.words import normalize_texts, split_words
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup

STEM_LENGTHS = range(3, 9)
MAX_TERMS = 5000
# Term selection thresholds: the minimum ratio of toxic to clean frequency, and the minimum
# log-likelihood ratio against the null hypothesis of equal frequency.
MIN_RATE_RATIO, MIN_EVIDENCE = 16.0, 7.0

_ALL_WORDS = ""
_BANDS, _HASHES_PER_BAND = 4, 2


def extract_terms(words: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the words and their ``prefix*`` terms, plus the source word index of each term."""
    word_array = pa.array(words, pa.string())
    lengths = pc.utf8_length(word_array).to_numpy()
    terms = [word_array]
    word_indices = [np.arange(len(words))]
    for length in reversed(STEM_LENGTHS):
        word_indices.append(np.flatnonzero(lengths >= length))
        terms.append(
            pc.utf8_replace_slice(word_array.take(word_indices[-1]), length, 2**31, "*")
        )
    return pa.concat_arrays(terms), np.concatenate(word_indices)


def mine_terms(labelled_df: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """Return the terms most associated with ``toxic`` rows, by descending log-likelihood ratio.

    ``labelled_df`` must have non-null ``doc_id``, ``text`` and ``toxic`` columns. The number of
    distinct IDs must be bounded, because one weight per ID is broadcast.
    """
    weighted_df = labelled_df.join(
        F.broadcast(_near_duplicate_weights(labelled_df)), "doc_id"
    )
    counts_df = (
        map_chunks(weighted_df, _count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        # Round so that floating-point summation order cannot change the ranking.
        .agg(
            *(F.round(F.sum(column), 6).alias(column) for column in ("toxic", "clean"))
        )
        .filter(F.col("toxic") >= 2)
    )
    counts_df = materialize(counts_df, "term-counts")
    totals = counts_df.filter(F.col("term") == _ALL_WORDS).first()
    if not (totals and totals.clean):
        return []

    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = totals.toxic / sum(totals[1:])
    llr = sum(
        F.coalesce(
            observed * F.log(observed / ((toxic + clean) * expected_rate)), F.lit(0.0)
        )
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    meets_rate_ratio = toxic / totals.toxic >= MIN_RATE_RATIO * clean / totals.clean
    significant_df = counts_df.filter(meets_rate_ratio & (llr >= MIN_EVIDENCE))
    return [
        row.term
        for row in significant_df.orderBy(llr.desc(), "term").limit(max_terms).collect()
    ]


def _near_duplicate_weights(labelled_df: DataFrame) -> DataFrame:
    """Weight each document by the inverse size of its largest MinHash bucket.

    Without this, every rare word in a heavily duplicated text would appear significant.
    """
    bands = apply_in_chunks(_min_hash_bands, F.col("text"), "array<bigint>")
    signatures_df = materialize(
        labelled_df.select("doc_id", bands.alias("bands")), "label-bands"
    )
    doc_bands_df = signatures_df.select("doc_id", F.explode("bands").alias("band"))
    bucket_sizes_df = lookup(
        doc_bands_df, doc_bands_df.groupBy("band").count(), ["band"]
    )
    weights_df = bucket_sizes_df.groupBy("doc_id").agg(
        (1 / F.max("count")).alias("weight")
    )
    return materialize(weights_df, "label-weights")


def _min_hash_bands(texts: pa.Array) -> pa.ListArray:
    """Compute MinHash LSH bands over word trigrams. Near-duplicates are likely to share a band."""
    words = split_words(normalize_texts(texts))
    hashes = np.array(
        [xxh64_intdigest(word.encode()) for word in words.distinct], np.uint64
    )
    hashes, text_ids = hashes[words.ids], segment_ids(words.bounds)
    coeffs = (
        np.random.default_rng(0).integers(2**63, size=(_BANDS, _HASHES_PER_BAND, 3)) | 1
    )
    shifted = [
        np.where(np.roll(text_ids, -n) == text_ids, np.roll(hashes, -n), 0)
        for n in (1, 2)
    ]
    for n, shifted_hashes in enumerate(shifted, 1):
        shifted_hashes[-n:] = 0

    bands = np.zeros((len(texts), _BANDS), np.uint64)
    has_words = np.diff(words.bounds) > 0
    for band, band_coeffs in enumerate(coeffs.astype(np.uint64)):
        for c0, c1, c2 in band_coeffs:
            trigrams = hashes * c0 + shifted[0] * c1 + shifted[1] * c2
            bands[has_words, band] += np.minimum.reduceat(
                trigrams, words.bounds[:-1][has_words]
            )
    return list_parts(bands.view(np.int64).ravel(), np.arange(len(texts) + 1) * _BANDS)


def _count_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Compute weighted toxic and clean counts per term, counting each word once per text."""
    words = split_words(normalize_texts(chunk["text"]))
    n_vocab = max(len(words.distinct), 1)
    text_ids, word_ids = np.divmod(
        np.unique(segment_ids(words.bounds) * n_vocab + words.ids), n_vocab
    )
    terms, term_word_ids = extract_terms(words.distinct)
    encoded_terms = terms.dictionary_encode()

    columns = {
        "term": pa.concat_arrays([encoded_terms.dictionary, pa.array([_ALL_WORDS])])
    }
    for column, label in (("toxic", 1), ("clean", 0)):
        weights = chunk["weight"].to_numpy() * (chunk["toxic"].to_numpy() == label)
        word_counts = np.bincount(word_ids, weights[text_ids])
        term_counts = np.bincount(
            encoded_terms.indices.to_numpy(), word_counts[term_word_ids]
        )
        columns[column] = np.append(term_counts, word_counts.sum()).astype(np.float64)
    return pa.record_batch(columns)
