"""Language identification using prediction by partial matching (PPM).

See Teahan, "Text classification and segmentation using minimum cross-entropy" (2000). Each language
has a tree of the byte contexts in its texts, with counts of their successor bytes. A byte is
encoded in its longest known context. If it is unseen there, an escape is encoded, with a count
equal to the context's number of distinct successors (method C), and the model backs off to the next
shorter context, excluding those successors. The trees are frozen during scoring, so a text's code
length is exact and independent of other texts. The language with the shortest code is predicted.

A tree node is stored as a *gram*: the context and its next byte packed as base-256 digits after a
leading 1. Tasks count grams, Spark aggregates the counts, and only trees of bounded size are
collected to the driver. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.arrays import flat_bytes, segment_sums, to_struct_array
from quarterbook.llm.columns import (
    apply_in_chunks,
    map_chunks,
    sanitize_text,
    with_fields,
)
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup

UNDETERMINED = "und"
CONTEXT_BYTES = 3
MAX_NODES = 2_000_000

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_OF_TEXT_BYTE = 0xFF


class ContextTree:
    """Frozen PPM statistics for one language. ``grams`` must include every suffix of each gram.

    ``escapes`` holds the escape count of each gram's context.
    """

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, escapes: np.ndarray, order: int
    ) -> None:
        sort_idx = np.argsort(grams)
        self._order = order
        self._grams = grams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, context_idx = np.unique(self._grams >> 8, return_inverse=True)
        self._totals = np.bincount(context_idx, self._counts)
        self._escapes = escapes[sort_idx][
            np.searchsorted(self._grams, self._contexts << 8)
        ]
        # PPM exclusion: an escape removes this context's successors from the next shorter context.
        lengths = np.searchsorted(256 ** np.arange(order + 2), self._grams, "right") - 1
        suffix_counts = _lookup_sorted(
            self._grams, self._counts, _suffix(self._grams, lengths - 1)
        )
        self._ruled_out = np.bincount(context_idx, suffix_counts)

    def __len__(self) -> int:
        return len(self._grams)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each full-length gram's last byte given its context."""
        probs = np.ones(len(grams))
        excluded_counts = np.zeros(len(grams))
        pending_idx = np.arange(len(grams))
        for length in range(self._order + 1, 0, -1):
            gram = _suffix(grams[pending_idx], length)
            context_idx = np.searchsorted(self._contexts, gram >> 8).clip(
                max=len(self._contexts) - 1
            )
            is_known = self._contexts[context_idx] == gram >> 8
            count = _lookup_sorted(self._grams, self._counts, gram)

            known_idx = pending_idx[is_known]
            context_idx = context_idx[is_known]
            escapes = self._escapes[context_idx]
            total = self._totals[context_idx] - excluded_counts[known_idx] + escapes
            probs[known_idx] *= (
                np.where(count[is_known] > 0, count[is_known], escapes) / total
            )
            excluded_counts[known_idx] = self._ruled_out[context_idx]
            pending_idx = pending_idx[count == 0]
        probs[pending_idx] /= 256 - self._escapes[0]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of ``with_language``. ``texts`` must not contain nulls."""
        grams, offsets = _grams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        gram_idx = encoded.indices.to_numpy()
        bits = np.zeros((max(len(self.trees), 1), len(texts)))
        for lang_idx, tree in enumerate(self.trees.values()):
            bits[lang_idx] = segment_sums(
                tree.code_lengths(unique_grams).take(gram_idx), offsets
            )

        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        has_prediction = has_letter & bool(self.trees)
        min_bits = bits.min(axis=0)
        languages = pa.array([*self.trees, UNDETERMINED])
        return to_struct_array(
            lang_pred=languages.take(
                np.where(has_prediction, bits.argmin(axis=0), len(self.trees))
            ),
            score=has_prediction / np.exp2(min_bits - bits).sum(axis=0),
            bits_per_byte=pa.array(
                min_bits / np.diff(offsets).clip(1), mask=~has_prediction
            ),
        )


def fit_languages(
    docs: DataFrame, order: int = CONTEXT_BYTES, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Fit contexts of up to ``order`` bytes on the full ``text`` of every row with a ``lang``.

    Rows are not deduplicated. ``max_nodes`` is split evenly across languages. A tree over budget
    has its least frequent nodes pruned, and their bytes are then encoded in shorter contexts.
    Pruned counts are added to the escape count, so each context keeps its unpruned total.
    """
    if not 0 <= order <= 6:
        raise ValueError("a context holds 0 to 6 bytes")

    def count_grams(chunk: pa.RecordBatch) -> pa.RecordBatch:
        batches = []
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            grams, counts = pc.value_counts(_grams(texts, order)[0]).flatten()
            columns = {
                "lang": pa.repeat(language, len(grams)),
                "gram": grams,
                "n": counts,
            }
            batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches)

    training_df = docs.select(
        F.make_valid_utf8("lang").alias("lang"), sanitize_text().alias("text")
    )
    suffixes = [
        F.col("gram") % 256**length + 256**length for length in range(1, order + 2)
    ]
    nodes_df = (
        map_chunks(
            training_df.dropna(), count_grams, "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", F.explode(F.array(*suffixes)).alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    retained_nodes = _prune_nodes(
        materialize(nodes_df, "context-trees"), max_nodes
    ).toArrow()
    trees = {}
    for language in sorted(retained_nodes["lang"].unique().to_pylist()):
        language_nodes = retained_nodes.filter(
            pc.equal(retained_nodes["lang"], language)
        )
        columns = (language_nodes[name].to_numpy() for name in ("gram", "n", "escapes"))
        trees[language] = ContextTree(*columns, order)
    return LanguageModel(order, trees)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and its code length in ``bits_per_byte``.

    The score is the language's posterior probability under a uniform prior. Ties are broken
    alphabetically. A text that is null or has no letters gets ``und``, score 0 and null bits, as
    does every text if the model contains no languages.
    """
    return_type = "struct<lang_pred string, score double, bits_per_byte double>"
    return with_fields(
        docs, apply_in_chunks(model.predict, sanitize_text(), return_type)
    )


def _prune_nodes(nodes_df: DataFrame, max_nodes: int) -> DataFrame:
    """Keep unigrams, and nodes meeting the lowest power-of-two count cutoff that fits the budget.

    A suffix is at least as frequent as its gram, so every retained node keeps its path to the root.
    A context's ``escapes`` is its number of distinct successors plus the counts of the pruned ones.
    """
    nodes_df = nodes_df.withColumn("magnitude", F.length(F.bin("n")))
    sizes_df = materialize(nodes_df.groupBy("lang", "magnitude").count(), "tree-sizes")
    nodes_per_language = max_nodes // max(sizes_df.select("lang").distinct().count(), 1)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("magnitude"))
    )
    budget_df = sizes_df.select(
        "lang", "magnitude", (cumulative_count <= nodes_per_language).alias("fits")
    )
    is_retained = F.col("fits") | (F.col("gram") < 256**2)
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    escapes = F.sum(F.when(is_retained, 1).otherwise(F.col("n") + 1)).over(
        context_window
    )
    return (
        lookup(nodes_df, budget_df, ["lang", "magnitude"])
        .withColumn("escapes", escapes)
        .filter(is_retained)
        .select("lang", "gram", "n", "escapes")
    )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-length gram ending at each byte, and the byte offsets of the texts."""
    data, offsets = flat_bytes(texts)
    starts = offsets[:-1][np.diff(offsets) > 0]
    digits = np.zeros((len(data), 8), np.uint8)
    digits[:, 0], digits[:, order + 1] = data, 1
    for lag in range(1, order + 1):
        data = np.roll(data, 1)
        data[starts] = _START_OF_TEXT_BYTE
        digits[:, lag] = data
    return digits.view("<i8").ravel(), offsets


def _suffix(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return grams & (sentinel_bit - 1) | sentinel_bit


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or 0 if missing."""
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)
