"""Benchmark decontamination: detect documents that overlap benchmark items before training.

The benchmark is split into blocks of bounded size. Each block's q-gram index is broadcast, and the
texts are searched within their partitions. A benchmark that fits in one block needs no shuffle.
Each additional block costs one more scan, and its few matches are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.columns import (
    apply_in_chunks,
    text_digest,
    unique_column_name,
    sanitize_text,
)
from quarterbook.llm.qgram_search import MATCHES_SCHEMA, ItemIndex, MatchRule
from quarterbook.operators.joins import lookup

# An index takes up to about 150 bytes per character.
BLOCK_CHARS = 1_000_000


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``benchmark_matches``: one entry per item with a passage in ``text``, sorted by item_id.

    Each match contains the ``item_id``, the ``coverage`` of the item by its matched passages, the
    minimum ``edits`` among them, and their approximate ``start`` and ``end`` offsets in the text.
    Case, punctuation and whitespace are ignored.

    ``benchmark`` must have ``item_id`` and ``text`` columns and is deduplicated. A null item_id is
    reported as null. Null or very short items never match, nor do null or empty texts.
    """
    indexes = _iter_block_indexes(benchmark, rule, block_chars)
    *prior_searches, last_search = (
        apply_in_chunks(index.search, sanitize_text(), MATCHES_SCHEMA)
        for index in indexes
    )
    if not prior_searches:
        return docs.withColumn("benchmark_matches", F.array_sort(last_search))

    digest_col = unique_column_name(docs, "digest")
    prior_col = unique_column_name(docs, "earlier")
    keyed_df = docs.withColumn(digest_col, text_digest(sanitize_text()))
    block_dfs = [
        keyed_df.select(digest_col, search.alias(prior_col))
        for search in prior_searches
    ]
    prior_matches_df = (
        reduce(DataFrame.union, block_dfs)
        .select(digest_col, F.explode(prior_col).alias(prior_col))
        .groupBy(digest_col)
        .agg(F.collect_set(prior_col).alias(prior_col))
    )
    matches = F.concat(F.coalesce(prior_col, F.array()), last_search)
    return (
        lookup(keyed_df, prior_matches_df, [digest_col])
        .withColumn("benchmark_matches", F.array_sort(matches))
        .drop(digest_col, prior_col)
    )


def drop_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, without ``benchmark_matches``."""
    annotated_df = with_benchmark_matches(docs, benchmark, rule)
    return annotated_df.filter(F.size("benchmark_matches") == 0).drop(
        "benchmark_matches"
    )


def _iter_block_indexes(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[ItemIndex]:
    """Yield one index per block (at least one), collecting one block to the driver at a time."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    total_chars = items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_blocks = -(-total_chars // block_chars)
    for block_id in range(n_blocks):
        block = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        yield ItemIndex(
            block["item_id"].combine_chunks(), block["text"].combine_chunks(), rule
        )
