"""Queries that run each corpus operator on a full input table, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm import bpe, token_files, toxicity
from quarterbook.llm.decontamination import with_benchmark_matches
from quarterbook.llm.embedding_dedup import near_duplicate_vectors
from quarterbook.llm.html_text import with_main_text
from quarterbook.llm.language import fit_languages, with_language
from quarterbook.llm.licenses import with_licenses
from quarterbook.llm.pii import TERM_KIND, with_personal_data
from quarterbook.llm.pii_kinds import STANDARD_ENTITY_TYPES
from quarterbook.llm.simhash import near_duplicate_groups
from quarterbook.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    default_tokenizer_path,
    read_documents,
    read_pages,
)
from quarterbook.session import scratch_folder

END_OF_DOCUMENT_ID = 2


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges within its label, component and ``kept`` flag."""
    groups = near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by type, entity span digest and all spans to mask."""
    spans = F.col("pii_spans")

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter(spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    entities = F.filter(spans, lambda span: span.kind != TERM_KIND)
    return with_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in STANDARD_ENTITY_TYPES),
        _sha256(_format_spans(entities, "kind")).alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
        count_spans(TERM_KIND),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, maximum coverage and match spans."""
    return with_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        _array_size("licenses").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("coverage"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_languages(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.with_round_trip(docs, bpe.Vocabulary(default_tokenizer_path())).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the matched items and spans."""
    docs = read_documents(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    matches = F.col("benchmark_matches")
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        (_array_size(matches) > 0).alias("contaminated"),
        _array_size(matches).alias("n_items"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("coverage"),
        _format_spans(matches, "item_id").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = LABELS.read(spark, data_dir).filter(~held_out)
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels)
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    docs = DOCUMENTS.read(spark, data_dir)
    folder = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        docs, folder, default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return with_main_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether doc_id hashes to ``fold`` among ``of`` folds. False for a null doc_id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[label], span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
