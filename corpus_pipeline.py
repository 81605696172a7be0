"""Training corpus pipeline: filter, deduplicate, sanitise and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is written as Parquet to the shared checkpoint directory and read back, so an executor failure only
reruns tasks of the current stage.

All stages except the last return only the columns of the documents table. Null text is treated as
empty, nulls in other columns pass through, and empty input produces empty output. Duplicate rows
are processed identically until the near-duplicate stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.bpe import Vocabulary, with_round_trip
from quarterbook.llm.cli import main
from quarterbook.llm.decontamination import drop_benchmark_matches
from quarterbook.llm.pii import with_personal_data
from quarterbook.llm.simhash import without_near_duplicates
from quarterbook.llm.tables import (
    BENCHMARK,
    LABELS,
    default_tokenizer_path,
    read_documents,
)
from quarterbook.llm.toxicity import fit_toxicity, without_toxic
from quarterbook.operators.execution import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the documents and labels in ``data_dir``."""
    model = fit_toxicity(read_documents(spark, data_dir), LABELS.read(spark, data_dir))
    return without_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return without_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item in ``data_dir``."""
    return drop_benchmark_matches(
        docs.select(*DOCUMENT_COLUMNS), BENCHMARK.read(spark, data_dir)
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute ``n_chars`` for modified text."""
    annotated = with_personal_data(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("pii_spans") > 0, F.length("sanitized")).otherwise(
        F.col("n_chars")
    )
    masked = annotated.withColumns({"text": F.col("sanitized"), "n_chars": n_chars})
    return masked.select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens."""
    encoded = with_round_trip(
        docs.select(*DOCUMENT_COLUMNS), Vocabulary(default_tokenizer_path())
    )
    n_tokens = F.size("token_ids").cast("bigint")
    return encoded.withColumns({"text": F.col("decoded"), "n_tokens": n_tokens}).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    main({"run": run})
