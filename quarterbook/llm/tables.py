"""Corpus input tables and the default tokenizer path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.execution import repartition_small_scan
from quarterbook.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, partitioned across all cores since processing costs more than the scan."""
    return repartition_small_scan(DOCUMENTS.read(spark, data_dir), "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read web pages, partitioned across all cores as in ``read_documents``."""
    return repartition_small_scan(PAGES.read(spark, data_dir), "page_id")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
