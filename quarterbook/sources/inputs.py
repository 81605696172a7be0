"""Input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.session import RAW_SPLIT_BYTES, with_max_split_size

FILE_STREAM_OPTIONS = {
    # Split a large backlog into several micro-batches to limit reprocessing after a restart.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default Spark ignores files more than a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}

FACT_FIELDS = (
    "cik",
    "ticker",
    "concept",
    "unit",
    "period_end_date",
    "val",
    "accn",
    "fy",
    "fp",
    "form",
    "filed",
)
SUBMISSION_FIELDS = (
    "cik",
    "ticker",
    "company_name",
    "accession_no",
    "form",
    "filed",
    "report_period",
)


@dataclass(frozen=True)
class InputTable:
    """The name and declared schema of an input table."""

    name: str
    schema: str
    split_bytes: int = RAW_SPLIT_BYTES

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, capping the split size to bound the input per task."""
        path = f"{data_dir}/{self.name}.parquet"
        return with_max_split_size(
            spark,
            lambda session: session.read.schema(self.schema).parquet(path),
            self.split_bytes,
        )

    def stream(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Stream Parquet files with this table's schema from ``source_dir``."""
        return (
            spark.readStream.schema(self.schema)
            .options(**FILE_STREAM_OPTIONS)
            .parquet(source_dir)
        )


def string_schema(fields: tuple[str, ...]) -> str:
    """Build an all-string DDL schema, which preserves leading zeros and malformed values."""
    return ", ".join(f"{name} string" for name in fields)


def run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates of ``df``, oldest first (at most one per calendar day)."""
    return sorted(
        row.run_date for row in df.select("run_date").dropna().distinct().collect()
    )


_DOCUMENT_SCHEMA = "fetch_id bigint, cik string, run_date date, body string"
# Documents decompress to ten times their stored size, all of which has to be parsed.
_DOCUMENT_SPLIT_BYTES = 4 * 2**20

RAW_FACTS = InputTable(
    "raw_companyfacts", f"{string_schema(FACT_FIELDS)}, run_date date"
)
RAW_SUBMISSIONS = InputTable(
    "raw_submissions", f"{string_schema(SUBMISSION_FIELDS)}, run_date date"
)
LANDED_LINES = InputTable("landed_lines", "line_id bigint, path string, line string")
FACT_DOCUMENTS = InputTable(
    "companyfacts_docs", _DOCUMENT_SCHEMA, _DOCUMENT_SPLIT_BYTES
)
SUBMISSION_DOCUMENTS = InputTable(
    "submissions_docs", _DOCUMENT_SCHEMA, _DOCUMENT_SPLIT_BYTES
)
TICKER_DIRECTORY = InputTable("ticker_directory", "fetch_id bigint, body string")
WATCHLISTS = InputTable("watchlists", "list_id bigint, tickers string")
QUERY_LOG = InputTable(
    "query_log",
    "job_id bigint, creation_time timestamp, user_email string, statement_type string,"
    " total_bytes_processed bigint",
)
