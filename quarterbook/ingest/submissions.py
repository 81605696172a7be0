"""Parse submissions documents, which store a company's filings as parallel arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.json_text import checked_object, elements, member, unquoted
from quarterbook.operators.execution import evaluate_once

# Maps each parallel array in a document to its output column.
FILING_ARRAYS = {
    "accessionNumber": "accession_no",
    "form": "form",
    "filingDate": "filed",
    "reportDate": "report_period",
}


def explode_filings(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per accession number in each document, with the document's metadata columns.

    The accession number array sets the length: shorter or missing arrays are padded with nulls,
    and longer ones are truncated. A missing company name becomes ''; a null one stays null.
    With ``keep_empty``, a document without filings yields one row with a null ``position``.
    """
    metadata_cols = [name for name in documents.columns if name != "body"]
    arrays = [
        F.coalesce(_filing_array(name), F.array()).alias(column)
        for name, column in FILING_ARRAYS.items()
    ]
    filings = F.slice(
        F.arrays_zip(*arrays), 1, F.array_size(_filing_array("accessionNumber"))
    )
    name = F.col("company_name")
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (
        _parse_documents(documents)
        .withColumn(
            "company_name", evaluate_once(member(F.col("document"), "companyName"))
        )
        .withColumn("company_name", F.when(name.isNull(), "").otherwise(unquoted(name)))
        .select(
            *metadata_cols, "company_name", explode(filings).alias("position", "filing")
        )
        .select(*metadata_cols, "position", "company_name", "filing.*")
    )


def validate_submission_documents(documents: DataFrame) -> DataFrame:
    """Add ``problem``: 'unreadable', 'empty', 'ragged', or null for a valid document."""
    n_filings, *other_lengths = (
        F.array_size(_filing_array(name)) for name in FILING_ARRAYS
    )
    problem = (
        F.when(F.isnull("document"), "unreadable")
        .when(F.coalesce(n_filings, F.lit(0)) == 0, "empty")
        .when(
            F.exists(
                F.array(*other_lengths), lambda length: ~length.eqNullSafe(n_filings)
            ),
            "ragged",
        )
    )
    return (
        _parse_documents(documents)
        .withColumn("problem", problem)
        .drop("document", "arrays")
    )


def _parse_documents(documents: DataFrame) -> DataFrame:
    raw_arrays = [
        elements(F.col("document"), "filings", "recent", name) for name in FILING_ARRAYS
    ]
    arrays = F.transform(
        F.array(*raw_arrays), lambda values: F.transform(values, unquoted)
    )
    validated = documents.withColumn("document", evaluate_once(checked_object("body")))
    return validated.withColumn("arrays", evaluate_once(arrays))


def _filing_array(name: str) -> Column:
    return F.col("arrays")[list(FILING_ARRAYS).index(name)]
