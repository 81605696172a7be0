"""Parse company facts documents, which are nested by namespace, fact, unit and observation.

Each document is processed independently, so these transformations need no shuffle and also work
on streams. They preserve every column of ``documents`` except ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.concepts import TARGET_CONCEPTS
from quarterbook.functions.arrays import let
from quarterbook.functions.casts import strict_number
from quarterbook.functions.json_text import (
    as_written,
    checked_object,
    elements,
    is_string,
    member,
    members,
    text_fields,
)
from quarterbook.operators.execution import evaluate_once

# Fallback for a company with no target concept: keywords that identify revenue and income concepts,
# the number to select per keyword group, and the number to select if no keyword matches.
FALLBACK_KEYWORDS = ("revenue|sales", "income|earnings")
CONCEPTS_PER_KEYWORD_GROUP = 2
CONCEPTS_WITHOUT_KEYWORD = 5

NO_SELECTION = "none"

_OBSERVATION_FIELDS = ("start", "end", "val", "accn", "fy", "fp", "form", "filed")


def extract_concepts(documents: DataFrame) -> DataFrame:
    """Return one row per concept of each document, in order, with unit and observation counts."""
    metadata_cols = _metadata_columns(documents)
    return (
        _parse_documents(documents)
        .select(
            *metadata_cols, F.posexplode(_concept_sizes()).alias("position", "size")
        )
        .select(*metadata_cols, "position", "size.*")
    )


def concept_selection(documents: DataFrame) -> DataFrame:
    """Return one row per document with its available (``offers``) and ``selected`` concepts.

    ``mode`` is the selection rule: 'target' for the standard concepts, 'keyword' for keyword
    matches, 'first' for the first few of any kind, 'none' for a document without concepts.
    """
    return _with_selection(_parse_documents(documents)).select(
        *_metadata_columns(documents),
        "mode",
        "selected",
        _concept_sizes().alias("offers"),
    )


def extract_selected_facts(documents: DataFrame) -> DataFrame:
    """Return one row per document with its ``mode`` and selected facts nested in ``figures``."""
    # A document can have hundreds of concepts, so parse only the selected ones.
    selected_concepts = F.filter(
        "concepts", lambda entry: F.array_contains("selected", entry["concept"])
    )
    return _with_selection(_parse_documents(documents)).select(
        *_metadata_columns(documents),
        "mode",
        _parse_concept_units(selected_concepts).alias("figures"),
    )


def explode_observations(
    selected_facts: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Explode :func:`extract_selected_facts` output into one row of raw fields per observation.

    ``val_json`` and ``fy_json`` retain any quotes, which distinguishes strings from numbers.
    With ``keep_empty``, a document, concept or unit without observations yields a row of nulls.
    """
    metadata_cols = [name for name in selected_facts.columns if name != "figures"]
    id_cols = (*metadata_cols, "concept", "unit", "position")
    observation = F.col("observation")
    inline, explode = (
        (F.inline_outer, F.posexplode_outer) if keep_empty else (F.inline, F.posexplode)
    )
    exploded_series = explode(elements(F.col("series")))
    json_cols = [
        let(member(observation, name), as_written).alias(f"{name}_json")
        for name in ("val", "fy")
    ]
    return (
        selected_facts.select(*metadata_cols, F.inline_outer("figures"))
        .select(*metadata_cols, "concept", inline("units").alias("unit", "series"))
        .select(
            *metadata_cols,
            "concept",
            "unit",
            exploded_series.alias("position", "observation"),
        )
        .withColumn(
            "fields", evaluate_once(text_fields(observation, _OBSERVATION_FIELDS))
        )
        .select(*id_cols, "fields.*", *json_cols)
    )


def extract_dated_observations(
    selected_facts: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return observations that have a period: the end date, falling back to the fiscal year.

    With ``keep_empty``, the rest are retained with a null period, so every document has a row.
    """
    is_zero = (strict_number(F.col("fy")) == 0) & ~is_string(F.col("fy_json"))
    fiscal_year = F.when(is_zero, None).otherwise(F.nullif("fy", F.lit("")))
    period = F.when(F.col("end") != "", F.col("end")).otherwise(fiscal_year)
    observations = explode_observations(selected_facts, keep_empty).withColumn(
        "period_end_date", period
    )
    filtered = (
        observations
        if keep_empty
        else observations.filter(F.isnotnull("period_end_date"))
    )
    return filtered.drop("start", "end")


def extract_reported_facts(documents: DataFrame) -> DataFrame:
    """Return dated observations of each document's selected concepts, with a numeric ``val``."""
    facts = extract_dated_observations(extract_selected_facts(documents)).drop(
        "val_json", "fy_json"
    )
    return facts.withColumn("val", strict_number(F.col("val")))


def validate_fact_documents(documents: DataFrame) -> DataFrame:
    """Add ``problem``: 'unreadable', 'empty', 'bad_namespace', or null for a valid document."""
    problem = (
        F.when(F.isnull("document"), "unreadable")
        .when(F.coalesce(F.array_size("namespaces"), F.lit(0)) == 0, "empty")
        .when(
            F.exists("namespaces.value", lambda value: ~value.startswith("{")),
            "bad_namespace",
        )
    )
    return (
        _with_namespaces(documents)
        .withColumn("problem", problem)
        .drop("document", "namespaces")
    )


def _metadata_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "body"]


def _with_namespaces(documents: DataFrame) -> DataFrame:
    namespaces = members(F.col("document"), "facts")
    validated = documents.withColumn("document", evaluate_once(checked_object("body")))
    return validated.withColumn("namespaces", evaluate_once(namespaces))


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``concepts``: the qualified name and unparsed content of each fact, in document order."""

    def extract_facts(namespace: Column) -> Column:
        return F.transform(
            members(namespace["value"]),
            lambda fact: F.struct(
                F.concat(namespace["name"], F.lit(":"), fact["name"]).alias("concept"),
                fact["value"].alias("content"),
            ),
        )

    concepts = F.flatten(F.array_compact(F.transform("namespaces", extract_facts)))
    return _with_namespaces(documents).withColumn("concepts", evaluate_once(concepts))


def _parse_concept_units(concepts: Column) -> Column:
    """Extract each concept's ``units``, leaving their observation series unparsed."""

    def with_units(entry: Column) -> Column:
        units = members(entry["content"], "units")
        return F.struct(entry["concept"].alias("concept"), units.alias("units"))

    return F.transform(concepts, with_units)


def _concept_sizes() -> Column:
    def compute_counts(entry: Column) -> Column:
        series = F.transform(entry["units"], lambda unit: elements(unit["value"]))
        n_observations = F.array_size(F.flatten(F.array_compact(series))).cast("bigint")
        return F.struct(
            entry["concept"].alias("concept"),
            F.coalesce(F.array_size(entry["units"]), F.lit(0)).alias("n_units"),
            F.coalesce(n_observations, F.lit(0)).alias("n_observations"),
        )

    return F.transform(_parse_concept_units(F.col("concepts")), compute_counts)


def _with_selection(parsed: DataFrame) -> DataFrame:
    available = F.col("concepts.concept")

    def match_keywords(pattern: str) -> Column:
        matches = F.filter(available, lambda name: F.lower(name).rlike(pattern))
        return F.slice(matches, 1, CONCEPTS_PER_KEYWORD_GROUP)

    def select_by(mode: str) -> Column:
        selection = F.struct(
            F.lit(mode).alias("mode"), F.array_distinct(mode).alias("selected")
        )
        return F.when(F.array_size(mode) > 0, selection)

    return (
        parsed.withColumn(
            "target", F.array_intersect(F.lit(list(TARGET_CONCEPTS)), available)
        )
        .withColumn("keyword", F.concat(*map(match_keywords, FALLBACK_KEYWORDS)))
        .withColumn("first", F.slice(available, 1, CONCEPTS_WITHOUT_KEYWORD))
        .withColumn(
            "choice",
            F.coalesce(select_by("target"), select_by("keyword"), select_by("first")),
        )
        .withColumn("mode", F.coalesce("choice.mode", F.lit(NO_SELECTION)))
        .withColumn("selected", F.col("choice.selected"))
    )
