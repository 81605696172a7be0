"""Redact personally identifiable information (PII) and terms that could re-identify it.

See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). Regexes detect protected entities, such as an email address. Masking an entity is not enough
if the same text contains a name that rarely occurs elsewhere. The *disclosure* of an entity c by a
term t is::

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

the fraction of the entity's information content that the term reveals. Probabilities are relative
document frequencies, and a term co-occurs with an entity if both appear anywhere in the same text.
In every text containing the entity, a term whose disclosure reaches the threshold is generalised to
its prefix, or removed if the prefix also reaches it. Documents without entities have nothing to
disclose and are left unchanged.

Only built-in Spark functions are used. Texts are deduplicated and counted, then each text's
distinct terms are paired with its distinct entities. Texts that match no pattern are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.arrays import let
from quarterbook.llm.columns import text_digest, unique_column_name, sanitize_text
from quarterbook.llm.pii_kinds import STANDARD_ENTITY_TYPES, EntityType
from quarterbook.llm.spans import max_preceding_ends, find_match_spans, replace_spans
from quarterbook.operators.execution import evaluate_once, materialize
from quarterbook.operators.joins import lookup, broadcast_prefilter, semi_join

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, replacement string>>"
_MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Policy:
    """The entity types to protect and the thresholds for redacting terms that disclose them.

    A term is only considered if it co-occurs with the entity in at least ``min_texts`` distinct
    texts. The default is 1, because a word that occurs only with one address is often its owner's
    name. Higher values avoid redacting rare words that co-occur once by chance, but also miss names
    that co-occur only once. A term's generalised form is its first ``general_chars`` characters
    followed by ``*``.
    """

    kinds: Sequence[EntityType] = STANDARD_ENTITY_TYPES
    max_disclosure: float = 0.9
    min_texts: int = 1
    general_chars: int = 3


def with_personal_data(docs_df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add a ``pii_spans`` column and a ``sanitized`` column with the redacted text.

    Each span has a ``kind``, ``start``, ``end`` and ``replacement``. Spans are sorted by start,
    then by the policy's entity type order, with revealing terms last. Each type contributes its
    leftmost non-overlapping matches, excluding those that fail validation. Spans of different types
    may overlap; a span fully covered by earlier ones does not affect the sanitized text.

    Null or empty texts have no spans and are left unchanged. Duplicate rows count as separate
    documents but as one distinct text. Only the ``text`` column is read.
    """
    spans_df = materialize(_spans_by_text(docs_df, policy), "pii-spans")
    join_key = unique_column_name(docs_df, "digest")
    has_match = _has_match(policy.kinds)
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    spans = F.col("pii_spans")

    docs_df = docs_df.drop("pii_spans")
    unmatched_df = docs_df.filter(~has_match).withColumns(
        {"pii_spans": empty_spans, "sanitized": F.col("text")}
    )
    keyed_df = docs_df.filter(has_match).withColumn(
        join_key, text_digest(sanitize_text())
    )
    matched_df = lookup(
        keyed_df, spans_df.withColumnRenamed("digest", join_key), [join_key]
    ).withColumns(
        {
            "pii_spans": F.coalesce(spans, empty_spans),
            "sanitized": F.nvl2(
                spans, replace_spans(sanitize_text(), spans), F.col("text")
            ),
        }
    )
    return unmatched_df.unionByName(matched_df.drop(join_key))


def term_disclosures(docs_df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Compute the ``disclosure`` of each ``entity`` by each ``form`` (a term or its generalisation)."""
    texts_df = _texts_with_entities(docs_df, policy)
    return _disclosure_risk(docs_df, texts_df, _explode_entities(texts_df), policy)


def _has_match(entity_types: Sequence[EntityType]) -> Column:
    text = sanitize_text()
    required_chars = "".join(sorted({t.needs for t in entity_types}))
    return text.rlike(f"[{required_chars}]") & text.rlike(
        "|".join(f"(?:{t.pattern})" for t in entity_types)
    )


def _texts_with_entities(docs_df: DataFrame, policy: Policy) -> DataFrame:
    """Return each distinct ``text`` that has ``mentions``, with its ``digest`` and ``copies`` count."""

    def find_mentions(rank: int, entity_type: EntityType) -> Column:
        matches = find_match_spans(F.col("text"), entity_type.pattern)
        return F.transform(
            F.filter(matches, lambda match: entity_type.is_valid(match.value)),
            lambda match: F.struct(
                match.start.alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(entity_type.name).alias("kind"),
                match.end.alias("end"),
                F.concat(
                    F.lit(f"{entity_type.name}:"), entity_type.identity(match.value)
                ).alias("entity"),
            ),
        )

    mentions = F.concat(
        *(find_mentions(*ranked_type) for ranked_type in enumerate(policy.kinds))
    )
    texts_df = (
        docs_df.filter(_has_match(policy.kinds))
        .groupBy(sanitize_text().alias("text"))
        .agg(F.count("*").alias("copies"))
        .withColumn("mentions", evaluate_once(mentions))
        .filter(F.size("mentions") > 0)
        .withColumn("digest", text_digest(F.col("text")))
    )
    return materialize(texts_df, "pii-texts")


def _explode_entities(texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``entity`` in each text."""
    entity = F.explode(F.array_distinct("mentions.entity")).alias("entity")
    return texts_df.select("digest", "copies", entity)


def _select_representative_entities(entities_df: DataFrame) -> DataFrame:
    """Deduplicate entities that occur in exactly the same texts, as the same terms reveal them all.

    This avoids pairing every address with every term in a text that lists many addresses.
    """
    # Fingerprint a set of texts of any size by summing each 8-byte chunk of their digests.
    chunks = [
        F.conv(F.hex(F.substring("digest", pos, 8)), 16, 10) for pos in (1, 9, 17, 25)
    ]
    fingerprint = F.array(*(F.sum(chunk.cast("decimal(28, 0)")) for chunk in chunks))
    representatives_df = (
        entities_df.groupBy("entity")
        .agg(fingerprint.alias("texts"))
        .groupBy("texts")
        .agg(F.min("entity").alias("entity"))
    )
    return materialize(
        semi_join(entities_df, representatives_df, ["entity"]), "pii-entities"
    )


def _terms(text: Column) -> Column:
    """Extract the distinct lowercased terms from a text."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), 0))
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def _generalize_term(term: Column, policy: Policy) -> Column:
    return F.concat(F.substring(term, 1, policy.general_chars), F.lit("*"))


def _extract_term_forms(text: Column, policy: Policy) -> Column:
    """Extract a text's distinct terms and their distinct generalised forms."""

    def append_generalized(terms: Column) -> Column:
        generalized = F.transform(terms, lambda term: _generalize_term(term, policy))
        return F.concat(terms, F.array_distinct(generalized))

    return let(_terms(text), append_generalized)


def _disclosure_risk(
    docs_df: DataFrame, texts_df: DataFrame, entities_df: DataFrame, policy: Policy
) -> DataFrame:
    form = F.explode(_extract_term_forms(sanitize_text(), policy)).alias("form")
    text_forms_df = texts_df.select("digest", form)
    pairs_df = (
        text_forms_df.join(entities_df, "digest")
        .groupBy("entity", "form")
        .agg(F.count("*").alias("n_texts"), F.sum("copies").alias("n_both"))
        .filter(F.col("n_texts") >= policy.min_texts)
    )
    candidates_df = materialize(text_forms_df.select("form").distinct(), "pii-forms")
    form_counts_df = (
        broadcast_prefilter(docs_df.select(form), candidates_df, _MAX_BROADCAST_BYTES)
        .groupBy("form")
        .agg(F.count("*").alias("n_form"))
    )
    form_counts_df = materialize(
        semi_join(form_counts_df, candidates_df, ["form"]), "pii-form-counts"
    )
    entity_counts_df = entities_df.groupBy("entity").agg(
        F.sum("copies").alias("n_entity")
    )

    information_content = F.log(F.lit(docs_df.count()) / F.col("n_entity"))
    pmi = information_content + F.log(F.col("n_both") / F.col("n_form"))
    # An entity that appears in every document has zero information content, so its disclosure is 0.
    disclosure = F.coalesce(F.try_divide(pmi, information_content), F.lit(0.0))
    counts_df = lookup(
        lookup(pairs_df, entity_counts_df, ["entity"]), form_counts_df, ["form"]
    )
    return counts_df.select("entity", "form", disclosure.alias("disclosure"))


def _revealing_terms(
    docs_df: DataFrame, texts_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return each ``term`` that reveals an entity in a text, and whether generalising it ``is_safe``."""
    entities_df = _select_representative_entities(_explode_entities(texts_df))
    disclosures_df = _disclosure_risk(docs_df, texts_df, entities_df, policy)
    revealing_df = disclosures_df.filter(F.col("disclosure") >= policy.max_disclosure)
    revealing_df = materialize(revealing_df, "pii-terms")

    terms_df = texts_df.select("digest", F.explode(_terms(F.col("text"))).alias("form"))
    generalized_df = semi_join(
        terms_df.join(entities_df, "digest"), revealing_df, ["entity", "form"]
    ).withColumns(
        {"term": F.col("form"), "form": _generalize_term(F.col("form"), policy)}
    )
    is_safe = F.isnull("disclosure") & (F.length("term") > policy.general_chars)
    # If two entities require different redactions of the same term, removal takes precedence.
    redactions_df = (
        lookup(generalized_df, revealing_df, ["entity", "form"])
        .groupBy("digest", "term")
        .agg(F.every(is_safe).alias("is_safe"))
    )
    return materialize(redactions_df, "pii-measures")


def _spans_by_text(docs_df: DataFrame, policy: Policy) -> DataFrame:
    texts_df = _texts_with_entities(docs_df, policy)
    words_df = texts_df.select(
        "digest", F.inline(find_match_spans(F.col("text"), _TERM))
    )
    words_df = words_df.withColumn("term", F.lower("value"))
    revealing_df = _revealing_terms(docs_df, texts_df, policy)
    generalized = _generalize_term(F.col("term"), policy)
    terms_df = lookup(words_df, revealing_df, ["digest", "term"], "inner").withColumns(
        {
            "rank": F.lit(len(policy.kinds)),
            "kind": F.lit(TERM_KIND),
            "replacement": F.when(F.col("is_safe"), generalized).otherwise(REMOVED),
        }
    )
    mentions_df = texts_df.select("digest", F.inline("mentions"))
    entities_df = mentions_df.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )

    def drop_covered_terms(spans: Column) -> Column:
        def nullify_covered_term(span: Column, prev_end: Column) -> Column:
            fields = [
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            ]
            return F.when(
                (span.rank < len(policy.kinds)) | (span.end > prev_end),
                F.struct(*fields),
            )

        return F.array_compact(
            F.zip_with(spans, max_preceding_ends(spans), nullify_covered_term)
        )

    span = F.struct("start", "rank", "kind", "end", "replacement").alias("span")
    return (
        entities_df.select("digest", span)
        .union(terms_df.select("digest", span))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .select("digest", let(F.col("spans"), drop_covered_terms).alias("pii_spans"))
    )
