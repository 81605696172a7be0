"""All names, addresses and numbers in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from quarterbook.llm import queries
from quarterbook.llm.pii import Policy, term_disclosures, with_personal_data
from quarterbook.llm.pii_kinds import STANDARD_ENTITY_TYPES, EntityType
from tests.llm.support import (
    assert_only_adds_columns,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    table,
)

# Disclosure never exceeds 1, so this threshold disables term masking.
ENTITIES_ONLY = Policy(max_disclosure=2)


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    values = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    ]
    return 12 <= len(values) <= 19 and sum(values) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_sanitize(texts):
    """Apply the default policy using document-level entity-term co-occurrence counts."""

    def normalize_entity(text, kind, start, end):
        value = text[start:end]
        return kind, (
            tuple(extract_digits(value)) if kind in ("card", "phone") else value.lower()
        )

    words = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    terms = [{word[0].lower() for word in doc_words} for doc_words in words]
    forms = [doc_terms | {f"{term[:3]}*" for term in doc_terms} for doc_terms in terms]
    entities = [
        {normalize_entity(text, *span) for span in plain_spans(text)} for text in texts
    ]
    doc_freq = Counter(item for doc_items in forms + entities for item in doc_items)
    cooccurrences = Counter(
        pair for doc_sets in zip(entities, forms) for pair in product(*doc_sets)
    )

    def discloses_entity(form, doc_entities):
        probs = [
            (
                cooccurrences[entity, form] / doc_freq[form],
                doc_freq[entity] / len(texts),
            )
            for entity in doc_entities
        ]
        return any(
            prior < 1 and 1 - math.log(posterior, prior) >= 0.9
            for posterior, prior in probs
        )

    def mask_text(text, doc_words, doc_entities):
        spans = [
            (start, end, f"[{kind.upper()}]") for kind, start, end in plain_spans(text)
        ]
        for word in doc_words:
            if discloses_entity(term := word[0].lower(), doc_entities):
                can_generalise = len(term) > 3 and not discloses_entity(
                    f"{term[:3]}*", doc_entities
                )
                spans.append(
                    (*word.span(), f"{term[:3]}*" if can_generalise else "[REMOVED]")
                )
        result, last_end = "", 0
        for start, end, replacement in sorted(spans, key=lambda span: span[0]):
            if end > last_end:
                result = result + text[last_end:start] + replacement
                last_end = end
        return result + text[last_end:]

    return list(map(mask_text, texts, words, entities))


def sanitize_texts(spark, texts, policy=Policy()):
    return collect_column_by_id(
        with_personal_data(documents(spark, texts), policy), "sanitized"
    )


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"+.- @_(a0😀\n",
        "a@b.c",
        "1.2",
        ".255",
        ".256",
        ".0007",
        "4111",
        "1111 1111 1111",
    ]
    parts += ["+1 (555) 010", "0000-0000-0000", "99999999999"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    results = collect_column_by_id(
        with_personal_data(documents(spark, texts), ENTITIES_ONLY), "pii_spans"
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in doc_spans]
        for doc_spans in results
    ]
    assert spans == list(map(plain_spans, texts))
    assert {span[0] for doc_spans in spans for span in doc_spans} == set(
        REFERENCE_PII_RULES
    )


def test_masking_handles_overlaps_long_runs_and_many_matches(spark):
    long_runs = f"{'a' * 500_000} {'1' * 200_000} {'1 ' * 50_000}."
    expected = {
        "\ufeff😀 1.2.3.4\ufeff, +1 555 010 9999!": "\ufeff😀 [IP]\ufeff, [PHONE]!",
        "10.0.0.1@example.com and 4111-1111-1111-1111": "[EMAIL] and [CARD]",
        "4111-1111-1111-1112, 1.2.3.456": "4111-1111-1111-1112, 1.2.3.456",
        f"{long_runs} a@{'b.' * 50_000}c": f"{long_runs} [EMAIL]",
        "é 10.0.0.1;" * 3000: "é [IP];" * 3000,
        None: None,
        "": "",
    }
    assert sanitize_texts(spark, expected, ENTITIES_ONLY) == list(expected.values())


def test_disclosing_terms_are_generalised_or_removed_only_in_texts_with_their_entity(
    spark,
):
    mentions = [
        f"Write to Marwick Zyxon, {word}: mz@example.com" for word in ("now", "soon")
    ]
    other_texts = [f"write to the market now or soon, {n}" for n in range(60)]
    distant_mention = f"Qwerty {'to ' * 50}10.0.0.1"
    assert sanitize_texts(spark, [*mentions, distant_mention, *other_texts]) == [
        "Write to mar* [REMOVED], now: [EMAIL]",
        "Write to mar* [REMOVED], soon: [EMAIL]",
        distant_mention.replace("10.0.0.1", "[IP]").replace("Qwerty", "[REMOVED]"),
        *other_texts,
    ]


def test_masks_every_occurrence_of_a_disclosing_term(spark):
    gap = "to " * 5000
    actual, *_ = sanitize_texts(
        spark, [f"ZYXON {gap}a@example.com Zyxon {gap}zyxon", *["to"] * 40]
    )
    assert actual == f"[REMOVED] {gap}[EMAIL] [REMOVED] {gap}[REMOVED]"


def test_cooccurrence_is_counted_at_any_distance(spark):
    gaps = ["", "to " * 50, "to " * 500 + "chance "]
    texts = [f"Zyxon {gap}a@example.com" for gap in gaps] + ["to"] * 40
    actual = sanitize_texts(spark, texts, Policy(min_texts=3))
    assert actual[:3] == [f"[REMOVED] {gap}[EMAIL]" for gap in gaps]


def test_long_contact_list_is_fully_masked(spark):
    contacts = "".join(f"Zyxon{n} a{n}@example.com;" for n in range(5000))
    actual = sanitize_texts(spark, [contacts, f"{contacts} to", *["to"] * 40])
    assert actual[:2] == [
        "[REMOVED] [EMAIL];" * 5000 + suffix for suffix in ("", " to")
    ]


def test_masking_matches_reference_implementation(spark, generated_tables):
    texts = [doc["text"] for doc in table(generated_tables, "documents")]
    assert sanitize_texts(spark, texts) == reference_sanitize(texts)


def test_masking_depends_on_corpus_and_policy(spark):
    mention = "Zyxon has gout"
    filler = ["he has it"] * 40
    entity_types = (*STANDARD_ENTITY_TYPES, EntityType("illness", r"\bgout\b"))
    cases = [
        (filler, Policy(entity_types), "[REMOVED] has [ILLNESS]"),
        (filler + ["Zyxon"] * 5, Policy(entity_types), "Zyxon has [ILLNESS]"),
        (filler + [mention], Policy(entity_types, min_texts=2), "Zyxon has [ILLNESS]"),
    ]
    for other_texts, policy, expected in cases:
        assert sanitize_texts(spark, [mention, *other_texts], policy)[0] == expected


def test_disclosure_scores_match_reference_calculation(spark):
    rng = random.Random(0)
    words = [*"abcde", "f@example.com", "g@example.com"]
    docs = [rng.sample(words[:5], 2) + rng.sample(words, 1) for _ in range(200)]
    terms = [set(re.findall(r"\w+", " ".join(doc))) for doc in docs]
    doc_freq = Counter(
        word for doc, doc_terms in zip(docs, terms) for word in doc_terms | set(doc)
    )
    cooccurrences = Counter(
        (doc[2], word) for doc, doc_terms in zip(docs, terms) for word in doc_terms
    )
    expected = {
        (f"email:{entity}", word): 1
        - math.log(n / doc_freq[word], doc_freq[entity] / len(docs))
        for (entity, word), n in cooccurrences.items()
        if "@" in entity
    }
    rows = term_disclosures(documents(spark, map(" ".join, docs))).collect()
    actual = {
        (row.entity, row.form): row.disclosure for row in rows if "*" not in row.form
    }
    assert actual == pytest.approx(expected)


def test_handles_edge_case_rows_without_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    docs = make_edge_case_documents(spark, "Zyxon z@example.com")
    assert_only_adds_columns(with_personal_data, docs, "pii_spans", "sanitized")
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_query_matches_reference_patterns(spark, generated_tables):
    texts = {doc["doc_id"]: doc["text"] for doc in table(generated_tables, "documents")}
    rows = queries.personal_data(spark, generated_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert re.findall(r"\b(?!term)[a-z]+:\d+:\d+", row.spans) == span_strings
        assert spans or not row.spans
    assert any(row.n_term for row in rows)
