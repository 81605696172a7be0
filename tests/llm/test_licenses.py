import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterbook.llm import queries
from quarterbook.llm.licenses import Template, read_templates, with_licenses
from quarterbook.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    assert_only_adds_columns,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)

LICENSE_TEXTS = {
    (t.license, t.form): re.sub("[{}]", "", t.text) for t in read_templates()
}
SEQUENCES = st.lists(st.integers(0, 6), max_size=10)


def matches(spark, *texts, **options):
    return collect_column_by_id(
        with_licenses(documents(spark, texts), **options), "licenses"
    )


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@given(SEQUENCES)
def test_increasing_subsequence_has_maximum_length(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert rises(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(rises, combinations(pairs, len(subsequence) + 1)))


@given(SEQUENCES, SEQUENCES)
def test_alignment_pairs_equal_elements_in_order(a, b):
    assert rises(align(a, b)) and all(a[i] == b[j] for i, j in align(a, b))
    assert len(align(a, a)) == len(a)


def test_repeated_words_are_aligned_between_unique_anchors():
    text = "x the y ANCHOR z the w".split()
    template = "p the q ANCHOR r the s".split()
    assert align(text, template) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_itself(spark):
    results = matches(
        spark,
        *(
            f"{generate_text(30)} {text} {generate_text(30)}"
            for text in LICENSE_TEXTS.values()
        ),
    )
    actual = [
        [(m["license"], m["form"], m["coverage"]) for m in doc_matches]
        for doc_matches in results
    ]
    assert actual == [[(*key, 1.0)] for key in LICENSE_TEXTS]


def test_formatting_is_ignored_and_small_edits_only_lower_coverage(spark):
    words = LICENSE_TEXTS["MIT", "opening"].split()
    commented = "\n * ".join(words).upper()
    edited = " ".join([*words[:10], "Alder", "Works", *words[14:]])
    results = matches(
        spark, commented, edited, " ".join(words[:50]), " ".join(reversed(words))
    )
    assert [len(doc_matches) for doc_matches in results] == [1, 1, 0, 0]
    assert [doc_matches[0]["coverage"] for doc_matches in results[:2]] == pytest.approx(
        [1, 0.95], abs=0.01
    )


def test_full_license_is_matched_to_its_end_and_distinguished_from_its_opening(spark):
    endings = {
        "MIT": "OTHER DEALINGS IN THE SOFTWARE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "BSD-2-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "Unlicense": "OTHER DEALINGS IN THE SOFTWARE",
    }
    texts = [
        " ".join(
            [generate_text(30), *LICENSE_TEXTS[name, "text"].split(), generate_text(30)]
        )
        for name in endings
    ]
    for name, text, (match,) in zip(endings, texts, matches(spark, *texts)):
        assert (match["license"], match["form"]) == (name, "text")
        assert text[: match["end"]].endswith(endings[name])
    results = matches(spark, *(LICENSE_TEXTS[name, "opening"] for name in endings))
    assert [(m["license"], m["form"]) for (m,) in results] == [
        (name, "opening") for name in endings
    ]


def test_similar_notices_do_not_match_without_required_words(spark):
    texts = [
        "Released under the Zlib License",
        "Licensed under the Apache License, Version 1.0",
    ]
    assert matches(spark, *texts, "MIT released the license under seal") == [[], [], []]


def test_locates_every_notice_in_long_text(spark):
    notices = ["All rights reserved"] * 2 + ["Licensed under CC BY-NC-SA 4.0"]
    text = f"😀 İ the license {generate_text(200_000)} rights. {'. '.join(notices)}"
    (doc_matches,) = matches(spark, text)
    assert [text[match["start"] : match["end"]] for match in doc_matches] == notices


def test_ties_are_broken_by_template_order(spark):
    templates = [
        Template(name, "notice", "for our own use") for name in ("Second", "First")
    ]
    ((match,),) = matches(spark, "For our own use.", templates=templates)
    assert match["license"] == "Second"


def test_handles_edge_case_rows(spark):
    assert_only_adds_columns(
        with_licenses,
        make_edge_case_documents(spark, "All rights reserved"),
        "licenses",
    )
    assert matches(spark, None, "", "?") == [[], [], []]


def test_query_finds_exactly_the_expected_licenses(spark, generated_tables):
    markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "MIT": "MIT License",
    }
    expected = {
        doc["doc_id"]: ",".join(
            name for name, marker in markers.items() if marker in doc["text"]
        )
        for doc in table(generated_tables, "documents")
    }
    result_df = queries.license_scan(spark, generated_tables).select(
        "doc_id", "licenses"
    )
    assert dict(result_df.collect()) == expected
