import random

import pyarrow as pa
import pytest

from quarterbook.llm import qgram_search, queries
from quarterbook.llm.decontamination import (
    with_benchmark_matches,
    drop_benchmark_matches,
)
from quarterbook.llm.qgram_search import ItemIndex, MatchRule
from quarterbook.llm.words import tokenize_text
from tests.llm.support import (
    assert_only_adds_columns,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support import make_df

BENCHMARK_ITEMS = [generate_text(40, seed) for seed in range(100, 106)]


def make_benchmark_df(spark, rows=tuple(enumerate(BENCHMARK_ITEMS))):
    return make_df(spark, rows, "item_id int, text string")


def normalize_text(text):
    return " ".join(tokenize_text(text))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of ``text``, using the full DP matrix."""
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev, costs = costs, [i]
        for j, char in enumerate(text):
            costs.append(
                min(prev[j] + (char != passage_char), prev[j + 1] + 1, costs[-1] + 1)
            )
    return min(costs)


def reference_match(item, text, rule):
    item = normalize_text(item)
    text = normalize_text(text)
    covered = set()
    edits = []
    length = min(len(item), rule.passage_chars)
    max_edits = min(int(rule.edit_rate * length), length // rule.q - 1)
    for start in range(len(item) - length + 1):
        distance = min_substring_edit_distance(item[start : start + length], text)
        if distance <= max_edits and length >= rule.min_chars:
            covered |= set(range(start, start + length))
            edits.append(distance)
    return edits and (pytest.approx(len(covered) / len(item)), min(edits))


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
def test_qgram_search_matches_brute_force_alignment(hits_at_once, monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    rule = MatchRule(24, edit_rate=0.17, q=4, min_chars=10)

    def generate_noise(length):
        return "".join(rng.choices("abcé ", k=length))

    def perturb(text):
        for _ in range(rng.randrange(10)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + generate_noise(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return (
            generate_noise(rng.choice([0, 30]))
            + text
            + generate_noise(rng.choice([0, 30]))
        )

    # Synthetic test data: random strings and deliberately perturbed copies.
    items = [generate_noise(length) for length in (5, 14, 24, 31, 50)] + ["ab" * 15]
    texts = [perturb(rng.choice(items)) for _ in range(120)] + [
        items[2][:12],
        items[2][12:],
    ]
    actual = ItemIndex(pa.array(range(len(items))), pa.array(items), rule).search(
        pa.array(texts)
    )
    for text, matches in zip(texts, actual.to_pylist()):
        alignments = [reference_match(item, text, rule) for item in items]
        expected = {item_id: match for item_id, match in enumerate(alignments) if match}
        assert {m["item_id"]: (m["coverage"], m["edits"]) for m in matches} == expected


@pytest.mark.parametrize("n_edits", [0, 6, 7])
def test_matches_passage_at_any_item_offset(n_edits):
    # Synthetic test data: a random string and excerpts with deliberate substitutions.
    item = "".join(random.Random(0).choices("abcdefghijklmnop", k=200))
    edit_positions = range(4, 64, 9)[:n_edits]
    texts = [
        "".join(
            "z" if pos in edit_positions else item[start + pos] for pos in range(64)
        )
        for start in range(len(item) - 63)
    ]
    actual = ItemIndex(pa.array([0]), pa.array([item]), MatchRule()).search(
        pa.array(texts)
    )
    edits = [[match["edits"] for match in matches] for matches in actual.to_pylist()]
    assert edits == [[n_edits] if n_edits <= 6 else []] * len(texts)


def test_detects_exact_partial_and_fuzzy_matches_at_any_position(spark):
    words = BENCHMARK_ITEMS[0].split()
    # Synthetic test data: an item with a deliberate substitution every 15 characters.
    edited = "".join(
        "q" if pos % 15 == 0 else char for pos, char in enumerate(BENCHMARK_ITEMS[0])
    )
    long_text = f"😀 {generate_text(300_000)} {BENCHMARK_ITEMS[0]}"
    contaminated = [
        long_text,
        " | ".join(words).upper(),
        edited,
        " ".join(words[10:28]),
    ]
    clean = [
        generate_text(500, 1),
        " ".join(words[:5]),
        " ".join(reversed(words)),
        None,
        "",
    ]
    docs = documents(spark, contaminated + clean)

    actual = collect_column_by_id(
        with_benchmark_matches(docs, make_benchmark_df(spark)), "benchmark_matches"
    )
    assert [[m["item_id"] for m in matches] for matches in actual] == [[0]] * 4 + [
        []
    ] * 5
    assert long_text[actual[0][0]["start"] : actual[0][0]["end"]] == BENCHMARK_ITEMS[0]
    decontaminated = drop_benchmark_matches(docs, make_benchmark_df(spark))
    assert collect_column_by_id(decontaminated, "text") == clean
    assert "Exchange" not in get_executed_plan(decontaminated)


def test_benchmark_block_size_does_not_affect_matches(spark):
    docs = make_edge_case_documents(spark, " ".join(BENCHMARK_ITEMS), *BENCHMARK_ITEMS)
    single_block, multi_block = (
        with_benchmark_matches(docs, make_benchmark_df(spark), block_chars=size)
        for size in (10**6, 500)
    )
    assert sorted(map(repr, multi_block.collect())) == sorted(
        map(repr, single_block.collect())
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    rows = [
        (1, BENCHMARK_ITEMS[0]),
        (1, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (2, None),
        (3, ""),
        (4, "ba"),
    ]
    docs = documents(spark, [BENCHMARK_ITEMS[0]])
    (matches,) = collect_column_by_id(
        with_benchmark_matches(docs, make_benchmark_df(spark, rows)),
        "benchmark_matches",
    )
    assert [match["item_id"] for match in matches] == [None, 1]
    assert drop_benchmark_matches(docs, make_benchmark_df(spark, [])).count() == 1
    assert_only_adds_columns(
        lambda docs: with_benchmark_matches(docs, make_benchmark_df(spark, rows)),
        make_edge_case_documents(spark, BENCHMARK_ITEMS[0]),
        "benchmark_matches",
    )


def test_query_flags_documents_containing_benchmark_items(spark, generated_tables):
    items = [
        normalize_text(item["text"]) for item in table(generated_tables, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in table(generated_tables, "documents")
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = queries.benchmark_contamination(spark, generated_tables).select(
        "doc_id", "n_items"
    )
    assert dict(actual.collect()) == expected and any(expected.values())
