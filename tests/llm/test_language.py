import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarterbook.llm import queries
from quarterbook.llm.language import fit_languages, with_language
from tests.llm.support import (
    assert_only_adds_columns,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import make_df

TRAINING_SAMPLES = [
    ("en", "the weather is fine and the children are playing in the garden"),
    ("en", "they think that this is the thing"),
    ("de", "das wetter ist schön und die kinder spielen im garten"),
    ("ru", "погода хорошая и дети играют в саду"),
    (None, "zzz zzz zzz"),
    ("empty", ""),
    ("null", None),
]


def fit(spark, samples, **options):
    return fit_languages(make_df(spark, samples, "lang string, text string"), **options)


def reference_code_length(samples, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def get_ngrams(string):
        data = b"\xff" * order + string.encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    successors = defaultdict(Counter)
    for context, byte in (ngram for sample in samples for ngram in get_ngrams(sample)):
        for start in range(order + 1):
            successors[context[start:]][byte] += 1

    def compute_bits(context, byte):
        prob, excluded = 1, set()
        for counts in filter(
            None, (successors[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return -math.log2(prob * counts[byte] / total)
            prob, excluded = prob * len(counts) / total, excluded | set(counts)
        return -math.log2(prob / (256 - len(excluded)))

    return sum(compute_bits(*ngram) for ngram in get_ngrams(text))


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, TRAINING_SAMPLES)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    samples = [generate_text(300), "ab", "é€"]
    texts = [generate_text(50, 1), "a", "quite unseen €😀", generate_text(20)]
    model = fit(spark, [("x", text) for text in samples], order=order)
    expected = [
        reference_code_length(samples, text, order) / len(text.encode())
        for text in texts
    ]
    actual = with_language(documents(spark, texts), model)
    assert collect_column_by_id(actual, "bits_per_byte") == pytest.approx(expected)


@pytest.mark.parametrize("max_nodes", [0, 150])
def test_pruned_tree_probabilities_sum_to_one(spark, max_nodes):
    tree = fit(spark, [("x", generate_text(2000))], max_nodes=max_nodes).trees["x"]
    assert len(tree) <= max(max_nodes, len(set(generate_text(2000))))
    for context in (b" ba", b"kil", b"?!a", b"???", b"\xff\xff\xff"):
        ngrams = int.from_bytes(b"\x01" + context, "big") * 256 + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_pruned_successors_contribute_to_escape_probability(spark):
    samples = [("x", "ab" * 20 + "acacad")]
    unpruned, pruned = (
        fit(spark, samples, order=1, max_nodes=n).trees["x"] for n in (100, 6)
    )
    ngrams = int.from_bytes(b"\x01a", "big") * 256 + np.arange(256)
    assert len(pruned) == 6 < len(unpruned)
    for tree in (unpruned, pruned):
        probs = np.exp2(-tree.code_lengths(ngrams))
        # The context "a" occurs 23 times, with 3 distinct successor bytes.
        assert probs[ord("b")] == pytest.approx(20 / (23 + 3))
        assert probs.sum() == pytest.approx(1)


def test_classifies_full_text_and_marks_non_alphabetic_text_undetermined(spark, model):
    mixed_text = "the garden " * 5000 + "die kinder spielen " * 100_000
    texts = [
        "the thin child",
        "schöne kinder",
        "дети",
        mixed_text,
        None,
        "",
        "12 + 3 😀",
    ]
    actual = with_language(documents(spark, texts), model)
    assert list(model.trees) == ["de", "en", "ru"]
    assert collect_column_by_id(actual, "lang_pred") == [
        "en",
        "de",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert collect_column_by_id(actual, "score") == pytest.approx(
        [1, 1, 1, 1, 0, 0, 0], abs=0.01
    )


def test_breaks_language_ties_alphabetically(spark):
    model = fit(spark, [("b", "same"), ("a", "same")])
    (row,) = with_language(documents(spark, ["same"]), model).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    assert collect_column_by_id(
        with_language(documents(spark, ["text"]), fit(spark, [])), "lang_pred"
    ) == ["und"]


def test_handles_edge_case_rows(spark, model):
    added_cols = ("lang_pred", "score", "bits_per_byte")
    assert_only_adds_columns(
        lambda df: with_language(df, model),
        make_edge_case_documents(spark),
        *added_cols,
    )


def test_held_out_accuracy(spark, generated_tables):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in table(generated_tables, "documents")
    }
    rows = queries.language_id(spark, generated_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
