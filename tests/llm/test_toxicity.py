"""The insults in these tests are synthetic."""

import zlib

import numpy as np
import pytest

from quarterbook.llm import queries
from quarterbook.llm.label_model import fit_label_model
from quarterbook.llm.lexicon_mining import mine_terms
from quarterbook.llm.tables import DOCUMENTS
from quarterbook.llm.toxicity import fit_toxicity, with_toxicity, without_toxic
from tests.llm.support import (
    assert_only_adds_columns,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import make_df

INSULT = "You are a stupid idiot and a worthless loser."


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    vote_rates = np.array(
        [(0.05, 0.8), (0.1, 0.7), (0.02, 0.5), (0.1, 0.9), (0.3, 0.6), (0.8, 0.1)]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[:, y_true.astype(int)].T
    correlated_votes = votes[:, [4, 4, 4]] ^ (rng.random((len(y_true), 3)) < 0.02)
    votes, polarities = np.hstack((votes, correlated_votes)).astype(int), np.array(
        [1, 1, 1, 1, 1, 0, 1, 1, 1]
    )

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)
    expected_accuracies = [
        np.mean(y_true[column == 1] == polarity)
        for column, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(expected_accuracies, abs=0.04)
    assert model.correlations[4, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    baseline_accuracy = max(
        np.mean((votes @ (2 * polarities - 1) >= threshold) == y_true)
        for threshold in range(8)
    )
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > baseline_accuracy + 0.05


def test_term_mining_is_robust_to_near_duplicates(spark):
    rows = [
        (f"{generate_text(40, n)} {'grumsnark' * (n % 8 == 0)}", int(n % 8 == 0))
        for n in range(160)
    ]
    rows += [
        (f"{generate_text(99, 999)} bystander grumsnark {n}", 1) for n in range(80)
    ]
    labelled_rows = [(n, *row) for n, row in enumerate(rows)]
    terms = mine_terms(
        make_df(spark, labelled_rows, "doc_id bigint, text string, toxic int")
    )
    assert "grumsnark" in terms and not any(term.startswith("bys") for term in terms)


def test_learns_out_of_lexicon_words_from_bounded_sample(spark):
    def make_text(n):
        return f"{generate_text(60, n)} {'snorf, glarb! wumpf' * (n % 5 == 0)}"

    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity(
        documents(spark, map(make_text, range(300))), labels_df, max_labels=100
    )
    non_toxic_df = without_toxic(
        documents(spark, map(make_text, range(1000, 1020))), model
    )
    assert collect_column_by_id(non_toxic_df, "doc_id") == [
        n for n in range(20) if n % 5
    ]


def test_weak_supervision_trains_classifier_without_labels(spark, generated_tables):
    docs = DOCUMENTS.read(spark, generated_tables).filter("lang = 'en'")
    scores = with_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, [])))
    predictions = dict(scores.select("doc_id", scores.toxicity >= 0.5).collect())
    labels = [
        row for row in table(generated_tables, "labels") if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) > 0.97
    )


@pytest.mark.parametrize("n_docs", [0, 100])
def test_handles_edge_case_rows_and_labels(spark, n_docs):
    docs = make_edge_case_documents(spark, INSULT)
    edge_case_labels = make_labels_df(
        spark, [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1), (3, 7), (99, 1)]
    )
    model = fit_toxicity(docs.limit(n_docs), edge_case_labels)
    assert_only_adds_columns(lambda df: with_toxicity(df, model), docs, "toxicity")

    text_with_toxic_suffix = f"{generate_text(200_000)} {INSULT * 2000}"
    texts = [
        None,
        "",
        f"{generate_text(400)} take out the trash",
        INSULT,
        text_with_toxic_suffix,
    ]
    scores = collect_column_by_id(
        with_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert scores[0] == scores[1]
    assert [0 <= score < 0.5 for score in scores] == [True, True, True, False, False]


def test_held_out_accuracy(spark, generated_tables):
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, generated_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    held_out_labels = [
        row for row in table(generated_tables, "labels") if rows[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predictions = [
            rows[row["doc_id"]].predicted
            for row in held_out_labels
            if row["toxic"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)
