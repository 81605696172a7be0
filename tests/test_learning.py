import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.analytics.queries import quarterly_revenue
from quarterbook.concepts import CONCEPT_LABELS, NET_INCOME
from quarterbook.learning import queries
from quarterbook.learning.forecast import backtest
from quarterbook.learning.labels import extract_fallback_revenue, suggest_labels
from quarterbook.learning.peers import FEATURES, peer_groups
from quarterbook.learning.restatements import score_year
from quarterbook.models.queries import facts_normalized, stg_companyfacts
from tests.support import (
    day,
    fact,
    make_df,
    collect_sorted_rows,
    make_staged_facts,
    collect_sorted_values,
)

FINANCIALS_SCHEMA = "cik string, revenue double, gross_margin double, net_margin double"


def test_forecast_beats_baseline_without_data_leakage(spark, generated_tables):
    quarters = quarterly_revenue(spark, generated_tables)
    result = backtest(quarters, 2024)
    actual, baseline, forecast = np.array(
        collect_sorted_rows(result, "actual", "baseline", "forecast")
    ).T
    assert len(actual) > 50
    assert np.median(abs(forecast / actual - 1)) < 0.8 * np.median(
        abs(baseline / actual - 1)
    )

    in_test_period = F.col("period_end_date") >= day("2024-03-31")
    perturbed = quarters.withColumn(
        "revenue", F.col("revenue") * F.when(in_test_period, 7).otherwise(1)
    )
    before, after = (
        collect_sorted_values(df.filter("period_end_date <= '2024-03-31'"), "forecast")
        for df in (result, backtest(perturbed, 2024))
    )
    assert before and after == pytest.approx(before)


def test_forecast_requires_five_prior_quarters_but_no_training_rows(spark):
    rows = [
        ("1", day(f"{year}-03-31"), 1e300 ** (-1) ** year) for year in range(2019, 2025)
    ]
    rows += [("short", period, value) for _, period, value in rows[1:]]
    quarters = make_df(spark, rows, "cik string, period_end_date date, revenue double")
    ((cik, forecast),) = collect_sorted_rows(
        backtest(quarters, 2024), "cik", "forecast"
    )
    assert cik == "1" and 0 < forecast < math.inf


def test_restated_facts_score_higher_risk_without_data_leakage(spark, generated_tables):
    staged = stg_companyfacts(spark, generated_tables)
    result = score_year(staged, 2023)
    restated, risk = np.array(collect_sorted_rows(result, "restated", "risk")).T
    pairwise_signs = np.sign(risk[restated == 1][:, None] - risk[restated == 0])
    assert 0 < risk.min() and risk.max() < 1
    assert (pairwise_signs.mean() + 1) / 2 > 0.6

    before, after = (
        collect_sorted_values(df.filter("first_filed <= '2023-06-30'"), "risk")
        for df in (result, score_year(staged.filter("filed <= '2023-06-30'"), 2023))
    )
    assert before and after == pytest.approx(before, rel=1e-4)


@pytest.mark.parametrize("past", [[], [("2021-03-31", 5, "2021-05-01")]])
def test_risk_scoring_handles_no_positive_training_examples(spark, past):
    reports = [*past, ("2023-03-31", 1, "2023-05-01"), ("2023-03-31", 2, "2024-05-01")]
    rows = [
        fact(period, val, filed=filed, concept=NET_INCOME)
        for period, val, filed in reports
    ]
    ((restated, risk),) = collect_sorted_rows(
        score_year(make_staged_facts(spark, *rows), 2023), "restated", "risk"
    )
    assert restated and 0 <= risk <= 1


def test_peer_clusters_are_compact_and_converged(spark, generated_tables):
    rows = np.array(
        collect_sorted_rows(
            queries.peer_clusters(spark, generated_tables), *FEATURES, "cluster"
        )
    )
    features = rows[:, :-1]
    clusters = rows[:, -1].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("different", [1, 2, 4])
def test_up_to_k_distinct_feature_vectors_get_separate_clusters(spark, different):
    rows = [(f"copy {n}", 100.0, 5.0, 0.0) for n in range(200)]
    rows += [(f"other {n}", 100.0, 5.0, n / 10) for n in range(1, different)]
    groups = peer_groups(
        make_df(spark, [*rows, ("no margin", 1.0, None, 0.0)], FINANCIALS_SCHEMA)
    )
    assert collect_sorted_values(groups, "gross_margin") == [1.0] * len(rows)
    assert len(set(collect_sorted_values(groups, "cluster"))) == different


def test_labels_of_masked_concepts_are_inferred_from_values(spark, generated_tables):
    facts = facts_normalized(spark, generated_tables)
    held_out = F.col("concept").isin(*CONCEPT_LABELS) & (F.xxhash64("cik") % 4 == 0)
    masked_name = F.concat(F.lit("own:"), F.xxhash64("cik", "concept").cast("string"))
    ground_truth = dict(
        facts.filter(held_out).select(masked_name, "concept").distinct().collect()
    )
    masked_facts = facts.withColumn(
        "concept", F.when(held_out, masked_name).otherwise(F.col("concept"))
    )

    suggested = dict(
        collect_sorted_rows(suggest_labels(masked_facts), "concept", "suggested_label")
    )
    matches = [
        suggested[name] == CONCEPT_LABELS[concept]
        for name, concept in ground_truth.items()
    ]
    assert len(matches) > 50 and np.mean(matches) > 0.7
    assert not set(suggested) & set(CONCEPT_LABELS)


def test_suggested_label_provides_fallback_for_missing_revenue(spark):
    staged = make_staged_facts(
        spark,
        fact(val=100),
        fact(val=100, concept="own:Turnover"),
        fact(val=9, concept=NET_INCOME),
        fact(val=70, cik="2", concept="own:Turnover"),
        fact(val=40, cik="2", concept="own:CostOfSales"),
        fact(val=5, cik="2", concept="own:SalesIncome"),
    )
    suggestions = suggest_labels(staged)
    assert collect_sorted_rows(
        suggestions, "concept", "suggested_label", "evidence"
    ) == [
        ("own:CostOfSales", "Cost of Revenue", "name"),
        ("own:SalesIncome", "Net Income", "name and figures"),
        ("own:Turnover", "Revenue", "name and figures"),
    ]
    revenue = extract_fallback_revenue(staged, suggestions)
    assert collect_sorted_rows(revenue, "cik", "revenue", "concept") == [
        ("2", 70, "own:Turnover")
    ]


def test_non_revenue_concepts_get_no_label(spark, generated_tables):
    units_by_concept = {
        "us-gaap:Assets": "USD",
        "dei:EntityCommonStockSharesOutstanding": "shares",
        "us-gaap:DeferredRevenue": "USD",
        "us-gaap:AvailableForSaleSecurities": "USD",
        "own:UnitSales": "units",
        "own:Something": "USD",
    }
    rows = [
        fact(cik=concept, concept=concept, unit=unit)
        for concept, unit in units_by_concept.items()
    ]
    rows += [
        fact(cik="pair", concept="us-gaap:DeferredRevenue"),
        fact(cik="pair", concept="x"),
    ]
    staged = make_staged_facts(spark, *rows)
    facts = facts_normalized(spark, generated_tables).unionByName(
        staged.drop("run_date")
    )

    suggestions = suggest_labels(facts)
    labels = dict(collect_sorted_rows(suggestions, "concept", "suggested_label"))
    assert [labels[concept] for concept in units_by_concept] == [None] * len(
        units_by_concept
    )
    assert extract_fallback_revenue(staged, suggestions).count() == 0
