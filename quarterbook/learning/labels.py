"""Suggest a standard label for each unlabelled concept.

Two signals are combined. The first is the reported figures: standard concept series provide a
label distribution for each feature combination (per-share unit, negative values, size relative to
the company's largest figure), which is applied to other series with the same features. The second
is the concept name: a keyword such as "turnover" multiplies the odds of its label.

Most concepts match no standard label. No label is suggested if the name indicates another
financial statement, the values are not monetary, or neither signal is informative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.analytics.revenue import is_revenue, revenue_by_quarter
from quarterbook.concepts import CONCEPT_LABELS, REVENUES, TARGET_CONCEPTS
from quarterbook.models.dimensions import concept_label
from quarterbook.models.facts import quarterly_facts
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup, broadcast_prefilter, anti_join

LABELS = tuple(dict.fromkeys(CONCEPT_LABELS.values()))

# Concept name keywords for each label. Qualifiers take precedence over general keywords, so that
# "cost of revenue" does not match Revenue.
QUALIFIER_WORDS = {
    "EPS (Diluted)": "per (diluted )?share|eps",
    "Cost of Revenue": "costs?",
    "Gross Profit": "gross (profit|margin)",
}
GENERAL_WORDS = {
    "Revenue": "revenues?|sales|turnover",
    "Net Income": "income|earnings|profit|surplus|loss",
}
# Keywords that identify balance sheet or cash flow statement items.
OTHER_STATEMENT_WORDS = (
    "accrued|accumulated|allowance|assets?|cash|debt|deferred|equity|goodwill|inventor(y|ies)"
    "|liabilit(y|ies)|outstanding|payables?|proceeds|receivables?|retained|securities|unearned"
)
NAME_ODDS = 20.0

EVIDENCE_BOTH = "name and figures"

_CURRENCY_UNIT = r"\A([A-Z]{3}|usd)(/|\s*\z)"


def suggest_labels(normalized_facts: DataFrame) -> DataFrame:
    """Return the most likely standard label for each non-standard concept.

    ``confidence`` is the label's share of the total odds across standard labels. ``evidence`` is
    'name and figures', 'name' or 'figures'. Figures-only suggestions need manual review, since a
    balance sheet total can resemble revenue. All three columns are null if no label fits.
    """
    series = materialize(_series_shapes(normalized_facts), "series-shapes")
    is_standard = F.col("concept").isin(*TARGET_CONCEPTS)
    # A company's only series is trivially its largest, so its relative size is uninformative.
    is_informative = F.col("shape.per_share") | F.isnotnull("shape.tenths_of_largest")
    label_shares = _label_shares(series.filter(is_standard & is_informative))
    unlabelled_series = lookup(series.filter(~is_standard), label_shares, ["shape"])

    def score_label(index: int, label: str) -> Column:
        figures_score = F.avg(
            F.coalesce(F.col("shares")[index], F.lit(1 / len(LABELS)))
        )
        name_matches = _name_matches_label(label)
        return F.struct(
            (figures_score * F.when(name_matches, NAME_ODDS).otherwise(1.0)).alias(
                "odds"
            ),
            F.lit(label).alias("label"),
            figures_score.alias("by_figures"),
            name_matches.alias("named"),
        )

    total_odds = F.aggregate(
        "options.odds", F.lit(0.0), lambda total, odds: total + odds
    )
    figures_agree = (F.col("best.by_figures") == F.array_max("options.by_figures")) & (
        F.col("best.by_figures") > F.array_min("options.by_figures")
    )
    evidence = (
        F.when(~F.col("best.named"), "figures")
        .when(figures_agree, EVIDENCE_BOTH)
        .otherwise("name")
    )
    has_evidence = F.col("best.named") | figures_agree
    is_eligible = (
        has_evidence & F.col("is_money") & ~_name_contains(OTHER_STATEMENT_WORDS)
    )
    return (
        unlabelled_series.groupBy("concept")
        .agg(
            F.array(*[score_label(*entry) for entry in enumerate(LABELS)]).alias(
                "options"
            ),
            (F.avg("share_in_money") > 0.5).alias("is_money"),
            F.count("*").alias("n_companies"),
            F.sum("n_facts").alias("n_facts"),
        )
        .withColumn("best", F.array_max("options"))
        .select(
            "concept",
            F.when(is_eligible, F.col("best.label")).alias("suggested_label"),
            F.when(is_eligible, F.col("best.odds") / total_odds).alias("confidence"),
            F.when(is_eligible, evidence).alias("evidence"),
            "n_companies",
            "n_facts",
        )
    )


def extract_fallback_revenue(
    staged_facts: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Return quarterly USD revenue for companies that use neither standard revenue concept.

    Each company falls back to its highest-confidence concept among those that both name and
    figures identify as revenue. The selected concept is returned in ``concept``.
    """
    is_confident = (F.col("suggested_label") == CONCEPT_LABELS[REVENUES]) & (
        F.col("evidence") == EVIDENCE_BOTH
    )
    series = staged_facts.select("cik", "concept").distinct()
    candidates = lookup(series, suggestions.filter(is_confident), ["concept"], "inner")
    fallback_concepts = materialize(
        anti_join(candidates, series.filter(is_revenue()), ["cik"])
        .groupBy("cik")
        .agg(F.max_by("concept", F.struct("confidence", "concept")).alias("concept")),
        "revenue-stand-ins",
    )
    candidate_facts = quarterly_facts(
        broadcast_prefilter(staged_facts, fallback_concepts)
    )
    facts = lookup(candidate_facts, fallback_concepts, ["cik", "concept"], "inner")
    quarters = revenue_by_quarter(facts.withColumn("concept", F.lit(REVENUES)))
    return lookup(quarters, fallback_concepts, ["cik"])


def _series_shapes(normalized_facts: DataFrame) -> DataFrame:
    """Compute a ``shape`` struct of coarse, scale-invariant features per company and concept."""
    statement_keys = ["cik", "period_end_date", "unit"]
    facts = normalized_facts.filter(F.isnotnull("concept")).select(
        *statement_keys, "concept", "value"
    )
    max_values = facts.groupBy(*statement_keys).agg(
        F.when(F.count("*") > 1, F.max(F.abs("value"))).alias("largest")
    )
    monetary_fraction = F.avg(F.col("unit").rlike(_CURRENCY_UNIT).cast("int"))
    shape = F.struct(
        (F.avg(F.col("unit").contains("/").cast("int")) > 0.5).alias("per_share"),
        (F.avg((F.col("value") < 0).cast("int")) > 0.1).alias("has_losses"),
        F.ceil(10 * F.avg(F.try_divide(F.abs("value"), "largest"))).alias(
            "tenths_of_largest"
        ),
    )
    return (
        lookup(facts, max_values, statement_keys)
        .groupBy("cik", "concept")
        .agg(
            shape.alias("shape"),
            monetary_fraction.alias("share_in_money"),
            F.count("*").alias("n_facts"),
        )
    )


def _label_shares(standard_series: DataFrame) -> DataFrame:
    """Compute the label distribution per shape, smoothed with a total pseudocount of one."""
    total = F.count("*") + 1
    shares = [
        (F.count_if(F.col("label") == label) + 1 / len(LABELS)) / total
        for label in LABELS
    ]
    labelled_series = standard_series.withColumn("label", concept_label())
    return labelled_series.groupBy("shape").agg(F.array(*shares).alias("shares"))


def _name_matches_label(label: str) -> Column:
    if label in QUALIFIER_WORDS:
        return _name_contains(QUALIFIER_WORDS[label])
    return _name_contains(GENERAL_WORDS[label]) & ~_name_contains(
        "|".join(QUALIFIER_WORDS.values())
    )


def _name_contains(pattern: str) -> Column:
    word_boundary = "[^A-Za-z]+|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
    spaced_name = F.regexp_replace(
        F.substring_index("concept", ":", -1), word_boundary, " "
    )
    return spaced_name.rlike(rf"(?i)\b({pattern})\b")
