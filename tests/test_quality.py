import bisect
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarterbook.models import names
from quarterbook.models.queries import fact_rows
from quarterbook.models.staging import FACT_CASTS
from quarterbook.quality import plausibility, profiles
from quarterbook.quality.model_checks import MODEL_CHECKS, run_checks
from quarterbook.quality.quarantine import malformed_rows
from quarterbook.quality.queries import validation_sample
from quarterbook.quality.validation import validate_rows
from tests.support import (
    FIRST_RUN,
    SECOND_RUN,
    fact,
    make_df,
    raw_facts,
    collect_sorted_rows,
    make_staged_facts,
    make_staged_submissions,
    submission,
)


def test_model_checks_count_failures_per_check_type(spark):
    models = {
        names.COMPANIES: make_df(
            spark, [(cik,) for cik in ["1"] * 3 + [None] * 2], "cik string"
        ),
        names.FACTS: make_staged_facts(
            spark, *[fact(cik=cik) for cik in ("1", "2", "2", "2", None)]
        ),
    }
    results = run_checks(
        models, [check for check in MODEL_CHECKS if check.model in models]
    )
    assert collect_sorted_rows(
        results, "column_name", "test", "failures", "passed"
    ) == [
        ("cik", "not_null", 2, False),
        ("cik", "relationships", 3, False),
        ("cik", "unique", 1, False),
        ("period_end_date", "not_null", 0, True),
    ]


def test_validation_reports_every_failed_expectation(spark):
    facts = make_staged_facts(
        spark, fact(None), fact(val=None), fact(concept=""), fact()
    )
    result = validate_rows(facts.withColumn("value", F.col("value").cast("float")))
    assert result.failures == ("period_end_date_not_null", "value_is_double")
    assert collect_sorted_rows(result.report) == [
        ("concept_not_null", 4, 0, 0, True),
        ("overall", 3, 2, pytest.approx(200 / 3), False),
        ("period_end_date_not_null", 4, 1, 25, False),
        ("value_is_double", 4, 4, 100, False),
    ]


def test_validation_sample_contains_1000_distinct_facts(spark, generated_tables):
    sample = validation_sample(spark, generated_tables)
    rows = collect_sorted_rows(sample)
    assert len(rows) == len(set(rows)) == 1000
    assert set(rows) <= set(
        collect_sorted_rows(fact_rows(spark, generated_tables), *sample.columns)
    )


def test_malformed_rows_are_quarantined_unchanged(spark):
    bad_row = fact("2023", "1,234", ticker="aaa")
    quarantined = malformed_rows(
        raw_facts(spark, bad_row, fact("", None), fact()), FACT_CASTS
    )
    assert [row.asDict() for row in quarantined.collect()] == [
        bad_row | {"bad_columns": ["period_end_date", "val"]}
    ]


def test_1000x_outlier_is_flagged_only_with_enough_observations(spark):
    values = [10, -10, 10, 10, 10, 10, 1000, -10_000]
    rows = [fact(f"{2010 + n}-12-31", value) for n, value in enumerate(values)]
    facts = make_staged_facts(
        spark, *rows, *[row | {"cik": "short"} for row in rows[1:]]
    )
    outliers = plausibility.oversized_values(facts)
    assert collect_sorted_rows(outliers, "value", "typical", "ratio") == [
        (-10_000, 10, 1000)
    ]


def test_conflicts_are_reported_only_for_equally_ranked_observations(spark):
    staged = make_staged_facts(
        spark,
        *[fact("2023-06-30", value) for value in (10, 25, None)],
        fact("2023-06-30", 99, filed="2023-08-01"),
        fact("2023-03-31", 1),
        fact("2023-03-31", 2, unit="EUR"),
    )
    conflicts = plausibility.find_conflicting_ties(staged)
    assert collect_sorted_rows(conflicts, "value", "lowest_value", "highest_value") == [
        (10, 10, 25)
    ]


def test_filer_counts_merge_new_runs_without_reprocessing_old_runs(spark, tmp_path):
    def make_submissions(numbers, **overrides):
        return [submission(f"a-{n}", cik=str(n % 3000), **overrides) for n in numbers]

    first_batch = make_submissions(range(20_000), filed="2023-05-01") + [
        submission(None, filed=None)
    ]
    second_batch = make_submissions(
        range(10_000, 30_000), filed="2023-05-01", run_date=SECOND_RUN
    )
    second_batch += [
        submission(accession_no, cik="", run_date=SECOND_RUN)
        for accession_no in ("", None)
    ]
    counts = profiles.FilerCounts(spark, str(tmp_path / "counts"))
    counts.add_new_runs(make_staged_submissions(spark))
    assert collect_sorted_rows(counts.estimates()) == []
    counts.add_new_runs(make_staged_submissions(spark, *first_batch))
    counts.add_new_runs(
        make_staged_submissions(spark, *second_batch, submission(filed="1999-01-01"))
    )

    approx = pytest.approx
    assert collect_sorted_rows(counts.estimates()) == [
        (None, approx(3001, rel=0.03), approx(30_001, rel=0.03)),
        (2023, approx(3000, rel=0.03), approx(30_000, rel=0.03)),
        (2024, 1, 1),
    ]


def test_value_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(5)
    values = sorted(rng.lognormvariate(10, 4) for _ in range(30_000))
    ignored = [
        fact(val=1, unit="EUR"),
        fact(concept=None),
        fact(val=None, run_date=SECOND_RUN),
    ]
    staged = make_staged_facts(spark, *[fact(val=value) for value in values], *ignored)
    (result,) = profiles.value_quantiles(staged.repartition(16)).collect()

    assert (result.run_date, result.n_values) == (FIRST_RUN, len(values))
    for name, probability in profiles.QUANTILES.items():
        assert result[name] in values
        assert bisect.bisect(values, result[name]) / len(values) == pytest.approx(
            probability, abs=0.005
        )


@pytest.mark.parametrize("order", [sorted, list, lambda rows: rows[::-1]])
def test_heavy_hitters_are_found_regardless_of_row_order(spark, order):
    row_counts = Counter({"hot": 20_000, "": 600, "light": 299})
    row_counts.update(str(number) for number in range(60_000 - row_counts.total()))
    df = make_df(spark, order([(cik,) for cik in row_counts.elements()]), "cik string")
    assert collect_sorted_rows(profiles.find_heavy_hitters(df)) == [
        ("", pytest.approx(600, abs=300), 60_000),
        ("hot", pytest.approx(20_000, abs=300), 60_000),
    ]
