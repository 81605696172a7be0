"""Build all models from the raw tables, gating downstream models on upstream tests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from quarterbook.models import names
from quarterbook.models.dimensions import concept_dimension
from quarterbook.models.facts import normalize_with_load_date
from quarterbook.models.staging import stage_facts, stage_submissions
from quarterbook.operators.execution import (
    run_concurrently,
    materialize,
    create_small_dataframe,
)
from quarterbook.plans.warehouse import Warehouse
from quarterbook.quality.model_checks import MODEL_CHECKS, run_checks
from quarterbook.quality.quarantine import failing_rows, passing_rows
from quarterbook.quality.verdict import CheckReport
from quarterbook.sources.inputs import RAW_FACTS, RAW_SUBMISSIONS
from quarterbook.sources.table import Progress

BUILD_RESULTS = "build_results"
TEST_RESULTS = "model_test_results"

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_BUILD_SCHEMA = "model string, status string, row_count bigint, failed_tests int"
_TEST_SCHEMA = (
    "model string, column_name string, test string, model_rows bigint, failures bigint,"
    " passed boolean"
)


class _Model(NamedTuple):
    name: str
    upstream: str
    make: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _ModelResult:
    status: str
    rows: DataFrame | None = None
    row_count: int | None = None
    failed_tests: int | None = None
    tests: Sequence[Row] = ()


def build(
    warehouse: Warehouse,
    raw_facts: DataFrame,
    raw_submissions: DataFrame,
    *,
    screen: bool = False,
    view_prefix: str = "",
    progress: Progress | None = None,
) -> CheckReport:
    """Build and test every model, skipping models downstream of a test failure.

    With ``screen``, rows that would fail a staging test are quarantined instead of stopping the
    build. Each built model is registered as a temp view named ``view_prefix`` plus its name. The
    dimensions, facts, snapshot and results are also stored. ``progress`` identifies the landed
    files included in the raw data, so a later refresh does not need to merge them again.
    """
    sources = {
        RAW_FACTS.name: _ModelResult(PASSED, raw_facts),
        RAW_SUBMISSIONS.name: _ModelResult(PASSED, raw_submissions),
    }
    results = {}
    for layer in _dependency_layers(warehouse, screen, progress):
        steps = (partial(_build_and_test, model, sources | results) for model in layer)
        for model, result in zip(layer, run_concurrently(warehouse.spark, *steps)):
            results[model.name] = result
            if result.status != SKIPPED:
                result.rows.createOrReplaceTempView(view_prefix + model.name)
    return _store_build_results(warehouse, results)


def _dependency_layers(
    warehouse: Warehouse, screen: bool, progress: Progress | None
) -> list[list[_Model]]:
    """Return model layers in dependency order. Models within a layer are independent."""

    def apply_quarantine(model: str, staged: DataFrame) -> DataFrame:
        if not screen:
            return staged
        warehouse.quarantine(model).overwrite(failing_rows(staged, model), progress)
        return passing_rows(staged, model)

    def build_staged_facts(raw: DataFrame) -> DataFrame:
        return apply_quarantine(names.STAGED_FACTS, stage_facts(raw))

    def build_staged_submissions(raw: DataFrame) -> DataFrame:
        return apply_quarantine(names.STAGED_SUBMISSIONS, stage_submissions(raw))

    def build_normalized_facts(staged: DataFrame) -> DataFrame:
        # Materialize because this is the most expensive step, and its test and two models read it.
        return materialize(normalize_with_load_date(staged), names.NORMALIZED_FACTS)

    def build_companies(submissions: DataFrame) -> DataFrame:
        warehouse.companies.rebuild(submissions)
        return warehouse.companies.read()

    def build_snapshot(submissions: DataFrame) -> DataFrame:
        warehouse.snapshot.take(submissions, progress)
        return warehouse.snapshot.read()

    def build_concepts(normalized: DataFrame) -> DataFrame:
        warehouse.table(names.CONCEPTS).overwrite(concept_dimension(normalized))
        return warehouse.read(names.CONCEPTS)

    def build_facts(normalized: DataFrame) -> DataFrame:
        warehouse.facts.store(normalized, progress)
        return warehouse.facts.read()

    return [
        [
            _Model(names.STAGED_FACTS, RAW_FACTS.name, build_staged_facts),
            _Model(
                names.STAGED_SUBMISSIONS, RAW_SUBMISSIONS.name, build_staged_submissions
            ),
        ],
        [
            _Model(names.NORMALIZED_FACTS, names.STAGED_FACTS, build_normalized_facts),
            _Model(names.COMPANIES, names.STAGED_SUBMISSIONS, build_companies),
            _Model(names.SNAPSHOT, names.STAGED_SUBMISSIONS, build_snapshot),
        ],
        [
            _Model(names.CONCEPTS, names.NORMALIZED_FACTS, build_concepts),
            _Model(names.FACTS, names.NORMALIZED_FACTS, build_facts),
        ],
    ]


def _build_and_test(model: _Model, earlier: Mapping[str, _ModelResult]) -> _ModelResult:
    upstream = earlier[model.upstream]
    if upstream.status != PASSED:
        return _ModelResult(SKIPPED)
    df = model.make(upstream.rows)

    built_models = {
        name: result.rows
        for name, result in earlier.items()
        if result.status != SKIPPED
    }
    checks = [
        check
        for check in MODEL_CHECKS
        if check.model == model.name
        and (check.parent is None or check.parent in built_models)
    ]
    tests = (
        run_checks({**built_models, model.name: df}, checks).collect() if checks else []
    )
    n_failed = sum(not test.passed for test in tests)
    row_count = tests[0].model_rows if tests else df.count()
    return _ModelResult(FAILED if n_failed else PASSED, df, row_count, n_failed, tests)


def _store_build_results(
    warehouse: Warehouse, results: Mapping[str, _ModelResult]
) -> CheckReport:
    spark = warehouse.spark
    tests = [test for result in results.values() for test in result.tests]
    models = [
        (name, result.status, result.row_count, result.failed_tests)
        for name, result in results.items()
    ]
    warehouse.table(TEST_RESULTS).overwrite(
        create_small_dataframe(spark, tests, _TEST_SCHEMA)
    )
    warehouse.table(BUILD_RESULTS).overwrite(
        create_small_dataframe(spark, models, _BUILD_SCHEMA)
    )
    failures = [
        f"{test.model}.{test.column_name} {test.test}"
        for test in tests
        if not test.passed
    ]
    return CheckReport(warehouse.read(BUILD_RESULTS), tuple(failures))
