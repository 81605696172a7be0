"""Reports computed from an existing warehouse.

The equivalent named queries start from the raw tables. These reports read the stored fact table
instead, which skips the most expensive step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbook.analytics import market, revenue, statements
from quarterbook.learning.peers import peer_groups
from quarterbook.plans.publication import create_or_alter_view
from quarterbook.plans.warehouse import Warehouse
from quarterbook.quality import plausibility

STAR_REPORT = "financials_star_report"

# Transformations applied to the fact table, in order, to produce each report.
FACT_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], ...]] = {
    "ttm_revenue": (revenue.trailing_rows_sum,),
    "quarterly_revenue": (revenue.revenue_by_quarter,),
    "ttm_revenue_strict": (revenue.revenue_by_quarter, revenue.trailing_twelve_months),
    "revenue_growth": (revenue.revenue_by_quarter, revenue.growth_rates),
    "revenue_index": (revenue.revenue_by_quarter, revenue.market_index),
    "latest_financials": (statements.latest_figures,),
    "financials_rollup": (market.annual_rollup,),
    "income_statement_wide": (statements.income_statements,),
    "revenue_leaders": (statements.income_statements, market.largest_companies),
    "margin_percentiles": (statements.income_statements, market.margin_ranks),
    "peer_clusters": (statements.income_statements, peer_groups),
    "gross_profit_check": (
        statements.income_statements,
        plausibility.gross_profit_mismatches,
    ),
    "value_outliers": (plausibility.oversized_values,),
    "reporting_gaps": (plausibility.missing_quarters,),
    "ttm_distortions": (plausibility.trailing_sum_faults,),
}


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute one of the :data:`FACT_REPORTS` from the warehouse's current fact table."""
    df = warehouse.facts.read()
    for transform in FACT_REPORTS[name]:
        df = transform(df)
    return df


def publish(warehouse: Warehouse, view: str) -> None:
    """Write the star report and point ``view`` in the session's catalog at its files.

    Reporting tools need only the catalog. The view update is atomic, so they never see a mix of
    old and new data.
    """
    table = warehouse.table(STAR_REPORT)
    table.overwrite(
        statements.star_report(warehouse.facts.read(), warehouse.companies.read())
    )
    (folder,) = table.folders()
    create_or_alter_view(warehouse.spark, view, f"TABLE parquet.`{folder}`")
