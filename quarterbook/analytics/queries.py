"""Named analytics queries. Each takes a Spark session and the data directory to read from."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics import currencies, market, revenue, statements, usage
from quarterbook.analytics.groups import group_related_companies
from quarterbook.analytics.quarters import derive_discrete_quarters
from quarterbook.analytics.scan_cost import compare_scan_costs
from quarterbook.analytics.schedule import estimate_next_reports
from quarterbook.concepts import REVENUES
from quarterbook.models import queries as models
from quarterbook.models.dimensions import company_dimension
from quarterbook.models.facts import quarterly_facts
from quarterbook.models.filings import latest_filing_dates
from quarterbook.models.replay import replay_full_build
from quarterbook.session import scratch_folder
from quarterbook.sources.documents import read_fact_documents
from quarterbook.sources.inputs import QUERY_LOG
from quarterbook.sources.table import Table

REPORT_DAY = date(2025, 3, 1)
USAGE_AS_OF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def ttm_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing revenue as a rolling sum of four revenue rows per company."""
    return revenue.trailing_rows_sum(models.fact_rows(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD revenue per company and quarter, deriving Q4 from the annual total."""
    return revenue.revenue_by_quarter(models.fact_rows(spark, data_dir))


def ttm_revenue_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-twelve-month USD revenue, requiring four consecutive quarters."""
    return revenue.trailing_twelve_months(quarterly_revenue(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year revenue growth per company."""
    return revenue.growth_rates(quarterly_revenue(spark, data_dir))


def revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly market revenue index, adjusted for company entry and exit."""
    return revenue.market_index(quarterly_revenue(spark, data_dir))


def discrete_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrete quarterly values, derived from year-to-date values where necessary."""
    return derive_discrete_quarters(read_fact_documents(spark, data_dir))


def income_statement_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one USD income statement row, with margins, per company and period."""
    return statements.income_statements(models.fact_rows(spark, data_dir))


def latest_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per company and concept."""
    return statements.latest_figures(models.fact_rows(spark, data_dir))


def financials_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalised BI table of facts with company names and concept labels."""
    listings = latest_filing_dates(
        models.stg_submissions(spark, data_dir), "company_name", "ticker"
    )
    facts = models.fact_rows(spark, data_dir)
    companies = company_dimension(listings)
    table = Table(spark, scratch_folder(spark, "star-report"))
    table.overwrite(statements.star_report(facts, companies))
    return table.read()


def revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten companies by annual USD revenue, with their market share."""
    return market.largest_companies(income_statement_wide(spark, data_dir))


def margin_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each company's annual net margin within its year."""
    return market.margin_ranks(income_statement_wide(spark, data_dir))


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD exchange rates per currency and year from facts reported in both currencies."""
    staged = currencies.filter_foreign_currency_filers(
        models.stg_companyfacts(spark, data_dir)
    )
    return currencies.compute_implied_rates(staged)


def foreign_facts_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert facts reported only in a foreign currency to USD at the implied rates."""
    staged = currencies.filter_foreign_currency_filers(
        models.stg_companyfacts(spark, data_dir)
    )
    rates = currencies.compute_implied_rates(staged)
    return currencies.convert_to_dollars(quarterly_facts(staged), rates)


def financials_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market totals and medians of annual USD facts by concept and year, with subtotals."""
    return market.annual_rollup(models.fact_rows(spark, data_dir))


def filing_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag in days from period end to filing date, by form and filing year."""
    return market.compute_filing_lags(models.filings_deduplicated(spark, data_dir))


def expected_reports(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Estimate each company's next filing date and whether a fetch is due by ``as_of``."""
    return estimate_next_reports(models.stg_submissions(spark, data_dir), as_of)


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies connected by joint filings or shared tickers."""
    return group_related_companies(models.stg_submissions(spark, data_dir))


def usage_by_user(
    spark: SparkSession, data_dir: str, as_of: datetime = USAGE_AS_OF
) -> DataFrame:
    """Return queries and GB scanned per user since a week before ``as_of``, highest usage first."""
    return usage.recent_usage(QUERY_LOG.read(spark, data_dir), as_of)


def usage_top20(
    spark: SparkSession, data_dir: str, as_of: datetime = USAGE_AS_OF
) -> DataFrame:
    """Return the top 20 users by data scanned since a week before ``as_of``."""
    return usage.top_users_by_usage(QUERY_LOG.read(spark, data_dir), as_of, top=20)


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a user scanned more than in the previous seven days combined."""
    return usage.detect_usage_spikes(QUERY_LOG.read(spark, data_dir))


def pruning_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scan cost of a date filter and a company lookup with a full fact table scan."""
    table = replay_full_build(models.stg_companyfacts(spark, data_dir))
    return compare_scan_costs(table, models.LOOKUP_CIK, REVENUES, models.RECENT_SINCE)
