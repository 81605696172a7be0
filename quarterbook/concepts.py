"""Accounting concepts and reporting constants used throughout the warehouse."""

REVENUES = "us-gaap:Revenues"
SALES_REVENUE = "us-gaap:SalesRevenueNet"
COST_OF_REVENUE = "us-gaap:CostOfRevenue"
GROSS_PROFIT = "us-gaap:GrossProfit"
NET_INCOME = "us-gaap:NetIncomeLoss"
EPS_DILUTED = "us-gaap:EarningsPerShareDiluted"

# Target concepts for ingestion, mapped to their display labels in reports.
CONCEPT_LABELS = {
    REVENUES: "Revenue",
    SALES_REVENUE: "Revenue",
    COST_OF_REVENUE: "Cost of Revenue",
    GROSS_PROFIT: "Gross Profit",
    NET_INCOME: "Net Income",
    EPS_DILUTED: "EPS (Diluted)",
}
TARGET_CONCEPTS = tuple(CONCEPT_LABELS)
REVENUE_CONCEPTS = (REVENUES, SALES_REVENUE)

# Codes for the dollar unit, fiscal periods and periodic report forms.
DOLLAR_UNITS = ("USD", "usd")
FISCAL_QUARTERS = ("Q1", "Q2", "Q3", "Q4")
FISCAL_YEAR = "FY"
QUARTERLY_FORM = "10-Q"
ANNUAL_FORM = "10-K"
PERIODIC_FORMS = (QUARTERLY_FORM, ANNUAL_FORM)
