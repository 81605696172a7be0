-- The statements whose gross profit is off by more than a dollar.
-- uses: income_statement_wide
SELECT
    cik, period_end_date, revenue, cost_of_revenue, gross_profit,
    revenue - cost_of_revenue - gross_profit AS difference
FROM income_statement_wide
WHERE abs(difference) > 1
