-- The quarters of 2024 that have five earlier ones, each with the revenue of the one before.
-- uses: quarterly_revenue
SELECT cik, period_end_date, revenue AS actual, lag(revenue) OVER history AS baseline
FROM quarterly_revenue
WHERE revenue > 0
WINDOW history AS (PARTITION BY cik ORDER BY period_end_date)
QUALIFY year(period_end_date) = 2024 AND row_number() OVER history > 5
