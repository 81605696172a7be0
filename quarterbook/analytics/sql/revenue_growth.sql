-- Growth on the quarter that ended a quarter earlier, and on the one that ended a year earlier.
-- uses: quarterly_revenue
WITH compared AS (
    SELECT
        cik, later.period_end_date, later.revenue,
        arg_max(earlier.revenue, earlier.period_end_date)
            FILTER (later.period_end_date - earlier.period_end_date BETWEEN 80 AND 100)
            AS quarter_ago,
        arg_max(earlier.revenue, earlier.period_end_date)
            FILTER (later.period_end_date - earlier.period_end_date BETWEEN 355 AND 375)
            AS year_ago
    FROM quarterly_revenue AS later
    JOIN quarterly_revenue AS earlier USING (cik)
    GROUP BY ALL
)
SELECT
    cik, period_end_date, revenue,
    CASE WHEN quarter_ago > 0 THEN (revenue - quarter_ago) / quarter_ago END AS qoq_growth,
    CASE WHEN year_ago > 0 THEN (revenue - year_ago) / year_ago END AS yoy_growth
FROM compared
