-- The reported quarters, and each year less its three reported quarters.
-- uses: fact_full_build
WITH periods AS (
    SELECT DISTINCT ON (cik, period_end_date) cik, period_end_date, fp, value
    FROM fact_full_build
    WHERE concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet') AND unit IN ('USD', 'usd')
        AND period_end_date IS NOT NULL AND value IS NOT NULL
    ORDER BY concept
),
reported AS (SELECT * FROM periods WHERE fp IN ('Q1', 'Q2', 'Q3', 'Q4'))
SELECT cik, period_end_date, value AS revenue, false AS derived
FROM reported
UNION ALL
SELECT annual.cik, annual.period_end_date, annual.value - sum(reported.value), true
FROM periods AS annual
JOIN reported
    ON reported.cik = annual.cik
    AND annual.period_end_date - reported.period_end_date BETWEEN 1 AND 300
WHERE annual.fp = 'FY'
GROUP BY annual.cik, annual.period_end_date, annual.value
HAVING count(*) = 3
