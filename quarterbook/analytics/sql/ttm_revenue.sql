-- Each revenue row added to the three before it.
-- uses: fact_full_build
SELECT cik, concept, period_end_date, sum(value) OVER last_four AS ttm_revenue
FROM fact_full_build
WHERE concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet')
WINDOW last_four AS (
    PARTITION BY cik ORDER BY period_end_date NULLS FIRST, concept ROWS 3 PRECEDING
)
