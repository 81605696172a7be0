-- What keeps each simple trailing sum from being twelve months of revenue.
-- uses: fact_full_build
SELECT
    cik, concept, period_end_date,
    sum(value) OVER last_four AS ttm_revenue,
    count(value) FILTER (period_end_date IS NOT NULL) OVER last_four < 4 AS incomplete,
    count(*) FILTER (fp = 'FY') OVER last_four > 0 AS has_whole_year,
    count(DISTINCT coalesce(upper(unit), '')) OVER last_four > 1 AS mixed_units,
    NOT incomplete AND period_end_date - min(period_end_date) OVER last_four NOT BETWEEN 250 AND 300
        AS wrong_span,
    NOT (incomplete OR has_whole_year OR mixed_units OR wrong_span) AS sound
FROM fact_full_build
WHERE concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet')
WINDOW last_four AS (
    PARTITION BY cik ORDER BY period_end_date NULLS FIRST, concept ROWS 3 PRECEDING
)
