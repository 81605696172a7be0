-- The fact table without the run of 2024-05-15, and which of its rows that run had displaced.
-- uses: ranked_observations, fact_full_build, stg_submissions
WITH remaining AS (
    SELECT cik, ticker, concept, unit, period_end_date, value, accn, filed, fy, fp, form
    FROM ranked_observations
    WHERE run_date IS DISTINCT FROM '2024-05-15'
    QUALIFY place = min(place) OVER (PARTITION BY cik, concept, period_end_date) AND quarterly
),
marked AS (
    SELECT *, false AS repaired FROM (FROM remaining INTERSECT FROM fact_full_build)
    UNION ALL
    SELECT *, true FROM (FROM remaining EXCEPT FROM fact_full_build)
),
companies AS (
    SELECT cik, first(company_name ORDER BY filed DESC, run_date DESC, company_name) AS company_name
    FROM stg_submissions
    WHERE run_date IS DISTINCT FROM '2024-05-15' AND company_name IS NOT NULL
    GROUP BY cik
)
SELECT marked.*, company_name
FROM marked
LEFT JOIN companies ON marked.cik IS NOT DISTINCT FROM companies.cik
