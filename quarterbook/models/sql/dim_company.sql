-- Each company's latest known name and ticker.
-- uses: stg_submissions
SELECT
    cik,
    first(company_name ORDER BY filed DESC, run_date DESC, company_name)
        FILTER (company_name IS NOT NULL) AS company_name,
    first(ticker ORDER BY filed DESC, run_date DESC, ticker) FILTER (ticker IS NOT NULL) AS ticker
FROM stg_submissions
GROUP BY cik
