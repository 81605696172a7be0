-- Each company's latest name and filing activity.
-- uses: dim_company
SELECT
    cik,
    dim_company.company_name,
    count(DISTINCT accession_no) AS n_filings,
    max(filed) AS last_filed,
    max(filed) FILTER (form = '10-K') AS last_annual_filed
FROM stg_submissions
JOIN dim_company USING (cik)
GROUP BY cik, dim_company.company_name
