-- The new and the repeated records and companies of each run.
WITH records AS (
    SELECT
        'raw_companyfacts' AS source_table, run_date, cik,
        [cik, ticker, concept, unit, period_end_date, val, accn, fy, fp, form, filed] AS record
    FROM raw_companyfacts
    UNION ALL
    SELECT
        'raw_submissions', run_date, cik,
        [cik, ticker, company_name, accession_no, form, filed, report_period]
    FROM raw_submissions
),
dated AS (
    SELECT
        *,
        min(run_date) OVER (PARTITION BY source_table, record) AS record_since,
        min(run_date) OVER (PARTITION BY source_table, cik) AS company_since
    FROM records
)
SELECT
    source_table,
    run_date,
    count(*) AS n_rows,
    count(DISTINCT record) AS distinct_records,
    count(DISTINCT record) FILTER (record_since = run_date) AS new_records,
    count(DISTINCT cik) AS companies,
    count(DISTINCT cik) FILTER (company_since = run_date) AS new_companies
FROM dated
GROUP BY source_table, run_date
