-- The raw rows per run and company, and how many are a record's one copy in its first or last run.
WITH records AS (
    SELECT 'raw_companyfacts' AS source_table, run_date, cik,
        [ticker, concept, unit, period_end_date, val, accn, fy, fp, form, filed] AS record
    FROM raw_companyfacts
    UNION ALL
    SELECT 'raw_submissions', run_date, cik,
        [ticker, company_name, accession_no, form, filed, report_period]
    FROM raw_submissions
),
per_run AS (
    SELECT source_table, run_date, cik, count(*) AS copies,
        run_date IN (min(run_date) OVER same, max(run_date) OVER same) AS is_kept
    FROM records
    GROUP BY source_table, run_date, cik, record
    WINDOW same AS (PARTITION BY source_table, cik, record)
)
SELECT source_table, run_date, cik, sum(copies)::BIGINT AS rows_before,
    count(*) FILTER (is_kept) AS rows_after
FROM per_run
GROUP BY ALL
