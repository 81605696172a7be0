-- One row per company and filing, as the latest run gave it.
-- uses: stg_submissions
SELECT
    cik, accession_no, form, filed, report_period,
    min(run_date) OVER filing AS first_seen,
    max(run_date) OVER filing AS last_seen,
    count(*) OVER filing AS copies
FROM stg_submissions
WHERE accession_no IS NOT NULL
WINDOW filing AS (PARTITION BY cik, accession_no)
QUALIFY row_number() OVER (filing ORDER BY run_date DESC, filed DESC, form, report_period DESC) = 1
