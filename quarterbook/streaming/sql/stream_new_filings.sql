-- Each filing as the first run that listed it gave it.
-- uses: stg_submissions
SELECT DISTINCT ON (cik, accession_no) cik, accession_no, run_date AS first_seen, form, filed
FROM stg_submissions
WHERE accession_no IS NOT NULL
ORDER BY run_date, form, filed DESC
