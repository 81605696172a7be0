-- The landed submissions as text, but for the filing day.
-- uses: landed_records
SELECT
    run_day,
    record ->> 'cik' AS cik,
    record ->> 'ticker' AS ticker,
    record ->> 'company_name' AS company_name,
    record ->> 'accession_no' AS accession_no,
    record ->> 'form' AS form,
    try_cast(regexp_extract(record ->> 'filed', '^\d{4}-\d\d?-\d\d?$') AS date) AS filed,
    record ->> 'report_period' AS report_period
FROM landed_records
WHERE dataset = 'submissions' AND record IS NOT NULL
