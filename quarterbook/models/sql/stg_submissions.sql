-- Raw submissions with their types. A malformed date becomes null.
SELECT
    cik,
    upper(ticker) AS ticker,
    company_name,
    accession_no,
    form,
    try_cast(regexp_extract(filed, '^\d{4}-\d\d?-\d\d?$') AS date) AS filed,
    try_cast(regexp_extract(report_period, '^\d{4}-\d\d?-\d\d?$') AS date) AS report_period,
    run_date
FROM raw_submissions
