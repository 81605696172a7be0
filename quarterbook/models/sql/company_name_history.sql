-- Each company's names and the runs between which they held.
WITH names AS (
    SELECT cik, run_date, min(company_name) AS company_name
    FROM raw_submissions
    WHERE company_name <> ''
    GROUP BY cik, run_date
),
renames AS (
    SELECT * FROM names
    QUALIFY company_name
        IS DISTINCT FROM lag(company_name) OVER (PARTITION BY cik ORDER BY run_date)
)
SELECT
    cik,
    (row_number() OVER company)::integer AS version,
    company_name,
    run_date AS valid_from,
    lead(run_date) OVER company AS valid_to
FROM renames
WINDOW company AS (PARTITION BY cik ORDER BY run_date)
